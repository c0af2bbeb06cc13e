from itertools import product

import pytest

from kerbwatch.operators import facets
from kerbwatch.schemas import KEY, SELECTIONS
from tests.support import (
    day,
    make_df,
    rows,
    settings,
    make_snapshot,
    make_ticket,
    values,
)

TICKETS = [
    make_ticket(f"{violation}{county}", 10, violation=violation, county=county)
    for violation, county in product("ABa", "NS")
]
FILTER_VALUES = {
    "violations": [None, [], ["A"], ["A", "A", None, "B"], [None], [" A"]],
    "counties": [None, [], ["S", "S"], ["n", None]],
}
FILTER_COMBINATIONS = [
    (n, *filters) for n, filters in enumerate(product(*FILTER_VALUES.values()))
]


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6], ids=["salted", "broadcast"])
def test_match_selections_equals_filtered_cross_join(spark, broadcast_bytes):
    expected = [
        (selection_id, ticket[KEY])
        for (selection_id, violations, counties), ticket in product(
            FILTER_COMBINATIONS, TICKETS
        )
        if (not violations or ticket["violation"] in violations)
        and (not counties or ticket["county"] in counties)
    ]
    selections_df = make_df(spark, SELECTIONS, FILTER_COMBINATIONS)
    matches_df = facets.match_selections(
        make_snapshot(spark, TICKETS), selections_df, broadcast_bytes
    )
    assert rows(matches_df, "selection_id", KEY) == sorted(expected)


def test_filter_facets_accepts_single_selection_as_lists(spark):
    snapshot_df = make_snapshot(spark, TICKETS)
    assert values(facets.filter_facets(snapshot_df, ["A", "B"], ["S"]), KEY) == [
        "AS",
        "BS",
    ]
    assert facets.filter_facets(snapshot_df).count() == len(TICKETS)


def test_overview_card_has_zero_totals_for_unmatched_selection(spark):
    selections_df = make_df(spark, SELECTIONS, [(1, [], []), (2, ["nothing"], [])])
    snapshot_df = make_snapshot(
        spark, [*TICKETS, make_ticket(None, -5, None, is_camera_violation=True)]
    )
    cards_df = facets.build_overview_cards(
        facets.aggregate_by_selection(snapshot_df, selections_df), selections_df
    )
    assert rows(cards_df) == [(1, 7, 55, 1), (2, 0, 0, 0)]


def test_preview_is_sorted_newest_first_with_nulls_last(spark):
    expected_order = [
        ("9", day(9)),
        ("10", day(2)),
        ("2", day(2)),
        (None, day(2)),
        ("0", None),
        ("1", None),
    ]
    snapshot_df = make_snapshot(
        spark, [make_ticket(key, 0, issued) for key, issued in expected_order]
    ).repartition(4)
    preview_df = facets.build_snapshot_preview(
        snapshot_df, make_df(spark, SELECTIONS, [(1, [], [])]), rows=5
    )
    assert rows(preview_df, "position", KEY) == [
        (n, key) for n, (key, _) in enumerate(expected_order[:5], 1)
    ]


def test_facet_values_are_numbered_in_code_point_order_across_partitions(spark):
    names = [f"name {n}" for n in range(200)] + ["Z", "é", "～", "😀", ""]
    snapshot_df = make_snapshot(
        spark, [make_ticket("1", violation=name) for name in names * 2]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = rows(facets.get_facet_values(snapshot_df))
    expected_violations = [
        ("violation", n, name) for n, name in enumerate(sorted(names), start=1)
    ]
    assert actual == [("county", 1, "N"), *expected_violations]
