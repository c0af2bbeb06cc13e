"""Tests for run-to-run comparisons across four runs, with a one-day gap between the first two."""

import pytest

from kerbwatch.operators import comparison, lifecycle
from kerbwatch.operators.cleaning import clean_snapshots, normalize_records
from kerbwatch.operators.runs import build_calendar_from_dates, build_run_calendar
from kerbwatch.operators.summary import build_run_summaries
from kerbwatch.schemas import COMPARISON, KEY
from tests.support import (
    day,
    with_report_day,
    pulls,
    raw,
    rows,
    make_snapshot,
    make_ticket,
)

HISTORY = [
    *with_report_day(
        1, raw("a", "10"), raw("b", "20", violation="LOADING"), raw(None, "1")
    ),
    *with_report_day(
        3, raw(" a", "1e1", "5/1/2026"), raw("c", "5", None, "TAXI RANK"), raw("", "4")
    ),
    *with_report_day(
        4, raw("a", "0", payment_amount="10"), raw("b", "20", violation="LOADING")
    ),
    *with_report_day(4, raw("c", "8", "2026-04-02", "TAXI RANK")),
    *with_report_day(5, raw("a", "10")),
]


@pytest.fixture(scope="module")
def runs(spark):
    history_df = pulls(spark, HISTORY)
    return clean_snapshots(history_df), build_run_calendar(history_df)


@pytest.fixture(scope="module")
def records(spark):
    """Return the same runs before deduplication, with a stale duplicate of each record appended."""
    history_df = pulls(
        spark, HISTORY + [record | {"amount_due": "999"} for record in HISTORY]
    )
    return normalize_records(history_df), build_run_calendar(history_df)


def test_calendar_from_dates_matches_calendar_from_data(spark, runs):
    assert rows(build_calendar_from_dates(spark, map(day, (5, 1, 4, 3)))) == rows(
        runs[1]
    )


def test_reappearing_keys_count_as_new_and_null_keys_are_excluded(runs):
    assert rows(comparison.find_new_keys(*runs)) == [
        (day(1), "a"),
        (day(1), "b"),
        (day(3), "c"),
        (day(4), "b"),
    ]
    assert rows(comparison.find_missing_keys(*runs)) == [
        (day(3), "b"),
        (day(5), "b"),
        (day(5), "c"),
    ]


def test_summaries_compare_each_run_with_previous_run(runs, records):
    diff = rows(comparison.diff_snapshots(*records))
    assert diff == rows(build_run_summaries(*runs), "report_date", *COMPARISON.names)
    assert diff == [
        (day(1), 3, 0, 3, 0, 0, 31),
        (day(3), 1, 1, 0, 3, 31, -12),
        (day(4), 1, 0, 0, 3, 19, 9),
        (day(5), 0, 2, -2, 3, 28, -18),
    ]


def test_all_rows_are_new_after_empty_run(spark, runs):
    summaries_df = build_run_summaries(
        runs[0], build_calendar_from_dates(spark, map(day, (1, 2, 3)))
    )
    assert rows(summaries_df, "report_date", *COMPARISON.names, "checks_failed")[
        1:
    ] == [
        (day(2), 0, 2, -3, 3, 31, -31, 1),
        (day(3), 3, 0, 3, 0, 0, 19, 2),
    ]


def test_top_movers_rank_increase_before_equal_decrease_and_include_unchanged_groups(
    runs,
):
    assert [
        row[1:] for row in rows(comparison.rank_top_movers(*runs)) if row[0] == day(3)
    ] == [
        (1, "TAXI RANK", 1, 5, 0, 0, 1, 5),
        (2, "LOADING", 0, 0, 1, 20, -1, -20),
        (3, "METER", 1, 14, 1, 11, 0, 3),
    ]


def test_restatements_skip_the_first_run_and_undated_tickets(runs):
    assert rows(comparison.find_trend_restatements(*runs))[:3] == [
        (day(3), day(1), 2, 1, -1, -17),
        (day(4), day(-28), 0, 1, 1, 8),
        (day(4), day(1), 1, 2, 1, 6),
    ]


def test_change_detection_ignores_formatting_differences(runs):
    assert rows(lifecycle.find_changed_records(*runs)) == [
        (day(4), "a", "payment_amount,amount_due", -10, 10),
        (day(4), "c", "issue_date,amount_due", 3, 0),
        (day(5), "a", "payment_amount,amount_due", 10, -10),
    ]


def test_amount_due_bridge_reconciles_exactly(records):
    assert rows(comparison.compute_amount_due_bridge(*records)) == [
        (day(1), 0, 30, 0, 0, 0, 1, 31),
        (day(3), 31, 5, 20, 0, 0, 3, 19),
        (day(4), 19, 20, 0, 3, 10, -4, 28),
        (day(5), 28, 0, 28, 10, 0, 0, 10),
    ]


def test_version_is_closed_when_record_changes_or_is_missing(runs):
    versions_df = lifecycle.build_summons_versions(*runs)
    assert rows(
        versions_df, KEY, "version_no", "valid_from", "valid_to", "amount_due"
    ) == [
        ("a", 1, day(1), day(4), 10),
        ("a", 2, day(4), day(5), 0),
        ("a", 3, day(5), None, 10),
        ("b", 1, day(1), day(3), 20),
        ("b", 2, day(4), day(5), 20),
        ("c", 1, day(3), day(4), 5),
        ("c", 2, day(4), day(5), 8),
    ]


def test_missing_keys_are_classified_by_whether_they_reappear(runs):
    assert rows(lifecycle.classify_missing_keys(*runs)) == [
        (day(3), "returns", 1, 20),
        (day(5), "open", 2, 28),
    ]


def test_reporting_lag_counts_only_keys_first_seen_after_initial_run(spark):
    late_records = [
        raw("b"),
        raw("c", issued="2026-05-03"),
        raw("future", issued="2094-01-01"),
    ]
    history_df = pulls(
        spark,
        with_report_day(1, raw("a"))
        + with_report_day(3, raw("a"), *late_records)
        + with_report_day(9, *late_records),
    )
    lags_df = lifecycle.compute_reporting_lag(
        normalize_records(history_df), build_run_calendar(history_df), by=()
    )
    assert rows(lags_df) == [(0, 1, 0.5), (2, 1, 1.0)]


def test_upsert_replaces_stored_row_regardless_of_report_date(spark):
    stored_tickets = [
        make_ticket("b", 99, report_date=day(9)),
        make_ticket("z", 7, report_date=day(5)),
        make_ticket(None),
    ]
    updates_df = normalize_records(
        pulls(spark, HISTORY + with_report_day(5, raw("a", "77")))
    )
    state_df = lifecycle.upsert_latest_records(
        make_snapshot(spark, stored_tickets), updates_df, day(5)
    )
    assert rows(state_df, KEY, "amount_due", "report_date", "in_latest_pull") == [
        ("a", 10, day(5), True),
        ("b", 20, day(4), False),
        ("c", 8, day(4), False),
        ("z", 7, day(5), False),
    ]
