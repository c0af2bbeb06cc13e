from datetime import datetime

import pytest

from kerbwatch.operators.cleaning import (
    clean_snapshot,
    clean_snapshots,
    audit_duplicates,
    normalize_records,
)
from kerbwatch.operators.filters import (
    filter_records,
    get_latest_issued_records,
    select_pull,
)
from kerbwatch.schemas import KEY, SNAPSHOT
from kerbwatch.settings import PullFilter
from tests.support import (
    BUS_LANE,
    MAY_6,
    day,
    with_report_day,
    pulls,
    raw,
    rows,
    make_sample_records,
    values,
)


def test_sample_pull_is_cleaned_to_five_typed_rows(spark):
    snapshot_df = clean_snapshot(pulls(spark, make_sample_records()), MAY_6)
    assert snapshot_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SNAPSHOT
    ]
    assert rows(
        snapshot_df, KEY, "issue_date", "amount_due", "is_camera_violation"
    ) == [
        ("1000000001", datetime(2026, 5, 5), 60, True),
        ("1000000002", datetime(2026, 5, 5), 50, False),
        ("1000000003", datetime(2026, 5, 4), 65, True),
        ("1000000004", datetime(2026, 5, 4), 150, True),
        ("1000000005", None, 95, False),
    ]


def test_adds_missing_columns_and_drops_extra_columns(spark):
    pull_df = spark.sql("SELECT 1L AS ingest_seq, 7 AS summons_number, 'x' AS plate")
    assert rows(clean_snapshot(pull_df, MAY_6)) == [
        ("7", None, "Unknown", 0, 0, 0, 0, 0, "Unknown", "Unknown", False, MAY_6)
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_entire_first_record_and_treats_blank_keys_as_equal(
    spark, partitions
):
    records = [
        raw("7", "2", county="LATE", ingest_seq=9),
        raw(" 7 ", "1", ingest_seq=-3),
        raw("07", "3"),
        raw("\t", "4"),
        raw(None, "5"),
        raw("", "6"),
    ]
    snapshot_df = clean_snapshot(pulls(spark, records).repartition(partitions), MAY_6)
    assert rows(snapshot_df, KEY, "amount_due", "county") == [
        ("07", 3, "Unknown"),
        ("7", 1, "Unknown"),
        (None, 4, "Unknown"),
    ]


def test_snapshots_are_deduplicated_per_report_date(spark):
    snapshots_df = clean_snapshots(
        pulls(
            spark, with_report_day(2, raw("1", "5")) + with_report_day(1, raw("1", "9"))
        )
    )
    assert rows(snapshots_df, "report_date", "amount_due") == [(day(1), 9), (day(2), 5)]


def test_camera_types_match_exactly_and_can_be_overridden(spark):
    violations = [f" {BUS_LANE}\n", BUS_LANE.lower(), f"MOBILE {BUS_LANE}", None]
    pull_df = pulls(
        spark, [raw(str(n), violation=name) for n, name in enumerate(violations)]
    )
    assert values(normalize_records(pull_df).filter("is_camera_violation"), KEY) == [
        "0"
    ]
    assert values(
        normalize_records(pull_df, violations[2:3]).filter("is_camera_violation"), KEY
    ) == ["2"]


def test_audit_lists_dropped_duplicates_and_compares_normalized_values(spark):
    records = [
        raw("1", "45", "junk"),
        raw(" 1", "4.5e1", None, plate="other"),
        raw("1", "46", "junk"),
        raw("1", "45", "2026-05-01"),
        raw(None),
        raw(" "),
        raw("2"),
    ]
    audit_df = audit_duplicates(normalize_records(pulls(spark, records)))
    assert rows(audit_df, "ingest_seq", KEY, "kept_ingest_seq", "differs") == [
        (2, "1", 1, False),
        (3, "1", 1, True),
        (4, "1", 1, True),
        (6, None, 5, False),
    ]


@pytest.mark.parametrize("hot_key", ["VOID", None])
def test_audit_lists_all_duplicates_of_hot_key(spark, hot_key):
    records = [raw(hot_key)] * 499 + [raw(hot_key, "5"), raw("1"), raw("1")]
    audit_df = audit_duplicates(normalize_records(pulls(spark, records)), hot_rows=50)
    expected = [(seq, 1, seq == 500) for seq in range(2, 501)] + [(502, 501, False)]
    assert rows(audit_df, "ingest_seq", "kept_ingest_seq", "differs") == expected


@pytest.mark.parametrize(
    ("choice", "keys"),
    [
        (PullFilter(), "abcde"),
        (PullFilter(open_only=True), "ace"),
        (PullFilter(camera_only=True), "bc"),
        (PullFilter(start_date=day(1)), "bcd"),
        (PullFilter(end_date=day(3)), "abc"),
        (PullFilter(True, True, day(1), day(3)), "c"),
    ],
)
def test_filters_select_same_keys_from_raw_and_typed_records(spark, choice, keys):
    pull_df = pulls(
        spark,
        [
            raw("a", "0.005", "2026-04-30T23:59:59.999"),
            raw("b", "0.004", "2026-05-01", BUS_LANE),
            raw("c", "5", "2026-05-03T23:59:59.999999", f" {BUS_LANE}"),
            raw("d", "$5", "2026-05-04"),
            raw("e", "5", "junk"),
        ],
    )
    assert values(select_pull(pull_df, choice), KEY) == list(keys)
    assert values(filter_records(normalize_records(pull_df), choice), KEY) == list(keys)


def test_filters_apply_before_limit_and_deduplication(spark):
    pull_df = pulls(
        spark,
        [raw("1", "0", "2026-05-03"), raw("1", " 9"), raw("2", "5", "2026-04-01")],
    )
    selected_df = select_pull(pull_df, PullFilter(open_only=True, limit=1))
    assert selected_df.columns == pull_df.columns
    assert rows(selected_df, KEY, "amount_due") == [("1", " 9")]


def test_rejects_start_date_after_end_date():
    with pytest.raises(ValueError, match="after end date"):
        PullFilter(start_date=day(2), end_date=day(1))


@pytest.mark.parametrize(
    "merge_rows", [1, 100], ids=["distributed sort", "top-k merge"]
)
@pytest.mark.parametrize("limit", [0, 3, 6, 50])
def test_limit_returns_top_records_in_newest_first_order(spark, limit, merge_rows):
    sorted_records = [
        raw("9", issued="2094-01-01", ingest_seq=7),
        raw("8", issued="5/2/2026 9:00", ingest_seq=6),
        raw(" 1", issued="2026-05-02", ingest_seq=2),
        raw("1", issued="May 2, 2026", ingest_seq=5),
        raw("", issued="20260502", ingest_seq=1),
        raw("0", issued="junk", ingest_seq=4),
        raw(None, issued=None, ingest_seq=3),
    ]
    latest_df = get_latest_issued_records(
        pulls(spark, sorted_records[::-1]), limit, merge_rows=merge_rows
    )
    expected = [
        (position, r["ingest_seq"])
        for position, r in enumerate(sorted_records[:limit], start=1)
    ]
    assert rows(latest_df, "position", "ingest_seq") == expected
