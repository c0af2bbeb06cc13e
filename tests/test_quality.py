from kerbwatch.operators import quality
from kerbwatch.operators.cleaning import clean_snapshot, normalize_records
from kerbwatch.schemas import PAYLOAD_FILES
from tests.support import (
    MAY_6,
    day,
    make_df,
    pulls,
    raw,
    rows,
    make_sample_records,
    make_snapshot,
    make_ticket,
    values,
)


def failures(df):
    return values(quality.quality_checks(df).filter("result = 'FAIL'"), "details")


def test_sample_data_fails_only_date_check(spark):
    snapshot = clean_snapshot(pulls(spark, make_sample_records()), MAY_6)
    assert failures(snapshot) == ["Rows with invalid issue_date: 1"]


def test_empty_snapshot_fails_only_row_count_check(spark):
    assert failures(make_snapshot(spark, [])) == ["Rows available: 0"]


def test_reports_missing_and_non_numeric_columns(spark):
    snapshot = make_snapshot(spark, [make_ticket("1")]).drop("county", "issue_date")
    assert failures(snapshot.withColumn("amount_due", snapshot.violation)) == [
        "Missing columns: ['issue_date', 'county']",
        "Non-numeric columns: ['amount_due']",
    ]


def test_only_row_count_has_thousands_separator(spark):
    overpaid = make_snapshot(spark, [make_ticket(str(n), -1) for n in range(1200)])
    details = dict(rows(quality.quality_checks(overpaid), "check_no", "details"))
    assert (details[1], details[4]) == (
        "Rows available: 1,200",
        "Negative amount_due rows: 1200",
    )


def test_summary_lists_failed_checks_in_order(spark):
    snapshots = make_snapshot(
        spark, [make_ticket("1", report_date=day(1)), make_ticket(None, -1)]
    )
    expected_failures = (
        "No negative amount_due values: Negative amount_due rows: 1\n"
        "summons_number not null: Rows with null summons_number: 1"
    )
    assert rows(quality.summarise_checks(snapshots, ["report_date"])) == [
        (day(1), True, 6, 0, None),
        (MAY_6, False, 4, 2, expected_failures),
    ]


def test_profile_distinguishes_missing_invalid_and_padded_values(spark):
    records = [
        raw("1", "0"),
        raw(" 2", " $5"),
        raw("\t", None, "02/30/2026"),
        raw("4", "5\n", ""),
    ]
    profile = {
        row[0]: row[1:]
        for row in rows(quality.profile_raw_quality(pulls(spark, records)))
    }
    assert len(profile) == 10
    assert profile["summons_number"] == (4, 1, 0, 1)
    assert profile["amount_due"] == (4, 1, 1, 2)
    assert profile["issue_date"] == (4, 1, 1, 0)
    assert profile["county"] == (4, 4, 0, 0)


def test_schema_drift_detects_renamed_field(spark):
    drifted_payload = (
        '[{"county": null, "county": "N"}, {"County": "S", "x": {"county": 1}}, {}]'
    )
    files = [
        (1, day(1), "a", drifted_payload),
        (2, day(1), "b", '[{"county": "N"}, 3]'),
        (3, day(2), "c", "[]"),
    ]
    drift = quality.detect_schema_drift(make_df(spark, PAYLOAD_FILES, files))
    assert drift.count() == 12
    assert rows(drift.filter("records_with_field > 0")) == [
        (day(1), "County", False, 3, 1),
        (day(1), "county", True, 3, 1),
        (day(1), "x", False, 3, 1),
    ]


def test_balance_must_reconcile_with_charges_reductions_and_payments(spark):
    amounts = {"fine_amount": "65", "penalty_amount": "10", "payment_amount": "20"}
    records = [
        raw("a", "50", reduction_amount="5", **amounts),
        raw("b", "550055", **amounts),
    ]
    unreconciled = quality.find_unreconciled_balances(
        normalize_records(pulls(spark, records))
    )
    assert rows(unreconciled) == [("b", "METER", 550055, 55, 550000)]


def test_name_variants_map_to_most_frequent_spelling(spark):
    names = ["PAY BAY", "PAY BAY", "Pay  Bay", "PAY-BAY", "PAY BAYS"]
    snapshot = make_snapshot(
        spark, [make_ticket("1", violation=name) for name in names]
    )
    assert rows(quality.find_name_variants(snapshot)) == [
        ("violation", "PAY-BAY", 1, "PAY BAY", 2),
        ("violation", "Pay  Bay", 1, "PAY BAY", 2),
    ]
