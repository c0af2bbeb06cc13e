"""Tests for totals, rankings and trends."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from kerbwatch.operators import rankings, totals, trends
from kerbwatch.operators.cleaning import clean_snapshot
from kerbwatch.operators.tallies import aggregate_tickets
from tests.support import (
    MAY_6,
    day,
    pulls,
    rows,
    make_sample_records,
    make_snapshot,
    make_ticket,
    values,
)


@pytest.fixture(scope="module")
def sample(spark):
    return clean_snapshot(pulls(spark, make_sample_records()), MAY_6)


def test_computes_kpis_for_sample(sample):
    assert rows(totals.compute_kpis(sample)) == [(5, 420, 375, 50, 15, 20, 3, 2)]


def test_kpis_default_to_zero_for_empty_input_or_missing_columns(sample):
    assert rows(totals.compute_kpis(sample.limit(0))) == [(0,) * 8]
    assert rows(totals.compute_kpis(sample.select("amount_due"))) == [
        (5, 420, 0, 0, 0, 0, 0, 5)
    ]


def test_sums_are_exact_to_the_cent(spark):
    tickets = [make_ticket(str(n), "9999999999999999.99") for n in range(20)] + [
        make_ticket("x", "-0.01")
    ]
    total = (
        totals.compute_kpis(make_snapshot(spark, tickets)).first().total_open_amount_due
    )
    assert total == Decimal("199999999999999999.79")


def test_camera_split_includes_both_classes_and_rounds_half_to_even(spark, sample):
    tickets = [make_ticket(str(n), is_camera_violation=n == 0) for n in range(16)]
    assert rows(totals.camera_split(make_snapshot(spark, tickets))) == [
        ("Camera", 1, 6.2),
        ("Non-Camera Parking", 15, 93.8),
    ]
    assert rows(totals.camera_split(make_snapshot(spark, [make_ticket("1")])))[0] == (
        "Camera",
        0,
        0.0,
    )
    assert rows(totals.camera_split(sample.limit(0))) == []


def test_each_cube_grouping_set_sums_to_grand_total(sample):
    grouping_sets = {}
    for *dims, record_count, due, camera_count in totals.build_kpi_cube(
        sample
    ).collect():
        grouping_sets.setdefault(tuple(map(bool, dims)), []).append(
            (record_count, due, camera_count)
        )
    assert [tuple(map(sum, zip(*cells))) for cells in grouping_sets.values()] == [
        (5, 420, 3)
    ] * 8
    assert rows(totals.build_kpi_cube(sample.limit(0))) == []


def test_age_band_bounds_are_inclusive(spark):
    ages = (-1, 0, 30, 31, 60, 61, 90, 91)
    tickets = [make_ticket(str(age), 1, MAY_6 - timedelta(days=age)) for age in ages]
    tickets += [
        make_ticket(None, 7, None),
        make_ticket("paid", 0),
        make_ticket("overpaid", -5),
    ]
    aging_df = totals.compute_open_balance_aging(make_snapshot(spark, tickets))
    assert rows(aging_df, "age_band", "violations_count", "amount_due") == [
        ("0-30", 2, 2),
        ("31-60", 2, 2),
        ("61-90", 2, 2),
        ("91+", 1, 1),
        ("future", 1, 1),
        ("undated", 0, 7),
    ]


def test_computes_top_n_rankings_for_sample(sample):
    top_three = rankings.top_violations(sample, 3)
    assert rows(top_three, "rank", "amount_due") == [(1, 150), (2, 95), (3, 65)]
    assert [row[1] for row in rows(rankings.top_counties(sample))] == [
        "BX",
        "R",
        "Q",
        "NY",
        "K",
    ]
    assert rows(rankings.top_agencies(sample)) == [
        (1, "DOT", 2, 215),
        (2, "NYPD", 2, 145),
        (3, "DEP", 1, 60),
    ]


def test_null_key_row_is_included_in_charts_and_sums_but_not_ticket_counts(spark):
    tickets = [make_ticket(None, 5, violation="B"), make_ticket("1", 0, violation="B")]
    snapshot = make_snapshot(spark, [*tickets, make_ticket("2", 5, violation="A")])
    assert rows(rankings.top_violations(snapshot)) == [(1, "A", 1, 5), (2, "B", 1, 5)]
    assert rows(rankings.compute_chart_rankings(snapshot, charts=["violations"])) == [
        ("violations", 1, "B", 2),
        ("violations", 2, "A", 1),
    ]


def test_trends_exclude_null_issue_dates(sample):
    assert rows(trends.daily_trend(sample)) == [
        (day(4), 2, 215, 0),
        (day(5), 2, 110, 20),
    ]
    assert rows(trends.weekday_trend(sample)) == [
        (1, "Monday", 2, 215),
        (2, "Tuesday", 2, 110),
    ]
    assert rows(trends.monthly_trend(sample)) == [("2026-05", 4, 325)]
    assert rows(trends.hourly_trend(sample)) == [(0, 4, 325)]
    assert values(trends.rolling_daily_metrics(sample), "rolling_7d_amount_due") == [
        162.5,
        215,
    ]


def test_top_series_includes_null_issue_dates(sample):
    assert rows(trends.top_series(sample, "issuing_agency", limit=2)) == [
        (day(4), "DOT", 2, 215),
        (day(5), "NYPD", 1, 50),
        (None, "NYPD", 1, 95),
    ]


def test_rolling_and_recent_windows_use_observed_days_not_calendar_days(spark):
    counts = dict(zip(range(2014, 2022), (99, 1, 1, 1, 1, 1, 1, 12)))
    tickets = [
        make_ticket(f"{y}-{n}", 0, date(y, 1, 1))
        for y in counts
        for n in range(counts[y])
    ]
    snapshot = make_snapshot(spark, tickets)
    rolling = rows(
        trends.rolling_daily_metrics(snapshot), "issue_day", "rolling_7d_count"
    )
    assert (rolling[0][1], rolling[-1][1]) == (99, 18 / 7)
    recent = rows(trends.recent_daily_trend(snapshot, days=2), "position", "issue_day")
    assert recent == [(1, date(2020, 1, 1)), (2, date(2021, 1, 1))]


def test_pivot_fills_gaps_with_zero_and_unused_columns_with_null(sample):
    series = trends.top_series(sample, "issuing_agency", limit=2)
    assert rows(trends.pivot_series(series, "issuing_agency", "agency", width=3)) == [
        (day(4), "DOT", 2, "NYPD", 0, None, None),
        (day(5), "DOT", 0, "NYPD", 1, None, None),
        (None, "DOT", 0, "NYPD", 1, None, None),
    ]


def test_preaggregated_and_ticket_level_trends_match(spark):
    timestamps = [
        datetime(1, 1, 1, 5),
        datetime(1, 1, 1, 6),
        datetime(9999, 12, 31, 23, 59),
        None,
    ]
    snapshot = make_snapshot(
        spark, [make_ticket(str(n), n, ts) for n, ts in enumerate(timestamps)]
    )
    hourly_df = aggregate_tickets(snapshot, "issue_day", "issue_hour")
    assert rows(trends.monthly_trend(hourly_df)) == [
        ("0001-01", 2, 1),
        ("9999-12", 1, 2),
    ]
    for trend_fn in (trends.daily_trend, trends.weekday_trend, trends.hourly_trend):
        assert rows(trend_fn(hourly_df)) == rows(trend_fn(snapshot))
