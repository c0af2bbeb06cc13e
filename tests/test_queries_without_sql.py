"""Tests for predefined queries with no SQL equivalent, using brute force on DuckDB snapshots."""

import csv
import io
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from kerbwatch.queries import estimates, jobs
from kerbwatch.queries.anomalies_sql import METRIC_ANOMALIES, daily_counts_sql
from kerbwatch.queries.cleaning_sql import CLEAN_SNAPSHOT, DAILY_SNAPSHOTS, SNAPSHOT
from kerbwatch.queries.inputs import ISSUE_RANGE
from kerbwatch.queries.jobs_sql import FULL_RUN_OUTCOME
from kerbwatch.queries.trends_sql import MONTHLY_TREND
from tests import brute_force
from tests.support import assert_same_rows, rows, run_sql, values


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(sql, folder):
    """Run ``sql`` and return the values of its second column, grouped by its first column."""
    values_by_group = defaultdict(list)
    for group, value in run_sql(sql, folder)[1]:
        values_by_group[group].append(value)
    return values_by_group


def get_keys_by_run(folder):
    keys_by_run = query_grouped_values(
        f"SELECT report_date, summons_number FROM ({DAILY_SNAPSHOTS}) ORDER BY 1",
        folder,
    )
    return {
        report_date: set(keys) - {None} for report_date, keys in keys_by_run.items()
    }


def test_robust_baselines(spark, folder):
    sql = f"""SELECT violation, count(*) FROM ({SNAPSHOT}) WHERE issue_date IS NOT NULL
        GROUP BY violation, issue_date::DATE"""
    expected = [
        (name, *brute_force.sigma_clip(counts))
        for name, counts in query_grouped_values(sql, folder).items()
    ]
    assert_same_rows(estimates.robust_baselines(spark, folder).collect(), expected)


def test_level_shifts(spark, folder):
    sql = f"SELECT violation, value FROM ({daily_counts_sql('violation')}) ORDER BY issue_day"
    expected = [
        (name, ISSUE_RANGE[0] + timedelta(days=change_point), *means)
        for name, counts in query_grouped_values(sql, folder).items()
        for change_point, *means in brute_force.find_level_shifts(counts)
    ]
    assert_same_rows(estimates.level_shifts(spark, folder).collect(), expected)


def test_payment_propensity(spark, folder):
    sql = f"""SELECT report_date,
        (summons_number, (is_camera_violation, amount_due::DOUBLE, report_date - issue_date::DATE))
        FROM ({DAILY_SNAPSHOTS}) WHERE summons_number IS NOT NULL ORDER BY 1"""
    runs = [dict(tickets) for tickets in query_grouped_values(sql, folder).values()]
    predict = brute_force.fit_settlement_model(
        [
            (*features, next_run[key][1] <= 0)
            for run, next_run in zip(runs, runs[1:])
            for key, features in run.items()
            if features[1] > 0 and key in next_run
        ]
    )
    expected = {
        key: predict(*features) for key, features in runs[-1].items() if features[1] > 0
    }
    scores = estimates.payment_propensity(spark, folder).drop("amount_due")
    assert dict(rows(scores)) == pytest.approx(expected, abs=1e-7)


def test_distinct_summonses(spark, folder):
    key_sets = list(get_keys_by_run(folder).values())
    actual = rows(estimates.approx_distinct_summonses(spark, folder))
    assert len(actual) == len(key_sets)
    for n, (_, *approx_counts) in enumerate(actual, start=1):
        exact_counts = [
            len(set().union(*key_sets[:n][-7:])),
            len(set().union(*key_sets[:n])),
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.02)


def test_snapshot_churn_is_exact_below_sketch_capacity(spark, folder):
    expected = [
        (earlier, later, len(a & b), len(b - a), len(a - b))
        for (earlier, a), (later, b) in combinations(get_keys_by_run(folder).items(), 2)
    ]
    assert rows(estimates.approx_snapshot_churn(spark, folder)) == expected


def test_amount_quantiles(spark, folder):
    sql = f"SELECT violation, amount_due::DOUBLE FROM ({SNAPSHOT}) WHERE amount_due > 0 ORDER BY 2"
    balances = query_grouped_values(sql, folder)
    actual = rows(estimates.approx_amount_quantiles(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        (name, len(amounts)) for name, amounts in balances.items()
    )
    for name, count, *quantiles in actual:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranked = enumerate(balances[name], start=1)
            assert estimate in [
                amount
                for rank, amount in ranked
                if abs(rank - probability * count) <= 1
            ]


def test_isolation_forest_scores_every_county_and_day(spark, folder):
    sql = f"""SELECT county, issue_date::DATE, count(*), sum(amount_due)::DOUBLE,
        count(*) FILTER (is_camera_violation) FROM ({SNAPSHOT}) WHERE issue_date IS NOT NULL
        GROUP BY ALL"""
    scored = rows(estimates.isolation_anomalies(spark, folder))
    assert_same_rows([row[:5] for row in scored], run_sql(sql, folder)[1])
    assert all(0 < row[5] < 1 for row in scored)


def test_ensemble_includes_all_runs_flagged_by_threshold_rule(spark, folder):
    flagged = query_grouped_values(
        f"SELECT report_date, metric FROM ({METRIC_ANOMALIES})", folder
    )
    anomalies = estimates.anomaly_ensemble(spark, folder).filter(
        "contains(detectors, 'threshold')"
    )
    assert values(anomalies, "report_date") == sorted(flagged)


def test_report_matches_run_metrics(spark, folder):
    report = dict(rows(jobs.daily_report(spark, folder), "section", "body"))
    columns, (outcome,) = run_sql(FULL_RUN_OUTCOME, folder)
    metrics = dict(zip(columns, outcome))
    assert (
        f"- New since the previous run: {metrics['new_records_pulled']:,}\n"
        in report["Summary"]
    )
    assert (
        f"- Open amount due: ${metrics['total_open_amount_due']:,.2f}\n"
        in report["Summary"]
    )
    assert report["Alerts"].count("- [") == metrics["alert_count"]
    assert report["Quality checks"].count("| FAIL |") == metrics["checks_failed"]
    assert report["Monthly trend"].splitlines()[2:] == [
        f"| {month} | {count:,} | {amount_due:,.2f} |"
        for month, count, amount_due in sorted(run_sql(MONTHLY_TREND, folder)[1])
    ]
