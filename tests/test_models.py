"""Tests for each model, using brute-force reference implementations or injected outliers."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from kerbwatch.models import propensity
from kerbwatch.models.baselines import robust_baselines
from kerbwatch.models.ensemble import anomaly_ensemble
from kerbwatch.models.forecast import daily_volume_forecast
from kerbwatch.models.isolation import (
    ForestSettings,
    isolation_anomalies,
    isolation_scores,
)
from kerbwatch.models.shifts import detect_level_shifts
from kerbwatch.operators.runs import build_run_calendar
from kerbwatch.schemas import DATE, LONG, RUN_METRICS, TEXT, MONEY_TOTAL, build_schema
from tests import brute_force
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    rows,
    make_snapshot,
    make_ticket,
    values,
)


def make_daily_counts(spark, series, group_col="violation"):
    """Build daily aggregates from count series starting on day 0, plus some undated tickets."""
    count_fields = dict.fromkeys(
        ("records", "violations_count", "camera_records"), LONG
    )
    schema = build_schema(
        **{group_col: TEXT},
        issue_day=DATE,
        **count_fields,
        amount_due=MONEY_TOTAL,
        payments=MONEY_TOTAL,
    )
    records = [
        (key, day(n), count)
        for key in series
        for n, count in enumerate(series[key])
        if count
    ]
    records += [(key, None, 77) for key in (*series, "only undated")]
    return make_df(spark, schema, records)


def generate_noisy_counts(rng, *levels):
    return [
        max(0, round(rng.gauss(mean, 2))) for days, mean in levels for _ in range(days)
    ]


def test_sigma_clipping_matches_brute_force(spark):
    series = {
        "spikes": generate_noisy_counts(random.Random(5), (200, 20))
        + [45, 90, 400, 5000],
        "exactly three deviations": [1] * 9 + [11],
        "one at a time": [5] * 30 + [10**power for power in range(1, 13)],
        "flat": [4] * 20,
        "single day": [0, 3],
    }
    expected = [
        (name, *brute_force.sigma_clip([count for count in counts if count]))
        for name, counts in series.items()
    ]
    assert_same_rows(
        robust_baselines(make_daily_counts(spark, series)).collect(), expected
    )


def test_level_shifts_match_exhaustive_search(spark):
    rng = random.Random(6)
    series = {
        "steps": generate_noisy_counts(rng, (30, 10), (25, 30), (35, 18)),
        "stops": generate_noisy_counts(rng, (50, 12)) + [0] * 40,
        "tie": [0] * 30 + [7] * 30 + [0] * 30,
        "noise": generate_noisy_counts(rng, (90, 15)),
        "flat": [3] * 90,
        "huge": [10**12] * 45 + [10**12 + 1] * 45,
    }
    expected = [
        (name, day(change_point), *means)
        for name, counts in series.items()
        for change_point, *means in brute_force.find_level_shifts(counts)
    ]
    series["flat"] += [500] * 30
    assert {"steps", "stops", "tie", "huge"} <= {row[0] for row in expected}
    assert_same_rows(
        detect_level_shifts(
            make_daily_counts(spark, series), day(0), day(89)
        ).collect(),
        expected,
    )


def test_forecast_matches_least_squares_fit(spark):
    def build_design_matrix(days):
        return np.array(
            [[n, *(n % 7 == weekday for weekday in range(7))] for n in days], float
        )

    series = {
        "weekly": [(9, 8, 7, 7, 9, 2, 0)[n % 7] for n in range(45)],
        "fading": [max(0, 40 - n) for n in range(45)],
        "sparse": generate_noisy_counts(random.Random(7), (45, 0)),
    }
    expected = []
    for name, counts in series.items():
        coefs = np.linalg.lstsq(build_design_matrix(range(45)), counts)[0]
        expected += [
            (name, day(n), max(0, build_design_matrix([n])[0] @ coefs))
            for n in range(45, 59)
        ]
    forecast = daily_volume_forecast(make_daily_counts(spark, series), day(0), day(44))
    assert_same_rows(forecast.collect(), expected)


def fit_and_score_tickets(spark, tickets):
    snapshots = make_snapshot(spark, tickets)
    examples = propensity.build_settlement_examples(
        snapshots, build_run_calendar(snapshots)
    )
    latest = snapshots.filter(
        snapshots.report_date == max(t["report_date"] for t in tickets)
    )
    return propensity.score_open_tickets(
        latest, propensity.fit_settlement_model(examples)
    )


def test_settlement_probabilities_match_regularised_reference_model(spark):
    rng = random.Random(8)
    tickets = []
    examples = []
    open_ticket_features = {}
    for key in map(str, range(400)):
        is_camera = rng.random() < 0.3
        amount_due = rng.choice((5, 35, 65, 400))
        age = rng.choice((None, -3, 2, 40, 300))
        is_settled = rng.random() < 0.1 + 0.3 * is_camera + 2 / amount_due
        common_fields = {
            "issued": age and day(1 - age),
            "is_camera_violation": is_camera,
        }
        tickets.append(
            make_ticket(key, amount_due, report_date=day(1), **common_fields)
        )
        tickets.append(
            make_ticket(
                key,
                -1 if is_settled else amount_due,
                report_date=day(3),
                **common_fields,
            )
        )
        examples.append((is_camera, amount_due, age, is_settled))
        if not is_settled:
            open_ticket_features[key] = (is_camera, amount_due, age and age + 2)
    tickets += [make_ticket(key, 9, report_date=day(1)) for key in ("vanishes", None)]
    tickets += [make_ticket(None, 0, report_date=day(3))]

    predict = brute_force.fit_settlement_model(examples)
    expected = {
        key: predict(*features) for key, features in open_ticket_features.items()
    }
    scores = dict(
        rows(
            fit_and_score_tickets(spark, tickets),
            "summons_number",
            "settle_probability",
        )
    )
    assert scores == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize(
    ("later_balance", "probability"), [(0, 1.0), (5, 0.0), (None, None)]
)
def test_settlement_model_handles_fewer_than_two_classes(
    spark, later_balance, probability
):
    tickets = [
        make_ticket("old", 5, report_date=day(1)),
        make_ticket("new", 9, report_date=day(2)),
    ]
    if later_balance is not None:
        tickets.append(make_ticket("old", later_balance, report_date=day(2)))
    assert set(values(fit_and_score_tickets(spark, tickets), "settle_probability")) == {
        probability
    }


def make_county_daily_data(spark):
    """Build a snapshot of two counties with very different volumes and one outlier day each."""
    rng = random.Random(9)
    tickets = [make_ticket(None, 10**9, None)]
    for county, mean_count in (("large", 30), ("small", 5)):
        for n in range(120):
            count = (
                30
                if (county, n) == ("small", 40)
                else round(rng.gauss(mean_count, mean_count / 10))
            )
            amount_due = 900 if (county, n) == ("large", 80) else 50
            tickets += [
                make_ticket(
                    f"{n}-{i}",
                    amount_due,
                    day(n),
                    county=county,
                    is_camera_violation=i % 4 == 0,
                )
                for i in range(count)
            ]
    return make_snapshot(spark, tickets)


def test_isolation_forest_detects_injected_outliers_regardless_of_partitioning(spark):
    snapshot = make_county_daily_data(spark)
    columns = ("isolation_score", "county", "issue_day", "is_anomaly")
    scores = rows(isolation_anomalies(snapshot), *columns)
    assert len(scores) == 240 and all(0 < row[0] < 1 for row in scores)
    assert {row[1:] for row in scores[-2:]} == {
        ("small", day(40), True),
        ("large", day(80), True),
    }
    assert sum(row[3] for row in scores) <= 5
    assert rows(isolation_anomalies(snapshot.repartition(7)), *columns) == scores


@pytest.mark.parametrize("days", [0, 1, 2, 30])
def test_isolation_forest_gives_identical_days_neutral_scores(spark, days):
    scored = isolation_anomalies(
        make_snapshot(spark, [make_ticket("1", 5, day(n)) for n in range(days)])
    )
    assert values(scored, "isolation_score") == pytest.approx([0.5] * days)


def test_ensemble_ranks_spike_first_and_detects_seasonal_anomaly(spark):
    rng, runs = random.Random(10), []
    for n in range(200):
        level = {150: 5000, 121: 700}.get(n, 1000 if n % 7 < 5 else 700)
        record_count = level + rng.randint(-20, 20)
        runs.append((day(n), record_count, Decimal(record_count * 50), 0))
    ranked = anomaly_ensemble(make_df(spark, RUN_METRICS, runs))
    anomalies = {row.report_date: row for row in ranked.collect()}
    assert sorted(row.rank for row in anomalies.values()) == list(
        range(1, len(anomalies) + 1)
    )
    assert len(anomalies) < 25
    assert (anomalies[day(150)].rank, anomalies[day(150)].votes) == (1, 3)
    assert anomalies[day(121)].detectors == "seasonal"
    assert rows(anomaly_ensemble(make_df(spark, RUN_METRICS, runs[:7]))) == []


def test_ensemble_detects_spike_in_earliest_runs(spark):
    rng = random.Random(11)
    record_counts = [
        (1000 + rng.randint(-20, 20)) * (900 if n == 3 else 1) for n in range(60)
    ]
    runs = [
        (day(n), count, Decimal(count * 50), 0) for n, count in enumerate(record_counts)
    ]
    anomalies = anomaly_ensemble(make_df(spark, RUN_METRICS, runs))
    assert rows(anomalies, "isolation_score", "report_date")[-1][1] == day(3)


def test_isolation_forest_is_fitted_on_all_rows(spark):
    outlier_flag = (col("id") == 12_345).cast("int")
    scored = isolation_scores(
        spark.range(50_000), [outlier_flag], ForestSettings(trees=3, depth=2)
    )
    (inlier_score, _), (outlier_score, outlier_count) = rows(
        scored.groupBy("isolation_score").count()
    )
    assert inlier_score < 0.5 and outlier_score > 0.95 and outlier_count == 1
