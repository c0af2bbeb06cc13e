"""Queries based on sketches and statistical models."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.models import (
    baselines,
    ensemble,
    forecast,
    isolation,
    propensity,
    shifts,
)
from kerbwatch.operators import sketches
from kerbwatch.operators.runs import (
    build_calendar_from_dates,
    report_date_in,
    collect_report_dates,
)
from kerbwatch.queries.inputs import ISSUE_RANGE, DataFolder, cast_decimals_to_double


def approx_distinct_summonses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct summons counts over the last seven runs and over all runs to date."""
    return sketches.estimate_distinct_summonses(
        DataFolder(spark, data_dir).daily_records()
    )


def approx_snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared, new and missing summonses for each pair of runs."""
    return sketches.estimate_snapshot_churn(DataFolder(spark, data_dir).daily_records())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of open balances per violation type."""
    return sketches.estimate_open_balance_quantiles(
        DataFolder(spark, data_dir).snapshot()
    )


def robust_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline daily volume per violation type, iteratively removing outlier days."""
    return baselines.robust_baselines(DataFolder(spark, data_dir).snapshot())


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the days on which a violation type's volume had a sustained level shift."""
    return shifts.detect_level_shifts(
        DataFolder(spark, data_dir).snapshot(), *ISSUE_RANGE
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of daily volume per violation type from weekly seasonality and trend."""
    return forecast.daily_volume_forecast(
        DataFolder(spark, data_dir).snapshot(), *ISSUE_RANGE
    )


def payment_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each open ticket in the latest run is settled by the next."""
    data = DataFolder(spark, data_dir)
    snapshots = data.daily_snapshots()
    dates = collect_report_dates(data.table("daily_pulls"))
    training_df = propensity.build_settlement_examples(
        snapshots, build_calendar_from_dates(spark, dates)
    )
    model = propensity.fit_settlement_model(training_df)
    return cast_decimals_to_double(
        propensity.score_open_tickets(
            snapshots.filter(report_date_in(dates[-1:])), model
        )
    )


def isolation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier scores per county and issue day from count, amount due and camera count."""
    return cast_decimals_to_double(
        isolation.isolation_anomalies(DataFolder(spark, data_dir).snapshot())
    )


def anomaly_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank anomalous runs using an ensemble of the threshold, seasonal and isolation detectors."""
    return ensemble.anomaly_ensemble(DataFolder(spark, data_dir).all_metrics())
