"""Queries that compare consecutive daily pulls."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import comparison, lifecycle
from kerbwatch.operators.summary import build_run_summaries
from kerbwatch.queries.inputs import DataFolder, cast_decimals_to_double
from kerbwatch.schemas import SUMMARY


def new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summonses in each run that were absent from the previous run."""
    data = DataFolder(spark, data_dir)
    return comparison.find_new_keys(data.daily_records(), data.calendar())


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summonses resolved or missing since the previous run."""
    data = DataFolder(spark, data_dir)
    return comparison.find_missing_keys(data.daily_records(), data.calendar())


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary that each run would publish, without writing to the store."""
    data = DataFolder(spark, data_dir)
    calendar = data.calendar()
    churn = comparison.compute_key_churn(data.daily_records(), calendar)
    summaries = build_run_summaries(data.daily_snapshots(), calendar, churn)
    return cast_decimals_to_double(summaries.select(*SUMMARY.names))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's new and missing summons counts and its row count and amount due deltas."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        comparison.diff_snapshots(data.daily_records(), data.calendar())
    )


def group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run-over-run changes in ticket count and amount due per violation type."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        comparison.compute_group_changes(data.daily_snapshots(), data.calendar())
    )


def biggest_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 10 violation types by absolute change in ticket count."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        comparison.rank_top_movers(data.daily_snapshots(), data.calendar())
    )


def trend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the issue days restated in each run by late, corrected, paid or missing tickets."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        comparison.find_trend_restatements(data.daily_snapshots(), data.calendar())
    )


def changed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find summonses whose balance or attributes changed between runs, which a key diff misses."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        lifecycle.find_changed_records(data.daily_snapshots(), data.calendar())
    )


def amount_due_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run's change in amount due into new, missing, increased and decreased balances."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        comparison.compute_amount_due_bridge(data.daily_records(), data.calendar())
    )


def summons_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 versions of each summons, with validity dates, from the daily snapshots."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        lifecycle.build_summons_versions(data.daily_snapshots(), data.calendar())
    )


def missing_key_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each run's missing summonses by whether they reappear, were settled or were open."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        lifecycle.classify_missing_keys(data.daily_snapshots(), data.calendar())
    )


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting lag in days per agency, showing how long recent days stay undercounted."""
    data = DataFolder(spark, data_dir)
    return lifecycle.compute_reporting_lag(data.daily_records(), data.calendar())
