"""KPI aggregates and top-N rankings."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import rankings, totals
from kerbwatch.queries.inputs import PER_RUN, DataFolder, cast_decimals_to_double


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's record count, five amount totals, and camera and non-camera counts."""
    return cast_decimals_to_double(
        totals.compute_kpis(DataFolder(spark, data_dir).daily_snapshots(), PER_RUN)
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics each run adds to the history: records, amount due and camera tickets."""
    return cast_decimals_to_double(DataFolder(spark, data_dir).daily_metrics())


def camera_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of camera and non-camera tickets in each run."""
    return totals.camera_split(DataFolder(spark, data_dir).daily_snapshots(), PER_RUN)


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full pull over every combination of violation, county and agency."""
    return cast_decimals_to_double(
        totals.build_kpi_cube(DataFolder(spark, data_dir).snapshot())
    )


def open_balance_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's unpaid balances, bucketed by ticket age."""
    return cast_decimals_to_double(
        totals.compute_open_balance_aging(DataFolder(spark, data_dir).snapshot())
    )


def top_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common violation types in the full pull, with the amount due on each."""
    return cast_decimals_to_double(
        rankings.top_violations(DataFolder(spark, data_dir).snapshot())
    )


def top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five counties by amount due in each run."""
    snapshots_df = DataFolder(spark, data_dir).daily_snapshots()
    return cast_decimals_to_double(rankings.top_counties(snapshots_df, by=PER_RUN))


def county_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket count and amount due for the top ten counties by amount due."""
    snapshot_df = DataFolder(spark, data_dir).snapshot()
    return cast_decimals_to_double(
        rankings.top_counties(snapshot_df, limit=10).drop("rank")
    )


def agency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket count and amount due for the top ten agencies by ticket count."""
    return cast_decimals_to_double(
        rankings.top_agencies(DataFolder(spark, data_dir).snapshot()).drop("rank")
    )


def chart_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked values for each run's violation, county and agency bar charts."""
    snapshots_df = DataFolder(spark, data_dir).daily_snapshots()
    return cast_decimals_to_double(
        rankings.compute_chart_rankings(snapshots_df, PER_RUN)
    )
