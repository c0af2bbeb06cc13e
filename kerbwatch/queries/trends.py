"""Time series aggregated by issue date."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import trends
from kerbwatch.queries.inputs import PER_RUN, DataFolder, cast_decimals_to_double


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket count, amount due and payments per issue day."""
    return cast_decimals_to_double(
        trends.daily_trend(DataFolder(spark, data_dir).snapshot())
    )


def weekday_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket count and amount due per day of the week."""
    return cast_decimals_to_double(
        trends.weekday_trend(DataFolder(spark, data_dir).snapshot())
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket count and amount due per issue month."""
    return cast_decimals_to_double(
        trends.monthly_trend(DataFolder(spark, data_dir).snapshot())
    )


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket count and amount due per hour of the day."""
    return cast_decimals_to_double(
        trends.hourly_trend(DataFolder(spark, data_dir).snapshot())
    )


def rolling_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trend with rolling averages over the last seven days that had tickets."""
    return cast_decimals_to_double(
        trends.rolling_daily_metrics(DataFolder(spark, data_dir).snapshot())
    )


def recent_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trend for each run's 14 most recent issue days, as shown in its report."""
    snapshots_df = DataFolder(spark, data_dir).daily_snapshots()
    return cast_decimals_to_double(trends.recent_daily_trend(snapshots_df, by=PER_RUN))


def violation_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ticket count and amount due for the five most frequent violation types."""
    return cast_decimals_to_double(
        trends.top_series(DataFolder(spark, data_dir).snapshot(), "violation")
    )


def agency_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ticket count and amount due for the top five agencies by ticket count."""
    return cast_decimals_to_double(
        trends.top_series(DataFolder(spark, data_dir).snapshot(), "issuing_agency")
    )


def violation_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot :func:`violation_time_series` into a day-by-violation matrix, filling gaps with 0."""
    return trends.pivot_series(
        violation_time_series(spark, data_dir), "violation", "violation"
    )


def agency_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot :func:`agency_daily_trend` into a day-by-agency matrix, filling gaps with 0."""
    return trends.pivot_series(
        agency_daily_trend(spark, data_dir), "issuing_agency", "agency"
    )
