"""Data quality queries for raw and cleaned pulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbwatch.operators import quality
from kerbwatch.operators.cleaning import deduplicate_records
from kerbwatch.queries.inputs import PER_RUN, DataFolder, cast_decimals_to_double


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results and details of the six quality checks for each run's snapshot."""
    return quality.quality_checks(
        DataFolder(spark, data_dir).daily_snapshots(), PER_RUN
    )


def failed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per failed quality check."""
    return (
        quality_checks(spark, data_dir).filter(col("result") == "FAIL").drop("result")
    )


def quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each run passed all checks, with the details of any failures."""
    return quality.summarise_checks(
        DataFolder(spark, data_dir).daily_snapshots(), PER_RUN
    )


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and untrimmed values per pull and field before cleaning."""
    return quality.profile_raw_quality(
        DataFolder(spark, data_dir).table("daily_pulls"), PER_RUN
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON records containing each field per date to detect dropped or renamed fields."""
    return quality.detect_schema_drift(
        DataFolder(spark, data_dir).table("payload_files")
    )


def unreconciled_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets in the full pull whose balance does not reconcile with their other amounts."""
    tickets_df = deduplicate_records(DataFolder(spark, data_dir).records(), by=())
    return cast_decimals_to_double(quality.find_unreconciled_balances(tickets_df))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants of the same violation, county or agency in the full pull."""
    return quality.find_name_variants(DataFolder(spark, data_dir).snapshot())
