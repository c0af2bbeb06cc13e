"""Queries for each step of cleaning and filtering the full pull."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import cleaning
from kerbwatch.operators.filters import select_pull
from kerbwatch.queries.inputs import DataFolder, cast_decimals_to_double
from kerbwatch.schemas import AMOUNT_FIELDS, KEY, DIMENSION_FIELDS, REQUIRED_FIELDS
from kerbwatch.settings import PullFilter

FILTER_RANGE = {"start_date": date(2024, 10, 1), "end_date": date(2025, 6, 30)}


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the full pull into a typed snapshot, keeping the first record per summons."""
    return cast_decimals_to_double(DataFolder(spark, data_dir).snapshot())


def normalize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's trimmed key and dimensions, plus its camera violation flag."""
    records = DataFolder(spark, data_dir).records()
    return records.select("ingest_seq", KEY, *DIMENSION_FIELDS, "is_camera_violation")


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five monetary amounts of each raw record, defaulting invalid values to 0."""
    return cast_decimals_to_double(
        DataFolder(spark, data_dir).records().select("ingest_seq", *AMOUNT_FIELDS)
    )


def parse_issue_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw record's issue date from any supported format; invalid dates become null."""
    return DataFolder(spark, data_dir).records().select("ingest_seq", "issue_date")


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily pulls' dropped duplicates and whether each differs from the kept record."""
    return cleaning.audit_duplicates(DataFolder(spark, data_dir).daily_records())


def filter_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a positive balance."""
    return _load_filtered_records(spark, data_dir, PullFilter(open_only=True))


def filter_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return camera ticket records."""
    return _load_filtered_records(spark, data_dir, PullFilter(camera_only=True))


def filter_issue_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records issued within :data:`FILTER_RANGE`, including the entire end date."""
    return _load_filtered_records(spark, data_dir, PullFilter(**FILTER_RANGE))


def filter_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unpaid camera tickets issued within :data:`FILTER_RANGE`, including duplicates."""
    return _load_filtered_records(
        spark, data_dir, PullFilter(open_only=True, camera_only=True, **FILTER_RANGE)
    )


def _load_filtered_records(
    spark: SparkSession, data_dir: str, pull_filter: PullFilter
) -> DataFrame:
    filtered_df = select_pull(
        DataFolder(spark, data_dir).table("violation_records"), pull_filter
    )
    return cast_decimals_to_double(
        cleaning.normalize_records(filtered_df).select("ingest_seq", *REQUIRED_FIELDS)
    )
