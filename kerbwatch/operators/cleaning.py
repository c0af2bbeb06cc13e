"""Clean and deduplicate raw records into snapshots with one typed row per summons.

Spark rows are unordered, so raw records store their ingestion order: ``ingest_seq`` numbers each
ingested unit (a record, file or page) and ``position``, if present, numbers the records within it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, lit, struct

from kerbwatch.functions.dates import parse_timestamp
from kerbwatch.functions.evaluation import built_once
from kerbwatch.functions.money import amount_or_zero
from kerbwatch.functions.text import strip_to_null
from kerbwatch.operators.ordering import first_row
from kerbwatch.operators.skew import (
    HOT_GROUP_ROWS,
    explode_salts,
    salt,
    with_salt_bucket_count,
)
from kerbwatch.schemas import (
    AMOUNT_FIELDS,
    KEY,
    DIMENSION_FIELDS,
    REQUIRED_FIELDS,
    SNAPSHOT,
    TICKET_FIELDS,
)
from kerbwatch.settings import CAMERA_VIOLATIONS

UNKNOWN_NAME = "Unknown"


def arrival_order(records: DataFrame) -> list[str]:
    """Return the columns that sort ``records`` in ingestion order."""
    return (
        ["ingest_seq", "position"] if "position" in records.columns else ["ingest_seq"]
    )


def with_report_date(records: DataFrame, report_date: date) -> DataFrame:
    """Add a constant ``report_date`` column identifying the run."""
    return records.withColumn("report_date", lit(report_date.isoformat()).cast("date"))


def conform_schema(raw: DataFrame) -> DataFrame:
    """Cast the ten required fields to string, adding missing ones as null."""
    dtypes = dict(raw.dtypes)
    casts = {
        field: (col(field) if field in dtypes else lit(None)).cast("string")
        for field in REQUIRED_FIELDS
        if dtypes.get(field) != "string"
    }
    return raw.withColumns(casts) if casts else raw


@built_once
def typed_field(field: str) -> Column:
    """Return an expression that cleans and parses a required string field.

    Blank keys become null, blank dimensions ``Unknown``, unparseable amounts 0 and unparseable
    dates null. Case, internal whitespace and leading zeros are preserved.
    """
    raw_value = col(field)
    if field in AMOUNT_FIELDS:
        return amount_or_zero(raw_value)
    if field in DIMENSION_FIELDS:
        return coalesce(strip_to_null(raw_value), lit(UNKNOWN_NAME))
    return (
        parse_timestamp(raw_value)
        if field == "issue_date"
        else strip_to_null(raw_value)
    )


def normalize_records(
    raw: DataFrame, camera_violations: Sequence[str] = CAMERA_VIOLATIONS
) -> DataFrame:
    """Clean the required fields and flag camera tickets, preserving all rows and other columns."""
    typed = conform_schema(raw).withColumns(
        {field: typed_field(field) for field in REQUIRED_FIELDS}
    )
    return typed.withColumn(
        "is_camera_violation", col("violation").isin(*camera_violations)
    )


def deduplicate_records(
    records: DataFrame, by: Sequence[str] = ("report_date",)
) -> DataFrame:
    """Keep the earliest ingested typed record per summons. Null keys are treated as equal."""
    return first_row(records, [KEY, *by], arrival_order(records))


def clean_snapshots(
    pulls: DataFrame,
    camera_violations: Sequence[str] = CAMERA_VIOLATIONS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Clean ``pulls`` into one snapshot per ``report_date``, using a single shuffle."""
    records = normalize_records(pulls, camera_violations)
    return deduplicate_records(records, [*by, "report_date"]).select(
        *by, *SNAPSHOT.names
    )


def clean_snapshot(
    pull: DataFrame,
    report_date: date,
    camera_violations: Sequence[str] = CAMERA_VIOLATIONS,
) -> DataFrame:
    """Clean a single pull into the snapshot for ``report_date``."""
    return clean_snapshots(with_report_date(pull, report_date), camera_violations)


def audit_duplicates(records: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """List typed records dropped by :func:`deduplicate_records`, flagging conflicting values.

    A placeholder key can heavily skew a pull. Keys with more than ``hot_rows`` rows are salted,
    and the retained record is replicated to every salt bucket for comparison.
    """
    keys = [KEY, "report_date"]
    order = arrival_order(records)
    unsalted = with_salt_bucket_count(records, keys, hot_rows).select(
        *keys, *order, *TICKET_FIELDS, "ways"
    )
    num_buckets = col("ways")
    salted = unsalted.withColumn("salt", salt(order, num_buckets)).unionByName(
        first_row(unsalted.filter(num_buckets.isNotNull()), keys, order).withColumn(
            "salt", explode_salts(num_buckets)
        )
    )
    window = Window.partitionBy(*keys, "salt").orderBy(*order)
    record = struct(
        struct(*order).alias("arrival"), struct(*TICKET_FIELDS).alias("ticket")
    )
    return (
        salted.withColumn("own", record)
        .withColumn(
            "kept", first("own").over(window.rowsBetween(Window.unboundedPreceding, 0))
        )
        .filter(col("own.arrival") != col("kept.arrival"))
        .select(
            "own.arrival.*",
            "report_date",
            KEY,
            *(col(f"kept.arrival.{name}").alias(f"kept_{name}") for name in order),
            (col("own.ticket") != col("kept.ticket")).alias("differs"),
        )
    )
