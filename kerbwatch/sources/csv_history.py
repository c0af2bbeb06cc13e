"""Readers for snapshots and run metrics stored as untyped CSV."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    format_string,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    when,
)

from kerbwatch.functions.dates import (
    parse_stored_date,
    parse_stored_timestamp,
    parse_timestamp,
)
from kerbwatch.functions.money import amount_or_zero, parse_amount
from kerbwatch.functions.text import strip
from kerbwatch.operators.ordering import first_row
from kerbwatch.schemas import (
    AMOUNT_FIELDS,
    KEY,
    DIMENSION_FIELDS,
    RUN_METRIC_NAMES,
    RUN_METRICS,
    SNAPSHOT,
    SNAPSHOT_LINES,
    TEXT,
    build_schema,
)
from kerbwatch.storage.tables import Table

# An RFC 4180 field: either quoted with inner quotes doubled, or free of quotes and separators.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_RECORD_PATTERN = rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(SNAPSHOT) - 1}}}(?:\r?\n|\r)?\z"
# A comma and the field after it, capturing the field without its enclosing quotes.
_FIELD_CONTENT_PATTERN = r',"?((?<=")(?:[^"]++|"")*+|[^",\r\n]*+)"?'
_HEADER_PATTERN = rf'^("?){KEY}\1(?:,|\R?\z)'


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Parse the CSV records in ``csv_line`` into typed columns, keeping ``line_id``.

    Header lines and lines that are not twelve well-formed fields are skipped. ``from_csv`` would
    pad a truncated line with nulls and accept an unclosed quote, so a strict regex is used instead.
    """
    line = col("csv_line")
    return _parse_csv_records(
        lines.filter(line.rlike(_RECORD_PATTERN) & ~line.rlike(_HEADER_PATTERN)),
        line,
        ["line_id"],
    )


def validate_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_snapshot_lines`, but keep malformed or undated lines with an ``error``.

    ``file_name`` and ``csv_line`` are null for valid lines. Headers and blank lines are dropped.
    """
    line = col("csv_line")
    is_record = col("is_record")
    data_lines = lines.filter(line.rlike(r"\S") & ~line.rlike(_HEADER_PATTERN))
    flagged_df = data_lines.withColumn("is_record", line.rlike(_RECORD_PATTERN))
    error = when(~is_record, f"not {len(SNAPSHOT)} well-formed fields").when(
        col("report_date").isNull(), "no readable report date"
    )
    error_context = {
        name: when(col("error").isNotNull(), col(name))
        for name in ("file_name", "csv_line")
    }
    typed_df = _parse_csv_records(
        flagged_df, when(is_record, line), [*SNAPSHOT_LINES.names, "is_record"]
    )
    return (
        typed_df.withColumn("error", error).withColumns(error_context).drop("is_record")
    )


def read_snapshot_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV snapshot records as ``line_id``, ``file_name`` and ``csv_line``.

    A record may span lines, so files are never split and the ids follow record order. A record with
    the wrong number of fields keeps its raw text; other records are quoted only where necessary.
    """
    string_schema = build_schema(**dict.fromkeys(SNAPSHOT.names, TEXT), malformed=TEXT)
    records = spark.read.csv(
        list(paths),
        string_schema,
        escape='"',
        multiLine=True,
        columnNameOfCorruptRecord="malformed",
    )

    def format_csv_field(name: str) -> Column:
        text = coalesce(name, lit(""))
        quoted = format_string('"%s"', replace(text, lit('"'), lit('""')))
        return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)

    return records.select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        coalesce(
            "malformed", concat_ws(",", *map(format_csv_field, SNAPSHOT.names))
        ).alias("csv_line"),
    )


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot from CSV files, or return an empty one if there are none.

    Keys stay strings to preserve leading zeros. Values that cannot be parsed become null.
    """
    string_schema = build_schema(**dict.fromkeys(SNAPSHOT.names, TEXT))
    return _cast_snapshot_columns(
        Table(spark, path, string_schema, "csv").read(), parse_timestamp
    )


def parse_run_history(lines: DataFrame) -> DataFrame:
    """Parse run metrics and deduplicate by date, keeping the row with the highest ``line_no``.

    Lines without a valid date are dropped, and unparseable metrics default to 0.
    """
    metric_columns = [
        amount_or_zero(col(name)).cast(RUN_METRICS[name].dataType).alias(name)
        for name in RUN_METRIC_NAMES
    ]
    report_date = parse_timestamp(col("report_date")).cast("date")
    typed_df = lines.select(
        "line_no", report_date.alias("report_date"), *metric_columns
    )
    latest_df = first_row(
        typed_df.dropna(subset="report_date"), ["report_date"], [desc("line_no")]
    )
    return latest_df.drop("line_no")


def read_run_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one CSV file with :func:`parse_run_history`. A missing file yields no rows."""
    string_schema = build_schema(**dict.fromkeys(RUN_METRICS.names, TEXT))
    # A multi-line CSV file is never split, so the generated ids follow line order.
    lines = Table(spark, path, string_schema, "csv").read()
    return parse_run_history(lines.withColumn("line_no", monotonically_increasing_id()))


def _parse_csv_records(
    lines: DataFrame, record: Column, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_columns`` and the typed fields of a well-formed or null ``record``."""
    fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_CONTENT_PATTERN)
    ).alias("fields")
    unescaped_columns = {
        name: when(col(name) != "", replace(name, lit('""'), lit('"')))
        for name in (KEY, *DIMENSION_FIELDS)
    }
    field_columns = [
        get("fields", index).alias(name) for index, name in enumerate(SNAPSHOT.names)
    ]
    raw_df = lines.select(*passthrough_columns, fields).select(
        *passthrough_columns, *field_columns
    )
    return _cast_snapshot_columns(
        raw_df.withColumns(unescaped_columns), parse_stored_timestamp
    )


def _cast_snapshot_columns(
    texts: DataFrame, parse_issue_date: Callable[[Column], Column]
) -> DataFrame:
    camera_flag = lower(strip(col("is_camera_violation")))
    return texts.withColumns(
        {
            "issue_date": parse_issue_date(col("issue_date")),
            **{name: parse_amount(col(name)) for name in AMOUNT_FIELDS},
            "is_camera_violation": when(
                camera_flag.isin("true", "false"), camera_flag == "true"
            ),
            "report_date": parse_stored_date(col("report_date")),
        }
    )
