"""Readers for JSON files that each hold an array of records.

A JSON array is not splittable, so each file is parsed by one task and parallelism depends on the
number of files.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    posexplode,
    regexp_replace,
    try_validate_utf8,
    when,
    zip_with,
)

from kerbwatch.functions.evaluation import evaluate_once
from kerbwatch.functions.json_arrays import (
    restore_number_literals,
    extract_raw_elements,
    parse_objects,
    quote_float_literals,
)
from kerbwatch.functions.text import strip_to_null
from kerbwatch.operators.cleaning import with_report_date
from kerbwatch.operators.ordering import number_rows
from kerbwatch.operators.skew import broadcast_if_small
from kerbwatch.runtime import checkpoint
from kerbwatch.schemas import PAYLOAD_FILES, REQUIRED_FIELDS
from kerbwatch.sources.errors import SourceReadError, raise_on_errors
from kerbwatch.storage import folders


def read_json_pull(
    spark: SparkSession, paths: Sequence[str], report_date: date
) -> DataFrame:
    """Read the raw records at ``paths``. Raises ``SourceReadError`` if any file is invalid."""
    files = read_payload_files(spark, paths, report_date)
    raise_on_errors(invalid_files(files), "invalid-files")
    return checkpoint(parse_payload_records(files))


def read_payload_files(
    spark: SparkSession, paths: Sequence[str], report_date: date
) -> DataFrame:
    """Read each file's full text into one row, assigning ``file_id`` in file name order."""
    binary_df = spark.read.format("binaryFile").load(list(paths))
    file_count = folders.count_input_files(binary_df)
    if not file_count:
        raise SourceReadError(f"no files have been delivered to {', '.join(paths)}")
    payloads = binary_df.select(
        _normalize_uri(col("_metadata.file_path")).alias("file_name"),
        try_validate_utf8(col("content").cast("string")).alias("payload_text"),
    )
    if payloads.count() < file_count:
        # The scan skips zero-byte files, but they are invalid payloads and must be reported.
        listed_files = spark.createDataFrame(binary_df.inputFiles(), "string")
        file_names = listed_files.select(
            _normalize_uri(col("value")).alias("file_name")
        )
        empty_files = file_names.subtract(payloads.select("file_name"))
        payloads = payloads.unionByName(empty_files, allowMissingColumns=True)
    file_ids = number_rows(payloads.select("file_name"), [], ["file_name"], "file_id")
    files = payloads.join(broadcast_if_small(checkpoint(file_ids)), "file_name")
    return with_report_date(files, report_date).select(*PAYLOAD_FILES.names)


def explode_json_arrays(
    texts: DataFrame, text_column: str, include_record_json: bool = True
) -> DataFrame:
    """Explode each valid JSON array into one row per object. Invalid input yields no rows.

    Each row has the other columns of ``texts``, a zero-based ``position`` and the ten required
    fields as strings. ``include_record_json`` adds ``record_json``, the object with all its fields,
    which the archive needs and which costs a second parse.
    """
    passthrough_columns = [name for name in texts.columns if name != text_column]
    text = col(text_column)
    record = col("_record")
    quoted_df = texts.withColumn(text_column, quote_float_literals(text))
    records, field_names = parse_objects(text, quote=False), REQUIRED_FIELDS
    if include_record_json:
        raw_objects = extract_raw_elements(text, quote=False)
        records = zip_with(
            records,
            raw_objects,
            lambda parsed, raw: parsed.withField("record_json", raw),
        )
        field_names = (*field_names, "record_json")
    return quoted_df.select(
        *passthrough_columns, posexplode(records).alias("position", "_record")
    ).select(
        *passthrough_columns,
        "position",
        *(restore_number_literals(record[name]).alias(name) for name in field_names),
    )


def parse_payload_records(
    files: DataFrame, include_record_json: bool = True
) -> DataFrame:
    """Parse valid files with :func:`explode_json_arrays`, using ``file_id`` as ``ingest_seq``."""
    return explode_json_arrays(
        files.withColumn("ingest_seq", col("file_id")),
        "payload_text",
        include_record_json,
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add a ``record_count`` for valid files and an ``error`` for invalid ones."""
    text = col("payload_text")
    error = (
        when(col("record_count").isNotNull(), None)
        .when(strip_to_null(text).isNull(), "the file is empty")
        .when(~text.rlike(r"^\s*\["), "the file is not a JSON array")
        .otherwise("the array is malformed or holds something other than objects")
    )
    record_count = evaluate_once(array_size(parse_objects(text)))
    return files.withColumn("record_count", record_count).withColumn("error", error)


def invalid_files(files: DataFrame) -> DataFrame:
    """Each file that is not one JSON array of objects, by name and with its ``error``."""
    invalid_df = validate_files(files).filter(col("record_count").isNull())
    return invalid_df.select("file_id", "report_date", "file_name", "error")


def _normalize_uri(uri: Column) -> Column:
    """Normalize a URI, since listings return ``file:///a`` where scans return ``file:/a``."""
    return regexp_replace(uri, "^([^:/]+):///", "$1:/")
