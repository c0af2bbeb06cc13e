"""Data quality: the six snapshot checks, and profiling for issues that cleaning would mask."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_union,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    format_string,
    inline,
    lit,
    lower,
    map_keys,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType, StructType

from kerbwatch.functions.dates import parse_timestamp
from kerbwatch.functions.json_arrays import FIELD_MAP, parse_objects
from kerbwatch.functions.money import amount_or_zero, parse_amount
from kerbwatch.functions.text import strip_to_null
from kerbwatch.operators.cleaning import conform_schema
from kerbwatch.operators.ordering import first_row
from kerbwatch.runtime import checkpoint
from kerbwatch.schemas import AMOUNT_FIELDS, KEY, DIMENSION_FIELDS, REQUIRED_FIELDS


def check_aggregates(df: DataFrame) -> list[Column]:
    """Return the count expressions used by the checks. A missing column has no invalid rows."""

    def count_invalid(column: str, condition: Column) -> Column:
        return count_if(condition if column in df.columns else lit(False))

    return [
        count("*").alias("checked_rows"),
        count_invalid("amount_due", col("amount_due").try_cast("double") < 0).alias(
            "negative_rows"
        ),
        count_invalid("issue_date", col("issue_date").isNull()).alias("undated_rows"),
        count_invalid(KEY, col(KEY).isNull()).alias("keyless_rows"),
    ]


def with_check_results(counts: DataFrame, schema: StructType) -> DataFrame:
    """Evaluate the checks against a table's :func:`check_aggregates` counts and its ``schema``.

    Adds the array ``checks`` and the counts ``checks_passed`` and ``checks_failed``.
    """
    results = [
        struct(
            lit(check_no).alias("check_no"),
            lit(name).alias("check_name"),
            when(passed, "PASS").otherwise("FAIL").alias("result"),
            details.alias("details"),
        )
        for check_no, (name, (passed, details)) in enumerate(
            _check_definitions(schema).items(), start=1
        )
    ]
    failed_count = size(_failed_checks()).cast("long")
    return counts.withColumn("checks", array(*results)).withColumns(
        {"checks_passed": len(results) - failed_count, "checks_failed": failed_count}
    )


def format_failed_checks(template: str) -> Column:
    """Format the name and details of each failed entry in ``checks`` using ``template``."""
    return transform(
        _failed_checks(),
        lambda check: format_string(template, check["check_name"], check["details"]),
    )


def quality_checks(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per check with ``PASS`` or ``FAIL`` and details, from a single aggregation."""
    return _run_checks(df, by).select(*by, inline("checks"))


def summarise_checks(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report whether all checks passed, with one line of text per failure."""
    failure_messages = format_failed_checks("%s: %s")
    return _run_checks(df, by).select(
        *by,
        (col("checks_failed") == 0).alias("all_passed"),
        "checks_passed",
        "checks_failed",
        when(col("checks_failed") > 0, array_join(failure_messages, "\n")).alias(
            "failed_checks"
        ),
    )


def profile_raw_quality(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count missing, unparseable and whitespace-padded raw values per required field.

    The checks run on the cleaned snapshot, where an unparseable balance has already been coerced
    to 0. This profile exposes those coercions.
    """
    field, text = col("field_name"), col("text")
    is_unparseable = when(field.isin(*AMOUNT_FIELDS), parse_amount(text).isNull()).when(
        field == "issue_date", parse_timestamp(text).isNull()
    )
    return (
        conform_schema(raw)
        .unpivot(list(by), list(REQUIRED_FIELDS), "field_name", "raw_text")
        .withColumn("text", strip_to_null(col("raw_text")))
        .groupBy(*by, "field_name")
        .agg(
            count("*").alias("raw_rows"),
            count_if(text.isNull()).alias("missing_rows"),
            count_if(text.isNotNull() & is_unparseable).alias("invalid_rows"),
            count_if(text != col("raw_text")).alias("padded_rows"),
        )
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Count the records containing each field in the valid JSON files, per report date.

    A required field that the source dropped or renamed shows up as a low count, and its replacement
    as a non-required field. Records are pre-aggregated by field list before the names are exploded.
    """
    records_df = files.select(
        "report_date",
        explode(parse_objects(col("payload_text"), FIELD_MAP)).alias("record"),
    )
    schema_counts_df = records_df.groupBy(
        "report_date", map_keys("record").alias("names")
    ).count()
    field_names = explode(array_union("names", lit(list(REQUIRED_FIELDS))))
    records_with_field = when(
        array_contains("names", col("field_name")), col("count")
    ).otherwise(0)
    field_counts_df = checkpoint(
        schema_counts_df.withColumn("field_name", field_names)
        .groupBy("report_date", "field_name")
        .agg(
            F.sum("count").alias("asked"),
            F.sum(records_with_field).alias("records_with_field"),
        )
    )
    # Every record is checked for the key field, so its row (one per date) holds the date's total.
    totals_df = field_counts_df.filter(col("field_name") == KEY).select(
        "report_date", col("asked").alias("total_records")
    )
    return field_counts_df.join(broadcast(totals_df), "report_date").select(
        "report_date",
        "field_name",
        col("field_name").isin(*REQUIRED_FIELDS).alias("is_required"),
        "total_records",
        "records_with_field",
    )


def find_unreconciled_balances(records: DataFrame) -> DataFrame:
    """Return typed records whose balance differs from charges minus reductions and payments.

    No check validates the magnitude of a balance, so a mistyped or unparseable one silently affects
    every total. ``records`` must still include the extra string column ``reduction_amount``.
    """
    charges = col("fine_amount") + col("penalty_amount") + col("interest_amount")
    expected_due = (
        charges - amount_or_zero(col("reduction_amount")) - col("payment_amount")
    )
    return (
        records.select(
            KEY, "violation", "amount_due", expected_due.alias("expected_due")
        )
        .withColumn("difference", col("amount_due") - col("expected_due"))
        .filter(col("difference") != 0)
    )


def find_name_variants(snapshot: DataFrame) -> DataFrame:
    """Find names that differ from a more common one only in case, spacing or punctuation.

    Cleaning never merges names, so a variant's tickets do not count towards ``usual_name`` in any
    ranking. Spellings are aggregated, then matched on a normalised key to avoid pairwise comparison.
    """
    normalised_name = regexp_replace(lower("name"), r"[^\p{L}\p{M}\p{N}]+", "")
    name_counts_df = checkpoint(
        snapshot.unpivot([], list(DIMENSION_FIELDS), "field_name", "name")
        .groupBy("field_name", "name")
        .agg(count("*").alias("records"))
        .withColumn("letters", normalised_name)
    )
    join_keys = ["field_name", "letters"]
    canonical_df = first_row(
        name_counts_df, join_keys, [desc("records"), "name"]
    ).withColumnsRenamed({"name": "usual_name", "records": "usual_records"})
    return (
        name_counts_df.join(canonical_df, join_keys)
        .filter(col("name") != col("usual_name"))
        .drop("letters")
    )


def _run_checks(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return with_check_results(df.groupBy(*by).agg(*check_aggregates(df)), df.schema)


def _failed_checks() -> Column:
    return F.filter("checks", lambda check: check["result"] == "FAIL")


def _check_definitions(schema: StructType) -> dict[str, tuple[Column, Column]]:
    """Map each check's published name to its pass condition and details, in report order."""

    def build_schema_check(
        invalid_cols: list[str], pass_message: str, label: str
    ) -> tuple[Column, Column]:
        return lit(not invalid_cols), lit(
            f"{label}: {invalid_cols}" if invalid_cols else pass_message
        )

    def build_row_check(count_col: str, label: str) -> tuple[Column, Column]:
        return col(count_col) == 0, format_string(f"{label}: %d", count_col)

    missing_cols = [field for field in REQUIRED_FIELDS if field not in schema.names]
    non_numeric_cols = [
        field
        for field in AMOUNT_FIELDS
        if field in schema.names and not isinstance(schema[field].dataType, NumericType)
    ]
    return {
        "API returned data": (
            col("checked_rows") > 0,
            format_string("Rows available: %,d", "checked_rows"),
        ),
        "Required columns present": build_schema_check(
            missing_cols, "All required columns are present.", "Missing columns"
        ),
        "Numeric fields converted successfully": build_schema_check(
            non_numeric_cols,
            "Numeric columns are typed correctly.",
            "Non-numeric columns",
        ),
        "No negative amount_due values": build_row_check(
            "negative_rows", "Negative amount_due rows"
        ),
        "issue_date parsed successfully": build_row_check(
            "undated_rows", "Rows with invalid issue_date"
        ),
        "summons_number not null": build_row_check(
            "keyless_rows", "Rows with null summons_number"
        ),
    }
