"""Helpers for adding columns to a DataFrame while preserving its existing columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_count,
    struct,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Return 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), body)[0]


def wrap_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` without name clashes."""
    aliased_columns = (column.alias(name) for name, column in temp_columns.items())
    return df.select(struct("*").alias("row"), *aliased_columns)


def unwrap_row(df: DataFrame, *added_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_columns``, replacing same-named fields."""
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(col("row").getField(name).alias(name) for name in input_columns),
        *added_columns
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add an expensive struct's fields as columns, evaluated once regardless of later filters."""
    expanded_df = df.select(struct("*").alias("row"), inline(array(struct_expr)))
    return unwrap_row(expanded_df, *expanded_df.columns[1:])
