"""Render small result tables as Markdown sections, for any number of report dates at once.

Pass only the rows to display: all rows for a date are collected into a single string.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_number,
    format_string,
    inline,
    lit,
    regexp_replace,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.types import DecimalType, IntegralType, NumericType, StructField

from kerbwatch.functions.printing import count_text, dollar_text
from kerbwatch.schemas import REPORT_SECTIONS

_TOTAL_COLUMNS = ("violations_count", "amount_due")


@dataclass(frozen=True)
class Section:
    """A report section. ``texts`` has a row per date with content; other dates use ``if_empty``."""

    texts: DataFrame
    if_empty: str


def render_lines(
    rows: DataFrame,
    line: Column,
    order_by: str,
    entry: str,
    if_empty: str,
    heading: str | None = None,
) -> Section:
    """Render ``heading`` and each row's ``line`` per date. ``entry`` is the row label column."""
    entry_label = col(entry).cast("string").alias("entry")
    sorted_rows = sort_array(
        collect_list(struct(order_by, entry_label, line.alias("line")))
    )
    totals = [
        (F.sum(column) if column in rows.columns else lit(None))
        .cast(REPORT_SECTIONS[column].dataType)
        .alias(column)
        for column in _TOTAL_COLUMNS
    ]
    rendered_df = rows.groupBy("report_date").agg(
        count("*").alias("entry_count"),
        array_join(sorted_rows["entry"], "|", "").alias("entries"),
        *totals,
        concat_ws("\n", lit(heading).cast("string"), sorted_rows["line"]).alias("body"),
    )
    return Section(rendered_df, if_empty)


def table(rows: DataFrame, entry: str, if_empty: str) -> Section:
    """Render all columns except ``report_date`` as a Markdown table sorted by its first column.

    See :func:`render_lines` for the parameters.
    """
    display_schema = rows.drop("report_date").schema
    headers = " | ".join(
        name.replace("_", " ").capitalize() for name in display_schema.names
    )
    heading = f"| {headers} |\n|{' --- |' * len(display_schema)}"
    line = format_string("| %s |", concat_ws(" | ", *map(_format_cell, display_schema)))
    return render_lines(rows, line, display_schema.names[0], entry, if_empty, heading)


def format_metric_item(df: DataFrame, column: str, label: str) -> Column:
    """Format a count or dollar amount as a Markdown list item."""
    is_money = isinstance(df.schema[column].dataType, DecimalType)
    formatter = dollar_text if is_money else count_text
    return concat(lit(f"- {label}: "), formatter(col(column)))


def number_sections(
    runs: DataFrame, sections: Mapping[str, Section], titles: Sequence[str]
) -> DataFrame:
    """Return one row per date in ``runs`` and section, numbered by position in ``titles``."""
    section_structs = [
        struct(
            lit(titles.index(title) + 1).alias("section_no"),
            lit(title).alias("section"),
            lit(section.if_empty).alias("if_empty"),
        )
        for title, section in sections.items()
    ]
    section_dfs = [
        section.texts.withColumn("section", lit(title))
        for title, section in sections.items()
    ]
    return (
        runs.select("report_date", inline(array(*section_structs)))
        .join(reduce(DataFrame.union, section_dfs), ["report_date", "section"], "left")
        .withColumn("entry_count", zeroifnull("entry_count"))
        .withColumn("body", coalesce("body", "if_empty"))
        .select(*REPORT_SECTIONS.names)
    )


def render_documents(sections: DataFrame, title: Column) -> DataFrame:
    """Concatenate ``title`` and the :func:`number_sections` output into one ``text`` per date."""
    section_text = concat(lit("## "), "section", lit("\n\n"), "body").alias("chapter")
    sorted_sections = sort_array(collect_list(struct("section_no", section_text)))[
        "chapter"
    ]
    text = concat_ws("\n\n", concat(lit("# "), title), sorted_sections)
    return sections.groupBy("report_date").agg(text.alias("text"))


def _format_cell(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        text = format_number(
            field.name, 0 if isinstance(field.dataType, IntegralType) else 2
        )
    else:
        single_line = regexp_replace(col(field.name).cast("string"), r"\R", " ")
        text = regexp_replace(single_line, r"[\\|<]", r"\\$0")
    return coalesce(text, lit(""))
