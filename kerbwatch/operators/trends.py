"""Time series by ticket issue day.

Tickets are always aggregated first. Windows and arrays here hold one entry per calendar day, so
their size does not grow with the number of tickets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    element_at,
    get,
    inline,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    substring,
    trunc,
    try_element_at,
    weekday,
    when,
)

from kerbwatch.functions.dates import WEEKDAYS
from kerbwatch.operators.ordering import top_rows
from kerbwatch.operators.tallies import as_dated_aggregate, aggregate_tickets

_VOLUME_COLUMNS = ("violations_count", "amount_due")


def daily_trend(tickets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ticket count, amount due and payments by issue day. Missing days are not filled."""
    return aggregate_tickets(as_dated_aggregate(tickets), *by, "issue_day").select(
        *by, "issue_day", *_VOLUME_COLUMNS, "payments"
    )


def weekday_trend(tickets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ticket count and amount due by day of the week (Monday is 1)."""
    weekday_totals = aggregate_tickets(
        as_dated_aggregate(tickets), *by, (weekday("issue_day") + 1).alias("weekday_no")
    )
    weekday_name = element_at(lit(list(WEEKDAYS)), col("weekday_no"))
    return weekday_totals.select(
        *by, "weekday_no", weekday_name.alias("weekday"), *_VOLUME_COLUMNS
    )


def monthly_trend(tickets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ticket count and amount due by issue month, formatted as ``yyyy-MM``."""
    monthly_totals = aggregate_tickets(
        as_dated_aggregate(tickets), *by, trunc("issue_day", "month").alias("month")
    )
    month_label = substring(col("month").cast("string"), 1, 7)
    return monthly_totals.select(
        *by, month_label.alias("issue_month"), *_VOLUME_COLUMNS
    )


def hourly_trend(tickets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ticket count and amount due by hour of day. Date-only values fall in hour 0."""
    return aggregate_tickets(as_dated_aggregate(tickets), *by, "issue_hour").select(
        *by, "issue_hour", *_VOLUME_COLUMNS
    )


def rolling_daily_metrics(tickets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the daily trend with rolling averages over the last seven days that had tickets."""
    rolling_window = Window.partitionBy(*by).orderBy("issue_day").rowsBetween(-6, 0)
    days_in_window = F.count("*").over(rolling_window)
    return daily_trend(tickets, by).withColumns(
        {
            "rolling_7d_count": F.sum("violations_count").over(rolling_window)
            / days_in_window,
            "rolling_7d_amount_due": F.sum("amount_due")
            .over(rolling_window)
            .cast("double")
            / days_in_window,
        }
    )


def recent_daily_trend(
    tickets: DataFrame, days: int = 14, by: Sequence[str] = ()
) -> DataFrame:
    """Return the last ``days`` rows of the daily trend, with ``position`` numbered oldest first."""
    recent_days = top_rows(daily_trend(tickets, by), by, [desc("issue_day")], days)
    position = row_number().over(Window.partitionBy(*by).orderBy("issue_day"))
    return recent_days.select(
        *by, position.alias("position"), "issue_day", *_VOLUME_COLUMNS, "payments"
    )


def top_series(
    tickets: DataFrame, dimension: str, limit: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the daily volume of the top ``limit`` values of ``dimension`` by record count.

    Undated tickets are kept with a null issue day. Each value's daily rows are collected into an
    array before ranking, which avoids a second scan of the tickets and a join.
    """
    series = (
        aggregate_tickets(tickets, *by, dimension, "issue_day")
        .groupBy(*by, dimension)
        .agg(
            F.sum("records").alias("records"),
            collect_list(struct("issue_day", *_VOLUME_COLUMNS)).alias("days"),
        )
    )
    top_values = top_rows(series, by, [desc("records"), dimension], limit)
    return top_values.select(*by, dimension, inline("days")).select(
        *by, "issue_day", dimension, *_VOLUME_COLUMNS
    )


def pivot_series(
    series: DataFrame, dimension: str, prefix: str, width: int = 5
) -> DataFrame:
    """Pivot :func:`top_series` output to one row per day, filling missing counts with 0.

    The ``dimension`` values fill the columns ``<prefix>_1``, ``<prefix>_2``, ... in alphabetical
    order, each paired with its ``count_<n>``. Unused columns are null, so the schema is known
    without reading any data.
    """
    dimension_values = sort_array(collect_set(dimension).over(Window.partitionBy()))
    counts_by_value = map_from_entries(
        collect_list(struct(dimension, "violations_count"))
    )
    daily_counts = (
        series.withColumn("names", dimension_values)
        .groupBy("issue_day", "names")
        .agg(counts_by_value.alias("of"))
    )
    pivot_columns = []
    for position in range(1, width + 1):
        value = get("names", position - 1)
        count = coalesce(try_element_at("of", value), lit(0))
        pivot_columns.append(value.alias(f"{prefix}_{position}"))
        pivot_columns.append(when(value.isNotNull(), count).alias(f"count_{position}"))
    return daily_counts.select("issue_day", *pivot_columns)
