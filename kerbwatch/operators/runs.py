"""The run calendar, and helpers for time series with one value per run or per day.

A table with one row per date is bounded by the number of dates, regardless of ticket volume. It is
therefore safe to collect, broadcast or sort in an unpartitioned window.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from kerbwatch.operators.ordering import first_row
from kerbwatch.operators.skew import get_shuffle_partitions


def collect_report_dates(df: DataFrame) -> list[date]:
    """Collect the distinct report dates in ``df``, oldest first."""
    return sorted(
        row.report_date for row in df.select("report_date").distinct().collect()
    )


def report_date_in(dates: Iterable[date]) -> Column:
    """Return a predicate that is true when ``report_date`` is in ``dates``."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"report_date IN ({literals})") if literals else lit(False)


def with_following_runs(dates: Iterable[date], history: Sequence[date]) -> list[date]:
    """Return ``dates`` plus the run after each in sorted ``history``, which is compared with it."""
    selected = set(dates)
    return sorted(
        selected
        | {
            next_date
            for run_date, next_date in pairwise(history)
            if run_date in selected
        }
    )


def with_preceding_runs(dates: Iterable[date], history: Sequence[date]) -> list[date]:
    """Return ``dates`` plus the run before each in sorted ``history``, its comparison baseline."""
    return with_following_runs(dates, history[::-1])


def build_run_calendar(df: DataFrame) -> DataFrame:
    """Return one row per report date in ``df``, with ``run_no``, ``run_count`` and ``next_date``.

    Runs are consecutive in date order, regardless of gaps between dates. Pass the raw pulls rather
    than their snapshots so that only one column is scanned.
    """
    date_window = Window.orderBy("report_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.select("report_date")
        .distinct()
        .withColumns(
            {
                "run_no": row_number().over(date_window),
                "run_count": count("*").over(unbounded_window).cast("int"),
                "next_date": lead("report_date").over(date_window),
            }
        )
    )


def build_calendar_from_dates(spark: SparkSession, dates: Iterable[date]) -> DataFrame:
    """Build the :func:`build_run_calendar` table from ``dates``, which may include empty runs."""
    literals = [f"DATE '{day.isoformat()}'" for day in sorted(dates)]
    date_array_sql = f"CAST(array({', '.join(literals)}) AS array<date>)"
    return spark.range(len(literals), numPartitions=1).selectExpr(
        f"get({date_array_sql}, int(id)) AS report_date",
        "int(id) + 1 AS run_no",
        f"{len(literals)} AS run_count",
        f"get({date_array_sql}, int(id) + 1) AS next_date",
    )


def with_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the :func:`build_run_calendar` columns, using a broadcast join to avoid a shuffle."""
    return df.join(broadcast(calendar), "report_date")


def previous_run_value(column: str, by: Sequence[str] = ()) -> Column:
    """Return the previous run's ``column``, or 0 for the first run. Expects one row per run."""
    previous_value = lag(column).over(Window.partitionBy(*by).orderBy("report_date"))
    return coalesce(previous_value, lit(0))


def upsert_runs(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing entire rows. Both have one row per run."""
    combined_df = updates.withColumn("_age", lit(0)).unionByName(
        target.withColumn("_age", lit(1))
    )
    return first_row(combined_df, ["report_date"], ["_age"]).drop("_age")


def count_rows_per_run(**tables: DataFrame) -> DataFrame:
    """Count each table's rows per report date, in a column named after its keyword argument."""
    tagged_dfs = [
        tables[name].select("report_date", lit(name).alias("of")) for name in tables
    ]
    counts = [count_if(col("of") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged_dfs).groupBy("report_date").agg(*counts)


def fill_missing_steps(
    series: DataFrame,
    keys: Sequence[str],
    step_col: str,
    last_step: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Zero-fill gaps so that each series has every ``step_col`` value from 1 to ``last_step``.

    Each row is exploded into its adjacent missing steps. This avoids joining a key-by-step grid and
    keeps the result partitioned by ``keys`` for downstream windows. The partition count is explicit
    because Spark would size partitions for the small input rather than the much larger output.
    """
    step_window = Window.partitionBy(*keys).orderBy(step_col)
    exploded_df = (
        series.repartition(get_shuffle_partitions(series), *keys)
        .select(
            *keys,
            *measures,
            col(step_col).alias("_own"),
            when(lag(step_col).over(step_window).isNull(), 1)
            .otherwise(col(step_col))
            .alias("_from"),
            coalesce(lead(step_col).over(step_window) - 1, last_step).alias("_to"),
        )
        .withColumn(step_col, explode(sequence("_from", "_to")))
    )
    is_observed = col(step_col) == col("_own")
    filled_measures = [
        when(is_observed, col(name)).otherwise(0).alias(name) for name in measures
    ]
    return exploded_df.select(*keys, step_col, *filled_measures)
