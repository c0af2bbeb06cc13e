"""Top-N selection and row numbering without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from kerbwatch.operators.skew import get_shuffle_partitions
from kerbwatch.runtime import checkpoint

Order = Sequence[Column | str]


def top_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Order,
    limit: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``output_col``.

    Spark also applies the limit map-side (``WindowGroupLimit``), so each task shuffles at most
    ``limit`` rows per group, regardless of group size.
    """
    if not by:
        df = df.orderBy(*order_by).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)


def first_row(df: DataFrame, by: Sequence[str], order_by: Order) -> DataFrame:
    """Return each group's first row with all columns. A hot group shuffles one row per map task."""
    return top_rows(df, by, order_by, 1, "_place").drop("_place")


def top_rows_two_stage(
    df: DataFrame,
    by: Sequence[str],
    order_by: Order,
    limit: int,
    output_col: str = "rank",
) -> DataFrame:
    """Run :func:`top_rows` in two stages, for a few groups spanning all map tasks of a large table.

    Even ``limit`` rows from each of a million tasks would overload one reducer, so the first stage
    spreads the candidates across buckets and keeps the top rows of each.
    """
    bucketed_df = df.withColumn(
        "_lane", spark_partition_id() % get_shuffle_partitions(df)
    )
    candidates_df = top_rows(
        bucketed_df, [*by, "_lane"], order_by, limit, output_col
    ).drop("_lane", output_col)
    return top_rows(candidates_df, by, order_by, limit, output_col)


def number_rows(
    df: DataFrame, by: Sequence[str], order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Number all rows of each group from 1, with a distributed sort. ``by`` must hold no nulls.

    Each sorted partition numbers its own rows and then adds the sizes of the partitions before it.
    The checkpoint pins the partitions, which both steps must see alike.
    """
    sorted_df = checkpoint(
        df.orderBy(*by, *order_by).withColumns(
            {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*by).orderBy("_part")
    offsets_df = (
        sorted_df.groupBy(*by, "_part")
        .agg(count("*").alias("size"), F.max("_row").alias("last_row"))
        .select(
            *by,
            "_part",
            (F.sum("size").over(cumulative_window) - col("last_row")).alias("_shift")
        )
    )
    row_number = col("_row") + col("_shift")
    return sorted_df.join(offsets_df, [*by, "_part"]).select(
        *df.columns, row_number.alias(output_col)
    )
