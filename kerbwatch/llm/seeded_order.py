"""Skew-tolerant cumulative sums over each group in a seeded pseudorandom order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    xxhash64,
)

from kerbwatch.operators.skew import (
    HOT_GROUP_ROWS,
    broadcast_if_small,
    get_shuffle_partitions,
)
from kerbwatch.runtime import checkpoint

_BUCKETS_PER_PARTITION = 4
_BUCKET_KEYS = ["group", "lane"]
# An approximate distinct count is enough to detect buckets that are mostly duplicates.
_RELATIVE_ERROR = 0.2
_COPIES_PER_PART = 1000


class SeededOrder:
    """Orders each group by a seeded hash of the row content and computes cumulative offsets.

    ``rows`` has the columns ``row`` (the content), ``group`` (never null) and ``size``. The leading
    bits of the hash split each group into buckets (the ``lane`` column). Each bucket is summed
    independently and offset by the total of the preceding buckets, so a group is distributed across
    all tasks and the bucket count does not affect the result.

    Exact duplicates are adjacent and cannot be split by hashing. In skewed buckets they are
    collapsed into one row with a count, positioned, and then exploded across many tasks.
    """

    def __init__(self, rows: DataFrame, seed: int) -> None:
        bucket_bits = (
            _BUCKETS_PER_PARTITION * get_shuffle_partitions(rows) - 1
        ).bit_length()
        hashed_df = rows.withColumn(
            "draw", xxhash64(lit(seed), col("row").cast("string"))
        )
        self._rows = hashed_df.withColumn("lane", shiftright("draw", 64 - bucket_bits))
        is_skewed = count("*") > HOT_GROUP_ROWS + 2 * approx_count_distinct(
            "draw", _RELATIVE_ERROR
        )
        self._lanes = checkpoint(
            self._rows.groupBy(_BUCKET_KEYS).agg(
                F.sum("size").alias("total"), is_skewed.alias("crowded")
            )
        )

    def totals(self) -> DataFrame:
        """Return each ``group`` with the ``total`` of its row sizes."""
        return self._lanes.groupBy("group").agg(F.sum("total").alias("total"))

    def placed(self, group_metadata_df: DataFrame | None = None) -> DataFrame:
        """Return the rows with ``position``, the total size of the preceding rows in their group.

        ``group_metadata_df`` has one row per ``group``. Its columns are joined through the bucket
        table to avoid joining the rows on a potentially hot key.
        """
        single_copy_df = self._rows.withColumn("copies", lit(1))
        skewed_buckets_df = self._lanes.filter("crowded").select(_BUCKET_KEYS)
        if skewed_buckets_df.isEmpty():
            return self._positioned(single_copy_df, group_metadata_df).drop(
                "draw", "copies"
            )
        skewed_buckets_df = broadcast_if_small(skewed_buckets_df)
        collapsed_df = (
            self._rows.join(skewed_buckets_df, _BUCKET_KEYS, "semi")
            .groupBy(self._rows.columns)
            .agg(count("*").alias("copies"))
        )
        unskewed_df = self._positioned(
            single_copy_df.join(skewed_buckets_df, _BUCKET_KEYS, "anti"),
            group_metadata_df,
        )
        exploded_df = _explode_copies(self._positioned(collapsed_df, group_metadata_df))
        return unskewed_df.unionByName(exploded_df).drop("draw", "copies")

    def _positioned(
        self, rows: DataFrame, group_metadata_df: DataFrame | None
    ) -> DataFrame:
        """Add the ``position`` of each row's first copy. ``rows`` must contain complete buckets."""
        bucket_window = Window.partitionBy("group").orderBy("lane")
        bucket_offset = F.sum("total").over(bucket_window) - col("total")
        buckets_df = self._lanes.select(
            *_BUCKET_KEYS, bucket_offset.alias("lane_start")
        )
        if group_metadata_df is not None:
            buckets_df = buckets_df.join(group_metadata_df, "group")
        row_window = (
            Window.partitionBy(_BUCKET_KEYS)
            .orderBy("draw")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        total_size = col("size") * col("copies")
        position = col("lane_start") + F.sum(total_size).over(row_window) - total_size
        return (
            rows.join(buckets_df, _BUCKET_KEYS)
            .withColumn("position", position)
            .drop("lane", "lane_start")
        )


def _explode_copies(collapsed_df: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` consecutive rows, starting at ``position``."""
    first_copy = col("first_copy")
    copies = col("copies")
    part_starts = sequence(lit(0), copies - 1, lit(_COPIES_PER_PART))
    copy_indices = sequence(
        first_copy, least(first_copy + _COPIES_PER_PART, copies) - 1
    )
    return (
        collapsed_df.withColumn("first_copy", explode(part_starts))
        .repartition(get_shuffle_partitions(collapsed_df), "draw", "first_copy")
        .withColumn("copy", explode(copy_indices))
        .withColumn("position", col("position") + col("copy") * col("size"))
        .drop("first_copy", "copy")
    )
