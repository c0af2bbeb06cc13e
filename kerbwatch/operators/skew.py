"""Skew handling: salt hot groups across tasks, and broadcast only after measuring data size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from kerbwatch.runtime import checkpoint

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
HOT_GROUP_ROWS = 10_000

_MAX_HOT_GROUPS = 200_000
_ROW_OVERHEAD_BYTES = 32


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, which also caps salt buckets per hot group."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt(columns: Sequence[str], num_buckets: Column | int) -> Column:
    """Return a deterministic salt in ``[0, num_buckets)``, so task retries get the same value."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def explode_salts(num_buckets: Column | int) -> Column:
    """Replicate each row once per possible :func:`salt` value."""
    return explode(sequence(lit(0), lit(num_buckets) - 1))


def with_salt_bucket_count(
    df: DataFrame, by: Sequence[str], row_threshold: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Add ``ways``: the number of salt buckets for the row's group, or null if it is not hot.

    Rows are counted by key hash, and at most ``_MAX_HOT_GROUPS`` of the largest groups are
    broadcast. Any group beyond that cap has under 1/200,000 of the rows and needs no salting.
    """
    hashed_df = df.withColumn("_group", xxhash64(*by))
    num_buckets = least(
        ceil(col("count") / row_threshold), lit(get_shuffle_partitions(df))
    ).cast("int")
    hot_groups_df = checkpoint(
        hashed_df.groupBy("_group")
        .count()
        .filter(col("count") > row_threshold)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_GROUPS)
        .select("_group", num_buckets.alias("ways"))
    )
    return hashed_df.join(broadcast(hot_groups_df), "_group", "left").drop("_group")


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_THRESHOLD_BYTES) -> bool:
    """Return whether the estimated size of ``df`` is at most ``limit_bytes``. Runs a Spark job."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, otherwise a sort-merge join."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")
