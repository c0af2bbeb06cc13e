"""Assign records to weighted shards using rendezvous hashing.

Each (key, shard) pair gets an exponentially distributed score with the shard's weight as its rate,
and the key goes to the shard with the lowest score. Shards therefore receive keys in proportion to
their weights. A score depends only on the key and that shard, so adding, removing or reweighting a
shard only moves keys into or out of that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from kerbwatch.llm.columns import wrap_row, let, unwrap_row
from kerbwatch.llm.seeded_order import SeededOrder

_UNIFORM_BITS = 52


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(
    key: Column, weights: Mapping[int, float], seed: int = 0
) -> Column:
    """Return the shard for ``key``. Keys are hashed as strings, and null is a valid key."""
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("give at least one shard, and a positive weight for each")
    shards = lit(list(weights))
    rates = lit([float(weight) for weight in weights.values()])

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column, rate: Column) -> Column:
            bits = shiftrightunsigned(xxhash64(key_hash, shard), 64 - _UNIFORM_BITS)
            score = -log((bits + 0.5) / 2.0**_UNIFORM_BITS) / rate
            return struct(score.alias("wait"), shard.alias("shard"))

        return array_min(zip_with(shards, rates, score_shard))["shard"]

    return let(xxhash64(lit(seed), key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame, weights: Mapping[int, float], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its gapless 0-based index there in a seeded order.

    Rows with the same key, including null, share a shard and get distinct slots. Empty input gives
    an empty result. The rows are shuffled once, and no single task numbers an entire shard.
    """
    shard = rendezvous_shard(col(key), weights, seed)
    positioned_df = SeededOrder(wrap_row(df, group=shard, size=lit(1)), seed).placed()
    renamed_df = positioned_df.withColumnsRenamed(
        {"group": "shard", "position": "slot"}
    )
    return unwrap_row(renamed_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. File names sort in slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
