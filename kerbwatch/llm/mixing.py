"""Mix data sources to target weights using Sainte-Laguë apportionment.

The mix consists of fixed-size token blocks, split evenly across shards. Apportionment treats sources
as parties and blocks as seats, giving each source a whole number of blocks in every shard. A source's
blocks are filled from its documents, concatenated in a seeded order and repeated as needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from kerbwatch.llm.columns import wrap_row, unwrap_row
from kerbwatch.llm.seeded_order import SeededOrder
from kerbwatch.operators.ordering import number_rows
from kerbwatch.runtime import checkpoint

PLAN_COLUMNS = (
    "size",
    "source_size",
    "target",
    "taken",
    "block_tokens",
    "quotas",
    "shards",
)


@dataclass(frozen=True)
class MixSettings:
    """Settings for the size and granularity of a mix.

    ``share`` is the mix size as a multiple of the total input tokens, and ``max_repeats`` caps how
    many times a token is used. Blocks are sized so that an average source gets ``blocks_per_source``.
    """

    share: float = 1.0
    max_repeats: int = 3
    shards: int = 8
    blocks_per_source: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_repeats, self.shards, self.blocks_per_source) < 1
        ):
            raise ValueError(
                "the share must not be negative, and counts must be at least 1"
            )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    weight_idx = ((col("position") - 1) % len(weights)).cast("int")
    return sources.select(
        "source", lit([float(w) for w in weights])[weight_idx].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    token_count: Column,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Compute how much of each document to include in the mix.

    ``docs`` must have a ``source`` column, and ``weights`` must have ``source`` and ``weight``.
    ``token_count`` is the number of tokens per document. Adds these columns:

    - ``size`` and ``source_size``: the token counts of the document and of its source;
    - ``target``: the source's weighted share of the mix, capped at ``max_repeats`` times the
      source's size, with any excess redistributed to the other sources;
    - ``taken``: the number of the document's tokens in the selected blocks, including repeats;
    - ``block_tokens`` and ``quotas``: the block size and the source's block count per shard;
    - ``shards``: the shard of each full copy, determined by the block containing its midpoint.

    A null source is treated as a regular source. Sources without a positive weight and documents of
    null or zero size contribute nothing. Duplicate rows count as separate documents, and multiple
    weights for a source are summed. Quotient ties are broken by source sort order. Empty input
    returns an empty result.
    """
    group_key = struct(col("source").alias("source"))
    doc_size = greatest(token_count, lit(0)).cast("long")
    order = SeededOrder(wrap_row(docs, group=group_key, size=doc_size), settings.seed)
    source_weights = weights.groupBy(group_key.alias("group")).agg(
        F.sum("weight").alias("weight")
    )
    sources = checkpoint(
        order.totals()
        .join(source_weights, "group", "left")
        .select(
            "group",
            col("total").alias("source_size"),
            (col("total") * settings.max_repeats).alias("ceiling"),
            greatest(col("weight").cast("double"), lit(0.0)).alias("weight"),
        )
    )
    positioned_docs = order.placed(_allocate_blocks(sources, settings))
    return unwrap_row(positioned_docs.withColumns(_selection_columns()), *PLAN_COLUMNS)


def materialize_mix(plan: DataFrame) -> DataFrame:
    """Explode a mix plan into one row per full document copy, with its ``shard``."""
    return plan.withColumn("shard", explode("shards")).drop(*PLAN_COLUMNS)


def apportion(parties: DataFrame, house_sizes: Sequence[int]) -> DataFrame:
    """Allocate ``seats`` to each ``group`` with positive ``votes``, for ascending ``house_sizes``.

    Seats go to the highest quotients ``votes / (2 * seat - 1)``. With n parties and h seats, the
    final divisor corresponds to an exact proportional split of between h - n/2 and h + n/2 seats.
    Only the few seats per party within those bounds are ranked, so the cost is independent of h.
    """
    parties = parties.filter(col("votes") > 0)
    num_parties, total_votes = parties.agg(count("*"), F.sum("votes")).first()
    vote_share = try_divide("votes", lit(total_votes).cast("double"))
    min_seats = greatest(
        floor(vote_share * (col("house") - num_parties / 2) - 0.5), lit(0)
    )
    max_seats = ceil(vote_share * (col("house") + num_parties / 2) + 0.5)
    bounds = parties.select(
        "group", "votes", posexplode(lit(list(house_sizes))).alias("house_no", "house")
    ).withColumns({"sure": min_seats, "possible": max_seats})
    remaining_seats = bounds.groupBy("house_no").agg(
        (F.max("house") - F.sum("sure")).alias("vacant")
    )
    candidate_seats = bounds.withColumn(
        "seat", explode(sequence(col("sure") + 1, "possible"))
    )
    quotient = col("votes") / (2 * col("seat") - 1)
    seat_count = F.max("sure") + count_if(col("position") <= col("vacant"))
    return (
        number_rows(candidate_seats, ["house_no"], [quotient.desc(), "group"])
        .join(broadcast(remaining_seats), "house_no")
        .groupBy("group", "house_no")
        .agg(seat_count.alias("seats"))
        .groupBy("group")
        .agg(sort_array(collect_list("seats")).alias("seats"))
    )


def _tokens_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute tokens per unit weight by water-filling, redistributing excess from capped sources."""
    level = 0.0
    while True:
        is_capped = col("weight") * level >= col("ceiling")
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("ceiling")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or (budget - capped_tokens) / uncapped_weight <= level:
            return level
        level = (budget - capped_tokens) / uncapped_weight


def _allocate_blocks(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's ``target``, cumulative blocks by shard (``seats``) and ``allotted`` tokens."""
    has_weight = col("weight") > 0
    num_sources, total_tokens, available_tokens = sources.agg(
        count_if(has_weight),
        F.sum("source_size"),
        F.sum(when(has_weight, col("ceiling"))),
    ).first()
    budget = min(settings.share * (total_tokens or 0), available_tokens or 0)
    tokens_per_weight = _tokens_per_weight(sources, budget)
    targets = sources.withColumn(
        "target", least("ceiling", col("weight") * tokens_per_weight)
    )

    block_tokens = max(
        1, int(budget / (max(num_sources, 1) * settings.blocks_per_source))
    )
    num_blocks = round(budget / block_tokens)
    # Allocations never shrink as the total grows, so each shard gets the increment over the previous one.
    house_sizes = [
        num_blocks * (shard + 1) // settings.shards for shard in range(settings.shards)
    ]
    allocations = apportion(
        targets.select("group", col("target").alias("votes")), house_sizes
    )
    seats = coalesce("seats", array_repeat(lit(0).cast("long"), settings.shards))
    return targets.join(allocations, "group", "left").select(
        "group",
        "source_size",
        "target",
        seats.alias("seats"),
        lit(block_tokens).cast("long").alias("block_tokens"),
        least(element_at(seats, -1) * block_tokens, "ceiling").alias("allotted"),
    )


def _selection_columns() -> dict[str, Column]:
    """Build the columns describing a document's share of its source's first ``allotted`` tokens."""
    size, seats = col("size"), col("seats")
    epoch_tokens = greatest("source_size", lit(1))
    epochs = call_function("div", col("allotted"), epoch_tokens)
    remainder = least(
        greatest(col("allotted") % epoch_tokens - col("position"), lit(0)), size
    )
    num_copies = (
        when(size > 0, epochs + (2 * remainder > size).cast("int"))
        .otherwise(0)
        .cast("int")
    )

    def get_shard(midpoint: Column, epoch: Column) -> Column:
        offset = epoch * epoch_tokens + midpoint
        return F.size(
            F.filter(seats, lambda end_block: end_block * col("block_tokens") <= offset)
        )

    def get_quota(end_block: Column, shard: Column) -> Column:
        return end_block - coalesce(get(seats, shard - 1), lit(0))

    midpoints = array_repeat(col("position") + shiftright(size, 1), num_copies)
    return {
        "taken": epochs * size + remainder,
        "quotas": transform(seats, get_quota),
        "shards": transform(midpoints, get_shard),
    }
