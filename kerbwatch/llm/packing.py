"""Pack documents into training sequences using shortest-pack-first (Krell et al., 2021).

Documents are split into chunks that fit in a sequence. Packing runs on the histogram of chunk
lengths, whose size depends only on the sequence capacity, and produces a short list of patterns with
counts. Each chunk is then assigned a position based on its rank among chunks of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from kerbwatch.llm.columns import wrap_row, unwrap_row
from kerbwatch.llm.seeded_order import SeededOrder
from kerbwatch.llm.tokenizing import ID_BYTES
from kerbwatch.runtime import checkpoint


class Pattern(NamedTuple):
    """Layout shared by ``count`` sequences: ``used`` tokens in ``runs`` of (chunk length, chunk count)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def plus(self, length: int, count: int) -> "Pattern":
        """Return a pattern for ``count`` sequences with one added chunk, no longer than the others."""
        runs = Counter(dict(self.runs)) + Counter([length])
        return Pattern(self.used + length, tuple(runs.items()), count)


class _PlacementRange(NamedTuple):
    """Placement of the chunks of one length with ranks in [``first_rank``, ``end_rank``)."""

    run_length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def split_into_chunks(tokenized_docs: DataFrame, capacity: int) -> DataFrame:
    """Split each row's ``token_ids`` into chunks of ``capacity`` tokens, plus one for any remainder.

    Each chunk has its own ``token_ids``, its ``length``, its ``start`` offset in the document, and
    the document's token count ``doc_tokens``. All other columns except ``text`` are preserved. Rows
    with no tokens produce no chunks.
    """
    ids = col("ids")
    doc_tokens = (F.length(ids) / ID_BYTES).cast("long")

    def build_chunk(start: Column) -> Column:
        chunk_tokens = substring(
            ids, (start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
        )
        return struct(
            start.alias("start"),
            least(doc_tokens - start, lit(capacity)).alias("length"),
            doc_tokens.alias("doc_tokens"),
            chunk_tokens.alias("token_ids"),
        )

    starts = when(doc_tokens > 0, sequence(lit(0), doc_tokens - 1, lit(capacity)))
    rows = wrap_row(tokenized_docs.drop("text"), ids=col("token_ids"))
    metadata = col("row").withField("token_ids", lit(None)).alias("row")
    chunks = rows.select(metadata, inline(transform(starts, build_chunk)))
    return unwrap_row(chunks, *chunks.columns[1:])


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign chunk lengths, longest first, to the shortest sequences with enough remaining capacity.

    Sequences with the same layout are handled as one pattern. Each length splits at most two
    patterns and starts at most one, adding only as many sequences as its remaining chunks need.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].used + length <= capacity:
                shortest = heapq.heappop(patterns)
            else:
                shortest = Pattern(0, (), -(-remaining // (capacity // length)))
            num_placed = min(remaining, shortest.count)
            if num_placed < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - num_placed)
                )
            heapq.heappush(patterns, shortest.plus(length, num_placed))
            remaining -= num_placed
    return sorted(patterns, reverse=True)


def pack_chunks(chunks: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both zero-based with no gaps.

    Chunks of the same ``length`` are ranked in a seeded order, so each gets a distinct position,
    including duplicate rows. A null or out-of-range length raises ``ValueError``. Empty input returns
    an empty result. Chunks are computed once and shuffled once, and no single task ranks all chunks
    of a given length. The size of the broadcast patterns is bounded by ``capacity``.
    """
    rows = checkpoint(wrap_row(chunks, group=col("length"), size=lit(1)))
    order = SeededOrder(rows, seed)
    # At most `capacity` distinct lengths are valid, so one extra row is enough to detect an invalid one.
    histogram = dict(order.totals().limit(capacity + 1).collect())
    runs = [
        run._asdict()
        for run in _iter_placement_ranges(shortest_pack_first(histogram, capacity))
    ]
    schema = pa.schema([(name, pa.int64()) for name in _PlacementRange._fields])
    ranges = chunks.sparkSession.createDataFrame(pa.Table.from_pylist(runs, schema))

    rank = col("position")
    length = col("run_length")
    in_range = (
        (col("group") == length)
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    relative_rank = rank - col("first_rank")
    per_sequence = col("per_sequence")
    placement = {
        "sequence_id": col("first_sequence")
        + call_function("div", relative_rank, per_sequence),
        "offset": col("first_offset") + relative_rank % per_sequence * length,
    }
    return unwrap_row(
        order.placed().join(broadcast(ranges), in_range).withColumns(placement),
        *placement,
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``token_ids`` and chunk ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "token_ids"))).alias(
        "pieces"
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        token_ids, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            padded_ids.alias("token_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _iter_placement_ranges(patterns: list[Pattern]) -> Iterator[_PlacementRange]:
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, num_chunks in pattern.runs:
            end_rank = next_rank[length] + num_chunks * pattern.count
            yield _PlacementRange(
                length, next_rank[length], end_rank, num_chunks, sequence_id, offset
            )
            next_rank[length] = end_rank
            offset += num_chunks * length
        sequence_id += pattern.count
