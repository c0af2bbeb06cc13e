"""TF-IDF weights for word shingles, with document frequencies counted over the full corpus.

There is about one shingle per word, too many to store as individual rows. Distinct texts are
therefore partitioned into chunks. Each chunk sends its distinct shingles and their counts, packed
into arrays, to the buckets that own their hashes. Each bucket sums the counts and returns them in
request order. This pre-aggregation limits skew: even a shingle shared by a third of all texts adds
only one entry per chunk to its bucket.
"""

from collections.abc import Callable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kerbwatch.llm import words
from kerbwatch.operators.ordering import first_row
from kerbwatch.operators.skew import salt, get_shuffle_partitions

# Target bytes of text per chunk and per bucket (about a million shingles).
_CHUNK_BYTES = 2 << 20
_BUCKET_BYTES = 6 << 20
# Grouping hashes takes many times their size in memory, so each bucket is processed in parts.
_BUCKET_PARTS = 16
# The leading bits of a hash determine its bucket, so only the remaining bits are shuffled.
_TAIL_BYTES = 5
_TAIL_BITS = np.uint64(8 * _TAIL_BYTES)
_HEAD_BITS = np.uint64(64 - 8 * _TAIL_BYTES)
_MAX_SEEN_KEYS = 200_000
_ROW_BATCH_SIZE = 1000


class Shingles(NamedTuple):
    """Shingle postings: text ``owners[i]`` contains ``hashes[codes[i]]`` ``counts[i]`` times.

    ``hashes`` are distinct and ascending, and the postings are sorted by text and then by hash.
    """

    hashes: np.ndarray
    owners: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Extract lowercase n-grams of ``width`` words. A shorter text yields a single shingle."""
        tokens = words.split_words(texts)
        word_hashes = words.string_hashes(pc.utf8_lower(tokens.spellings))[tokens.codes]
        word_counts = tokens.counts()
        text_offsets = words.counts_to_offsets(word_counts)[:-1]
        starts = {
            length: text_offsets[word_counts == length] for length in range(1, width)
        }
        starts[width] = words.ngram_starts(tokens.owners, width)
        ngram_hashes = [
            words.hash_ngrams(word_hashes, offsets, length)
            for length, offsets in starts.items()
        ]
        hashes, codes = np.unique(np.concatenate(ngram_hashes), return_inverse=True)
        text_indices = tokens.owners[np.concatenate(list(starts.values()))]
        return cls(hashes, *words.distinct_pairs(text_indices, codes, len(hashes)))


class WeightedChunk(NamedTuple):
    """Weighted postings for the texts in ``keys``. ``shared`` flags shingles in multiple texts."""

    keys: pa.Array
    owners: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    shared: np.ndarray


def inverse_frequency(
    doc_frequency: np.ndarray, texts: int, smoothing: float
) -> np.ndarray:
    """Return the smoothed IDF of a shingle found in ``doc_frequency`` of ``texts`` documents.

    Smoothing adds ``1 + smoothing * texts`` pseudo-documents that contain every shingle.
    """
    pseudo_count = np.float64(1 + smoothing * texts)
    return np.float32(
        1 + np.log((pseudo_count + texts) / (pseudo_count + doc_frequency))
    )


def map_weighted_chunks(
    keyed_df: DataFrame,
    text_bytes: int,
    width: int,
    idf: Callable[[np.ndarray], np.ndarray],
    func: Callable[[WeightedChunk], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each chunk of the distinct texts, with weights ``(1 + ln tf) * idf``.

    ``keyed_df`` has ``text`` and a ``key`` that identifies it. ``text_bytes`` is the total size of
    the distinct texts, and ``idf`` receives each shingle's document frequency among them. Texts are
    shuffled once and read twice.
    """
    num_chunks = max(2 * get_shuffle_partitions(keyed_df), text_bytes // _CHUNK_BYTES)
    num_buckets = min(
        max(get_shuffle_partitions(keyed_df), text_bytes // _BUCKET_BYTES),
        1 << int(_HEAD_BITS),
    )

    def sort_and_shingle(chunk: pa.Table) -> tuple[pa.Array, Shingles]:
        chunk = chunk.sort_by("key")
        shingles = Shingles.of(chunk["text"].combine_chunks(), width)
        words.release_memory()
        return chunk["key"].combine_chunks(), shingles

    def request_frequencies(chunk: pa.Table) -> pa.Table:
        return _build_frequency_requests(
            chunk["chunk"][0], sort_and_shingle(chunk)[1], num_buckets
        )

    def process_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        keys, (hashes, text_indices, codes, counts) = sort_and_shingle(chunk)
        frequencies = pc.list_flatten(
            responses.sort_by("bucket")["frequencies"]
        ).to_numpy()
        weights = (1 + np.log(counts, dtype=np.float32)) * idf(frequencies)[codes]
        return func(
            WeightedChunk(
                keys, text_indices, hashes[codes], weights, frequencies[codes] > 1
            )
        )

    pre_deduped_df = keyed_df.select("key", "text").mapInArrow(
        _deduplicate_within_task, "key binary, text string"
    )
    chunked_df = pre_deduped_df.withColumn(
        "chunk", salt(["key"], num_chunks)
    ).repartition("chunk")
    distinct_df = first_row(chunked_df, ["chunk", "key"], ["key"])
    responses_df = (
        distinct_df.groupBy("chunk")
        .applyInArrow(
            request_frequencies,
            "asker int, bucket int, tails binary, counts array<int>",
        )
        .groupBy("bucket")
        .applyInArrow(_answers, "asker int, bucket int, frequencies array<float>")
    )
    return (
        distinct_df.groupBy("chunk")
        .cogroup(responses_df.groupBy("asker"))
        .applyInArrow(process_chunk, schema)
    )


def _deduplicate_within_task(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate map-side on a best-effort basis, to avoid shuffling many copies of a hot text."""
    seen_keys: set[bytes] = set()
    for batch in batches:
        if len(seen_keys) > _MAX_SEEN_KEYS:
            seen_keys.clear()
        new_rows = {
            key: i
            for i, key in enumerate(batch["key"].to_pylist())
            if key not in seen_keys
        }
        seen_keys.update(new_rows)
        for row_indices in batched(new_rows.values(), _ROW_BATCH_SIZE):
            yield batch.take(pa.array(row_indices))
        words.release_memory()


def _build_frequency_requests(
    chunk_id: pa.Scalar, shingles: Shingles, buckets: int
) -> pa.Table:
    hash_buckets = (shingles.hashes >> _TAIL_BITS) * np.uint64(buckets) >> _HEAD_BITS
    bucket_ids, starts, sizes = np.unique(
        hash_buckets, return_index=True, return_counts=True
    )
    tails = shingles.hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_TAIL_BYTES]
    packed = [
        tails[start : start + size].tobytes() for start, size in zip(starts, sizes)
    ]
    return pa.table(
        {
            "asker": pa.repeat(chunk_id, len(bucket_ids)),
            "bucket": bucket_ids.astype(np.int32),
            "tails": pa.array(packed, pa.binary()),
            "counts": words.to_list_array(
                np.bincount(shingles.codes).astype(np.int32), sizes
            ),
        }
    )


def _answers(requests: pa.Table) -> pa.Table:
    counts = pc.list_flatten(requests["counts"]).to_numpy()
    packed = np.frombuffer(b"".join(requests["tails"].to_pylist()), np.uint8)
    tails = packed.reshape(-1, _TAIL_BYTES)
    parts = tails[:, 0] % _BUCKET_PARTS
    frequencies = np.empty(len(counts), np.float32)
    for part in range(_BUCKET_PARTS):
        indices = np.flatnonzero(parts == part)
        frequencies[indices] = _sum_counts_by_hash(tails[indices], counts[indices])
    frequency_lists = words.to_list_array(
        frequencies, pc.list_value_length(requests["counts"]).to_numpy()
    )
    words.release_memory()
    return requests.select(["asker", "bucket"]).append_column(
        "frequencies", frequency_lists
    )


def _sum_counts_by_hash(tails: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, for each row of ``tails``, the sum of ``counts`` over all rows with the same hash."""
    padded = np.zeros((len(tails), 8), np.uint8)
    padded[:, :_TAIL_BYTES] = tails
    _, shingle_codes = np.unique(padded.view("<u8").ravel(), return_inverse=True)
    return np.bincount(shingle_codes, counts)[shingle_codes]
