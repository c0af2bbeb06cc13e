"""Near-duplicate detection using weighted MinHash over TF-IDF word shingles.

Two texts are connected by an edge if they share an LSH band and their weighted Jaccard similarity
meets the threshold. Clusters are the connected components of this graph. Rare shingles weigh more
than boilerplate, so texts do not match merely because they use the same template.

Identical texts are deduplicated first. Each LSH bucket then selects a pivot and compares its members
against that pivot only. Members that do not match the pivot are compared with the other members in
bounded-size tiles, which emit only the edges needed to preserve connectivity. No connection is lost,
and the full list of pairs is never materialized. The cost is quadratic only in the texts that share
a bucket but do not match its pivot.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    octet_length,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from kerbwatch.llm import words
from kerbwatch.llm.columns import wrap_row, text_or_empty, unwrap_row
from kerbwatch.llm.components import connected_components
from kerbwatch.llm.shingle_weights import (
    WeightedChunk,
    inverse_frequency,
    map_weighted_chunks,
)
from kerbwatch.llm.weighted_minhash import band_hashes, intersection_weights, reaches
from kerbwatch.operators.ordering import first_row
from kerbwatch.operators.skew import broadcast_if_small, explode_salts, salt
from kerbwatch.runtime import checkpoint

_SKETCH_SCHEMA = (
    "key binary, rarity double, bands array<long>, "
    "vector struct<total: double, shared: double, features: array<int>, weights: array<float>>"
)
# Per-row overhead, in bytes for sizing chunks and in features for sizing tiles.
_ROW_BYTES = 32
_ROW_FEATURES = 64


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    Shingles have ``shingle_words`` words, and ``threshold`` is the minimum similarity for a match.
    LSH banding misses a pair of similarity s with probability ``(1 - s ** rows) ** bands``: by
    default one in 14,000 at the threshold. Each side (lane) of a tile holds about ``lane_features``
    shingles.

    Near duplicates raise the document frequency of their shared shingles, while their edits stay
    rare. With standard IDF (``idf_smoothing=0``), the edits in a large cluster gain weight as the
    corpus grows, so the most duplicated texts go undetected. With the default smoothing, a shingle
    found in a third of all texts keeps half the weight of a unique one at any corpus size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows: int = 5
    lane_features: int = 150_000
    idf_smoothing: float = 0.05

    def __post_init__(self) -> None:
        counts = self.shingle_words, self.bands, self.rows, self.lane_features
        if min(counts) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "counts must be at least 1, and a threshold lies in (0, 1]"
            )
        if not 0 <= self.idf_smoothing <= 1:
            raise ValueError("the smoothing is a share from 0 to 1")


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Map each row's ``doc_id`` to a ``class_id``, the smallest id in its near-duplicate cluster.

    Case and whitespace type are ignored. A text shorter than one shingle matches only texts with
    the same words. Null text is treated as empty, and a blank text matches only identical texts.
    Duplicate rows and null ids each produce an output row. A cluster whose ids are all null gets a
    null id. Empty input returns an empty result.
    """
    doc_keys = _build_doc_keys(docs)
    clusters = _cluster_texts(docs, doc_keys, settings)
    return doc_keys.join(clusters, "key").select(
        "doc_id", col("keeper.doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep exactly one full row per cluster, as defined by :func:`cluster_near_duplicates`.

    The row with the smallest ``doc_id`` is kept, with ties broken by a hash of the row's content.
    """
    duplicate_keys = checkpoint(
        _cluster_texts(docs, _build_doc_keys(docs), settings)
        .filter(col("class_size") > 1)
        .select("key", (col("key") == col("keeper.key")).alias("stays"))
    )
    flagged_docs = wrap_row(docs, key=_text_hash()).join(
        broadcast_if_small(duplicate_keys), "key", "left"
    )
    order_by = [col("row.doc_id").asc_nulls_last(), xxhash64(col("row").cast("string"))]
    canonical_docs = first_row(flagged_docs.filter("stays"), ["key"], order_by)
    return unwrap_row(
        flagged_docs.filter(col("stays").isNull()).unionByName(canonical_docs)
    )


def _text_hash() -> Column:
    return substring(unhex(sha2(text_or_empty("text"), 256)), 1, 16)


def _build_doc_keys(docs: DataFrame) -> DataFrame:
    size_bytes = octet_length(text_or_empty("text")).cast("long") + _ROW_BYTES
    return checkpoint(
        docs.select("doc_id", _text_hash().alias("key"), size_bytes.alias("bytes"))
    )


def _cluster_texts(
    docs: DataFrame, doc_keys: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Map each text ``key`` to its cluster's canonical document (``keeper``) and ``class_size`` in rows."""
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    unique_texts = checkpoint(
        doc_keys.groupBy("key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("rows"),
            F.max("bytes").alias("bytes"),
        )
        .select("key", sort_key.alias("claim"), "rows", "bytes")
    )
    num_texts, total_bytes = unique_texts.agg(count("*"), F.sum("bytes")).first()
    keyed_texts = docs.select(
        _text_hash().alias("key"), text_or_empty("text").alias("text")
    )
    sketch_fn = partial(_compute_sketches, settings=settings)
    idf_fn = partial(
        inverse_frequency, texts=num_texts, smoothing=settings.idf_smoothing
    )
    sketches = checkpoint(
        map_weighted_chunks(
            keyed_texts,
            total_bytes or 0,
            settings.shingle_words,
            idf_fn,
            sketch_fn,
            _SKETCH_SCHEMA,
        )
    )
    comparisons = checkpoint(_compare_to_pivots(sketches, settings.threshold))
    edges = comparisons.filter("linked").select(
        col("key").alias("a"), col("pivot").alias("b")
    )
    components = connected_components(
        edges.union(_find_unmatched_edges(comparisons, sketches, settings))
    )

    assignments = checkpoint(
        unique_texts.join(
            components.withColumnRenamed("node", "key"), "key", "left"
        ).select("claim", "rows", coalesce("component", "key").alias("component"))
    )
    clusters = checkpoint(
        assignments.groupBy("component").agg(
            F.min("claim").alias("keeper"), F.sum("rows").alias("class_size")
        )
    )
    return assignments.join(clusters, "component").select(
        "claim.key", "keeper", "class_size"
    )


def _compute_sketches(
    chunk: WeightedChunk, settings: NearDuplicateSettings
) -> pa.Table:
    """Compute the LSH band hashes and sparse vector of each text that could match another.

    The fraction of a text's weight shared with other texts is an upper bound on its similarity,
    which prunes most texts. Shingles unique to a text are sampled as a single feature with their
    combined weight, which preserves similarities. Vectors store 32 bits of each shared shingle's hash.
    """
    num_texts = len(chunk.keys)
    total_weight = np.bincount(chunk.owners, chunk.weights, num_texts)
    shared_weight = np.bincount(chunk.owners, chunk.weights * chunk.shared, num_texts)
    is_candidate = (shared_weight > 0) & reaches(
        shared_weight, total_weight, shared_weight, settings.threshold
    )
    shingle_mask = chunk.shared & is_candidate[chunk.owners]
    hashes = chunk.hashes[shingle_mask]
    weights = chunk.weights[shingle_mask]
    sizes = np.bincount(chunk.owners[shingle_mask], minlength=num_texts)[is_candidate]
    keys = chunk.keys.filter(is_candidate)
    offsets = words.counts_to_offsets(sizes)
    total_weight = total_weight[is_candidate].astype(np.float64)
    shared_weight = shared_weight[is_candidate].astype(np.float64)

    bands = np.empty((len(keys), settings.bands), np.uint64)
    for row, unique_feature in enumerate(words.string_hashes(keys)):
        row_slice = slice(offsets[row], offsets[row + 1])
        features = np.append(hashes[row_slice], unique_feature)
        row_weights = np.append(
            weights[row_slice], np.float32(total_weight[row] - shared_weight[row])
        )
        has_weight = row_weights > 0
        bands[row] = band_hashes(
            features[has_weight], row_weights[has_weight], settings.bands, settings.rows
        )
    leading_bits = ((hashes >> np.uint64(32)).astype(np.int64) - (1 << 31)).astype(
        np.int32
    )
    return pa.table(
        {
            "key": keys,
            "rarity": total_weight
            / np.bincount(chunk.owners, minlength=num_texts)[is_candidate],
            "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
            "vector": words.to_struct_array(
                total=total_weight,
                shared=shared_weight,
                features=words.to_list_array(leading_bits, sizes),
                weights=words.to_list_array(weights, sizes),
            ),
        }
    )


def _compare_to_pivots(sketches: DataFrame, threshold: float) -> DataFrame:
    """Compare each ``key`` with the ``pivot`` of each of its buckets, flagging matches as ``linked``.

    The pivot is the member whose shingles are most frequent, as it best approximates the content
    shared by a group of near duplicates. The same text is thus the pivot of most of its group's buckets.
    """
    bucket_members = sketches.select("key", "rarity", explode("bands").alias("bucket"))
    pivots = checkpoint(
        bucket_members.groupBy("bucket")
        .agg(
            F.min(struct("rarity", "key"))["key"].alias("pivot"),
            count("*").alias("members"),
        )
        .filter(col("members") > 1)
    )
    pairs = (
        bucket_members.join(pivots, "bucket")
        .filter(col("key") != col("pivot"))
        .select("key", "pivot")
        .distinct()
    )

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        member_vecs = _SketchVectors(left)
        pivot_vecs = _SketchVectors(right)
        overlaps = [
            intersection_weights(*member_vecs[row], *pivot_vecs[row]).sum()
            for row in range(len(left))
        ]
        return pa.array(
            reaches(np.array(overlaps), member_vecs.total, pivot_vecs.total, threshold)
        )

    vectors = sketches.select("key", "vector")
    return (
        pairs.join(vectors, "key")
        .join(vectors.toDF("pivot", "pivot_vector"), "pivot")
        .select(
            "key",
            "pivot",
            (size("vector.features") + _ROW_FEATURES).alias("load"),
            is_similar("vector", "pivot_vector").alias("linked"),
        )
    )


def _find_unmatched_edges(
    comparisons: DataFrame, sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Find edges between texts that did not match a pivot and the other texts compared with it.

    Each pivot's texts are salted into lanes, with unmatched texts in the first lanes and matched
    texts in the rest. A tile pairs an unmatched lane with one lane of either kind.
    """
    is_matched = col("linked")

    def count_lanes(condition: Column) -> Column:
        load = F.sum(when(condition, col("load")).otherwise(0))
        return ceil(load / settings.lane_features).cast("int")

    lane_counts = checkpoint(
        comparisons.groupBy("pivot")
        .agg(
            count_lanes(~is_matched).alias("stray_lanes"),
            count_lanes(is_matched).alias("linked_lanes"),
            count("*").alias("tried"),
        )
        .filter((col("stray_lanes") > 0) & (col("tried") > 1))
    )
    unmatched_lanes = col("stray_lanes")
    matched_lanes = col("linked_lanes")
    lane = when(is_matched, unmatched_lanes + salt(["key"], matched_lanes)).otherwise(
        salt(["key"], unmatched_lanes)
    )
    paired_lane = explode_salts(
        when(is_matched, unmatched_lanes).otherwise(unmatched_lanes + matched_lanes)
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, settings)

    return (
        comparisons.join(lane_counts, "pivot")
        .select(
            "key", "pivot", "linked", lane.alias("lane"), paired_lane.alias("partner")
        )
        .withColumns(
            {"low": least("lane", "partner"), "high": greatest("lane", "partner")}
        )
        .join(sketches.drop("rarity"), "key")
        .groupBy("pivot", "low", "high")
        .applyInArrow(find_tile_edges, "a binary, b binary")
    )


def _find_spanning_edges(tile: pa.Table, settings: NearDuplicateSettings) -> pa.Table:
    """Return a tile's spanning edges, verifying only pairs that share a band and are not yet connected."""
    tile = tile.sort_by([("lane", "ascending"), ("key", "ascending")])
    vectors = _SketchVectors(tile["vector"].combine_chunks())
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    lane, low, high = (tile[name].to_numpy() for name in ("lane", "low", "high"))
    components = np.where(tile["linked"].to_numpy(), -1, np.arange(len(tile)))
    targets = np.flatnonzero(lane == high)
    edges = []
    for row in np.flatnonzero(lane == low):
        unconnected = targets[
            (targets > row) & (components[targets] != components[row])
        ]
        candidates = unconnected[(bands[unconnected] == bands[row]).any(axis=1)]
        matches = vectors.similar(row, candidates, settings.threshold)
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        edges.extend((row, match) for match in matches[first_indices])
        components[np.isin(components, matched_components)] = components[row]
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": tile["key"].take(left), "b": tile["key"].take(right)})


class _SketchVectors:
    """NumPy view of the sparse ``vector`` column for a batch of sketches."""

    def __init__(self, column: pa.StructArray) -> None:
        self.total, self._shared = (
            column.field(name).to_numpy() for name in ("total", "shared")
        )
        self._sizes = column.field("features").value_lengths().to_numpy()
        self._starts = words.counts_to_offsets(self._sizes)
        self._features = column.field("features").flatten().to_numpy()
        self._weights = column.field("weights").flatten().to_numpy()

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self._starts[row], self._starts[row + 1])
        return self._features[row_slice], self._weights[row_slice]

    def similar(self, row: int, candidates: np.ndarray, threshold: float) -> np.ndarray:
        """Return the ``candidates`` whose similarity to ``row`` is at least ``threshold``."""
        max_overlaps = np.minimum(self._shared[row], self._shared[candidates])
        candidates = candidates[
            reaches(max_overlaps, self.total[row], self.total[candidates], threshold)
        ]
        sizes = self._sizes[candidates]
        indices = words.concat_ranges(self._starts[candidates], sizes)
        feature_overlaps = intersection_weights(
            *self[row], self._features[indices], self._weights[indices]
        )
        overlaps = np.add.reduceat(
            feature_overlaps, words.counts_to_offsets(sizes)[:-1]
        )
        return candidates[
            reaches(overlaps, self.total[row], self.total[candidates], threshold)
        ]
