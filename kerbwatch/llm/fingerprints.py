"""SpotSigs fingerprints: short chains of content words that follow common anchor words.

Articles and auxiliary verbs are frequent in prose but rare in menus and advertisements, so the
chains that follow them capture a page's content rather than its boilerplate. A fingerprint is the
sorted set of the chains' 64-bit hashes. Fingerprints are compared by Jaccard similarity.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    col,
    concat,
    desc,
    explode,
    first,
    floor,
    get,
    least,
    lit,
    log,
    lower,
    lpad,
    md5,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from kerbwatch.llm.columns import let, text_or_empty, with_struct_fields
from kerbwatch.operators.skew import explode_salts, salt, get_shuffle_partitions
from kerbwatch.runtime import checkpoint

# Articles and forms of "to be" and "to have" in English, German, Spanish and French.
ANCHOR_WORDS = tuple("""
    a an the is are was were be has have had
    der die das den dem ein eine ist sind war hat
    el la los las un una es son fue
    le les une des est sont
    """.split())
# Other function words in those languages, skipped when building chains.
STOPWORDS = tuple("""
    and as at by for from in it of on or that this to with
    als auch auf für im mit nicht sich und von zu
    al con de del en no para por que se su y
    au avec dans du et par pas pour qui sur
    """.split())

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_EPSILON = 1e-9
_POSTINGS_PER_TASK = 1000


@dataclass(frozen=True)
class SpotSignatureSettings:
    """Settings for signature extraction and matching.

    A chain takes every ``distance``-th content word after an anchor, up to ``chain_length`` words.
    Two fingerprints match when their similarity is at least ``threshold``.
    """

    anchors: tuple[str, ...] = ANCHOR_WORDS
    fillers: tuple[str, ...] = STOPWORDS
    chain_length: int = 2
    distance: int = 1
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if min(self.chain_length, self.distance) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "chains need a length and a distance, and a threshold lies in (0, 1]"
            )


class FingerprintMatches(NamedTuple):
    """Classes of documents with identical fingerprints, and the matches between those classes.

    ``members`` maps each ``doc_id`` to its ``class_id``, the smallest ``doc_id`` in the class.
    ``pairs`` has one row per matching pair of classes: ``left_id``, ``right_id`` and ``likeness``
    (their Jaccard similarity).
    """

    members: DataFrame
    pairs: DataFrame


def spot_signatures(
    text: Column | str, settings: SpotSignatureSettings = SpotSignatureSettings()
) -> Column:
    """Compute the fingerprint of a full text in time linear in its length.

    Case and punctuation are ignored. The leading words always produce a signature, so the result is
    never empty, and texts that are null, empty or contain no words share one fingerprint. A text
    with no chains falls back to one shingle starting at each word.
    """
    function_words = [*settings.anchors, *settings.fillers]
    offsets = [
        step * settings.distance - 1 for step in range(1, settings.chain_length + 1)
    ]

    def build_signatures(words: Column) -> Column:
        def hash_shingle(pos: Column | int) -> Column:
            return xxhash64(F.slice(words, pos + 1, settings.chain_length + 1))

        def hash_chains(content_words: Column) -> Column:
            def hash_chain(pos: Column, num_skipped: Column) -> Column:
                chain = [
                    get(content_words, pos - num_skipped + offset) for offset in offsets
                ]
                starts_chain = (
                    words[pos].isin(list(settings.anchors)) & chain[0].isNotNull()
                )
                return when(starts_chain, xxhash64(words[pos], *chain))

            positions = transform(
                words, lambda word, pos: when(word.isin(function_words), pos)
            )
            return array_compact(transform(array_compact(positions), hash_chain))

        def fall_back_to_shingles(chain_hashes: Column) -> Column:
            shingle_hashes = transform(words, lambda _, pos: hash_shingle(pos))
            return when(size(chain_hashes) > 0, chain_hashes).otherwise(shingle_hashes)

        content_words = F.filter(words, lambda word: ~word.isin(function_words))
        return concat(
            array(hash_shingle(0)),
            let(let(content_words, hash_chains), fall_back_to_shingles),
        )

    words = regexp_extract_all(lower(text_or_empty(text)), lit(_WORD_PATTERN), 0)
    return sort_array(array_distinct(let(words, build_signatures)))


def with_signatures(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "signatures",
    settings: SpotSignatureSettings = SpotSignatureSettings(),
) -> DataFrame:
    """Add a :func:`spot_signatures` column to every row, including duplicates, without a shuffle."""
    return with_struct_fields(
        docs, struct(spot_signatures(text_col, settings).alias(output_col))
    )


def fingerprint_to_hex(signatures: Column) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per signature."""
    return array_join(transform(signatures, lambda sig: lpad(F.hex(sig), 16, "0")), "")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints."""
    total_size = size(left) + size(right)
    return let(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (total_size - overlap),
    )


def length_partition(signatures: Column, threshold: float) -> Column:
    """Partition fingerprints by length so that matches fall in the same or adjacent partitions."""
    return floor(log(size(signatures)) / (_EPSILON - math.log(threshold)))


def is_match(left: Column, right: Column, threshold: float) -> Column:
    """Check whether two fingerprints match, applying a length filter before intersecting them."""
    partition_gap = F.abs(
        length_partition(left, threshold) - length_partition(right, threshold)
    )
    return when(
        partition_gap <= 1, jaccard_similarity(left, right) >= threshold
    ).otherwise(False)


def find_matches(
    docs: DataFrame, settings: SpotSignatureSettings = SpotSignatureSettings()
) -> FingerprintMatches:
    """Find all fingerprint matches in ``docs``, which must have ``doc_id`` and ``text`` columns.

    Fingerprints are deduplicated first, so exact duplicates are never paired. Every input row
    appears in ``members``, including duplicates. A class whose ids are all null gets a null id.
    Empty input returns empty results.
    """
    fingerprints = with_signatures(
        docs.select("doc_id", "text"), settings=settings
    ).drop("text")
    key = unhex(md5(fingerprint_to_hex(col("signatures"))))
    keyed_docs = checkpoint(fingerprints.withColumn("key", key))
    classes = checkpoint(
        keyed_docs.groupBy("key").agg(
            F.min("doc_id").alias("class_id"), first("signatures").alias("signatures")
        )
    )
    pairs = (
        _find_candidate_pairs(classes, settings.threshold)
        .join(classes.toDF("short", "short_id", "short_set"), "short")
        .join(classes.toDF("long", "long_id", "long_set"), "long")
        .select(
            col("short_id").alias("left_id"),
            col("long_id").alias("right_id"),
            jaccard_similarity(col("short_set"), col("long_set")).alias("likeness"),
        )
        .filter(col("likeness") >= settings.threshold)
    )
    members = keyed_docs.join(classes.select("key", "class_id"), "key").select(
        "doc_id", "class_id"
    )
    return FingerprintMatches(members, pairs)


def _find_candidate_pairs(classes: DataFrame, threshold: float) -> DataFrame:
    """Return the ``short`` and ``long`` keys of pairs passing the prefix, length and position filters.

    Signatures are ordered rarest first. Starting at their first shared signature, both sets need
    enough signatures left to reach the threshold, so only each set's prefix is indexed. A set probes
    its own length partition and the one below. Long posting lists are salted to mitigate skew.
    """
    postings = classes.select(
        "key",
        size("signatures").alias("length"),
        length_partition(col("signatures"), threshold).alias("partition"),
        explode("signatures").alias("signature"),
    )
    shared_signatures = checkpoint(
        postings.groupBy("signature").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("key").orderBy(desc("count"), "signature")
    num_salts = least(
        ceil(col("count") / _POSTINGS_PER_TASK), lit(get_shuffle_partitions(classes))
    )
    prefixes = checkpoint(
        postings.join(shared_signatures, "signature")
        .withColumns(
            {"rest": row_number().over(frequency_window), "ways": num_salts.cast("int")}
        )
        .filter(col("rest") >= (threshold - _EPSILON) * col("length"))
    )
    entry = struct("length", "key", "rest")
    index = prefixes.select(
        "signature",
        "partition",
        salt(["key"], col("ways")).alias("salt"),
        entry.alias("a"),
    )
    probes = prefixes.withColumn("salt", explode_salts(col("ways"))).select(
        "signature",
        explode(array(col("partition") - 1, "partition")).alias("partition"),
        "salt",
        entry.alias("b"),
    )
    min_overlap = (threshold / (1 + threshold) - _EPSILON) * (
        col("a.length") + col("b.length")
    )
    return (
        index.join(probes, ["signature", "partition", "salt"])
        .filter((col("a") < col("b")) & (least("a.rest", "b.rest") >= min_overlap))
        .select(col("a.key").alias("short"), col("b.key").alias("long"))
        .distinct()
    )
