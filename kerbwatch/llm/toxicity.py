"""Score toxicity with a k-nearest-neighbour classifier over labelled examples.

Texts are TF-IDF vectors of words and stems, compared by exact cosine similarity. Abuse is often
only a few words in a long text, so with a full vocabulary the nearest example would merely share
its topic. The vocabulary is therefore restricted to terms associated with the toxic label, selected
by a likelihood-ratio test. Document frequencies come from the whole corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, greatest, lit, log, size

from kerbwatch.llm import words
from kerbwatch.llm.block_max import BlockMaxIndex
from kerbwatch.llm.columns import with_struct_fields
from kerbwatch.llm.shingle_weights import Shingles
from kerbwatch.llm.training import Calibration, collect_examples, sample_labelled_texts
from kerbwatch.operators.skew import broadcast_if_small
from kerbwatch.runtime import checkpoint

_STEM_LENGTHS = (4, 6)
_MAX_TERM_LENGTH = 64
_MIN_DOC_FREQUENCY = 2
# A vote's weight is 1 / (distance + _NEAREST), shifted to be zero at the maximum distance.
_NEAREST = 0.2
_PRIOR_VOTES = 0.5
# Number of LSH bands, each of two MinHash values. Examples matching in any band are duplicates.
_DEDUP_BANDS = 4
_SHINGLE_WORDS = 5

_COUNTS_SCHEMA = "terms array<int>, counts array<int>, words long"
_SCORES_SCHEMA = "score double, evidence array<struct<example: string, toxic: boolean, cosine: double>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for training and scoring the toxicity model.

    The sample is limited to ``max_examples`` texts and ``max_postings`` postings in total. The
    vocabulary has at most ``max_terms`` terms, each at least ``min_lift`` times as common in toxic
    texts as in others and with a G statistic of at least ``min_association``; see
    :func:`select_terms`. The nearest ``neighbours`` examples vote, and the top ``evidence`` of them
    are reported. Calibration uses at most ``calibration_examples`` examples from the sample.
    """

    max_examples: int = 30_000
    max_postings: int = 2_000_000
    max_terms: int = 20_000
    min_lift: float = 3.0
    min_association: float = 20.0
    neighbours: int = 15
    evidence: int = 3
    calibration_examples: int = 10_000
    seed: int = 0


class Vectors(NamedTuple):
    """L2-normalized TF-IDF vectors as postings. Postings for text ``i`` begin at ``starts[i]``."""

    starts: np.ndarray
    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, term_counts: pa.StructArray, idf: np.ndarray) -> "Vectors":
        """Build vectors from the output of :func:`count_terms`, using sublinear TF scaling."""
        term_lists = term_counts.field("terms")
        terms = term_lists.flatten().to_numpy()
        text_indices = pc.list_parent_indices(term_lists).to_numpy()
        weights = (1 + np.log(term_counts.field("counts").flatten().to_numpy())) * idf[
            terms
        ]
        norms = np.sqrt(np.bincount(text_indices, weights * weights))
        starts = words.counts_to_offsets(term_lists.value_lengths().to_numpy())
        return cls(starts, text_indices, terms, weights / norms[text_indices])


class Neighbours(NamedTuple):
    """Text ``owners[i]`` matches ``examples[i]`` with similarity ``cosines[i]``, nearest first."""

    owners: np.ndarray
    examples: np.ndarray
    cosines: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples and its calibration, bounded in size by ``settings``."""

    settings: ToxicitySettings
    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: pa.Array
    toxic: np.ndarray
    calibration: Calibration | None = None

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is toxic, and its ``evidence``.

        ``evidence`` lists the id, label and cosine similarity of the nearest examples. A text that
        is null, empty or shares no term with any example has no evidence and is scored at the
        toxicity rate among such examples. Ties between examples are broken by a hash of their
        texts. Every row is scored without a shuffle, and identical texts get the same score. Empty
        input gives an empty result.
        """
        return with_struct_fields(
            docs_df, words.make_text_udf(self._scores, _SCORES_SCHEMA)("text")
        )

    def neighbours(
        self, term_counts: pa.StructArray, are_examples: bool = False
    ) -> Neighbours:
        """Find the nearest examples for each text, excluding self-matches if ``are_examples``."""
        vectors = Vectors.of(term_counts, self.idf)
        k = self.settings.neighbours

        def iter_neighbours() -> Iterator[Neighbours]:
            yield Neighbours(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
            for text_index in np.flatnonzero(np.diff(vectors.starts)):
                postings = slice(
                    vectors.starts[text_index], vectors.starts[text_index + 1]
                )
                matches, cosines = self.index.nearest(
                    vectors.terms[postings], vectors.weights[postings], k + are_examples
                )
                if are_examples:
                    matches, cosines = (
                        matches[matches != text_index][:k],
                        cosines[matches != text_index][:k],
                    )
                yield Neighbours(
                    np.full(len(matches), text_index), matches, np.minimum(cosines, 1.0)
                )

        return Neighbours(*map(np.concatenate, zip(*iter_neighbours())))

    def signals(
        self, term_counts: pa.StructArray, neighbours: Neighbours
    ) -> np.ndarray:
        """Build calibration features: distance-weighted vote log-odds and confidence measures.

        Cosine similarity ignores length, so one incidental term counts as much as twenty. The
        features therefore also include the number of term occurrences and the total word count.
        """
        vote_weights = 1 / (1 - neighbours.cosines + _NEAREST) - 1 / (1 + _NEAREST)
        toxic_votes, clean_votes = (
            np.bincount(
                neighbours.owners,
                vote_weights * mask[neighbours.examples],
                len(term_counts),
            )
            + _PRIOR_VOTES
            for mask in (self.toxic, ~self.toxic)
        )
        counts = term_counts.field("counts")
        occurrences = np.bincount(
            pc.list_parent_indices(counts), counts.flatten(), len(term_counts)
        )
        has_votes = np.bincount(neighbours.owners, minlength=len(term_counts)) > 0
        confidence = np.log1p(occurrences), np.log1p(
            term_counts.field("words").to_numpy()
        )
        return (
            np.column_stack([np.log(toxic_votes / clean_votes), has_votes, *confidence])
            * has_votes[:, None]
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        term_counts = count_terms(texts, self.vocabulary)
        neighbours = self.neighbours(term_counts)
        neighbour_counts = np.bincount(neighbours.owners, minlength=len(texts))
        evidence_counts = np.minimum(neighbour_counts, self.settings.evidence)
        evidence_indices = words.concat_ranges(
            words.counts_to_offsets(neighbour_counts)[:-1], evidence_counts
        )
        evidence = words.to_struct_array(
            example=self.example_ids.take(neighbours.examples[evidence_indices]),
            toxic=self.toxic[neighbours.examples[evidence_indices]],
            cosine=neighbours.cosines[evidence_indices],
        )
        scores = self.calibration(self.signals(term_counts, neighbours))
        return words.to_struct_array(
            score=scores, evidence=words.to_list_array(evidence, evidence_counts)
        )


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Index the documents labelled toxic (1) or clean (0), and calibrate their votes.

    Near-duplicates count as one example, and calibration uses leave-one-out scoring. See
    :func:`~kerbwatch.llm.training.sample_labelled_texts` for null and duplicate label handling.
    With no labels every score is 0.5, and with no discriminative terms it is the base rate.
    """
    raw_sample_df = checkpoint(
        sample_labelled_texts(docs_df, labels_df, settings.max_examples, settings.seed)
    )
    sample_df = _deduplicate_sample(raw_sample_df)
    vocabulary = select_terms(sample_df, settings)
    term_counts = words.make_text_udf(
        partial(count_terms, vocabulary=vocabulary), _COUNTS_SCHEMA
    )("text")
    idf = _compute_idf(docs_df, term_counts["terms"], len(vocabulary))
    examples = collect_examples(
        sample_df.select(
            "draw", col("doc_id").cast("string"), "label", term_counts.alias("counted")
        ),
        settings.max_examples,
        size("counted.terms"),
        settings.max_postings,
    )
    example_term_counts = examples["counted"].combine_chunks()
    is_toxic = examples["label"].to_numpy()
    vectors = Vectors.of(example_term_counts, idf)
    index = BlockMaxIndex(
        vectors.owners, vectors.terms, vectors.weights, len(vocabulary)
    )
    example_ids = examples["doc_id"].combine_chunks()
    model = ToxicityModel(settings, vocabulary, idf, index, example_ids, is_toxic)
    calibration_set = example_term_counts[: settings.calibration_examples]
    features = model.signals(
        calibration_set, model.neighbours(calibration_set, are_examples=True)
    )
    return replace(
        model, calibration=Calibration.fit(features, is_toxic[: len(calibration_set)])
    )


def select_terms(sample_df: DataFrame, settings: ToxicitySettings) -> pa.Array:
    """Select terms that occur in a much larger fraction of toxic texts than of clean texts.

    Common types of abuse can mask rare ones, so a second pass compares the clean texts with only
    the toxic texts that contain none of the selected terms. Its G statistic threshold is twice the
    log of the number of texts, since larger samples produce more spurious associations.
    """
    label = col("label")
    terms = words.make_text_udf(_distinct_terms, "array<string>")("text")
    label_counts = count_if(label).alias("pro"), count_if(~label).alias("contra")

    def count_labels_by_term(texts: DataFrame) -> DataFrame:
        terms_df = (
            texts.select(label, explode(terms).alias("term"))
            .groupBy("term")
            .agg(*label_counts)
        )
        return terms_df.filter(
            (col("pro") >= _MIN_DOC_FREQUENCY) & (F.length("term") <= _MAX_TERM_LENGTH)
        )

    num_toxic, num_clean = sample_df.agg(*label_counts).first()
    counts_df = checkpoint(count_labels_by_term(sample_df))
    common_terms = _select_discriminative_terms(
        counts_df, num_toxic, num_clean, settings
    )
    matched_terms = words.make_text_udf(
        partial(count_terms, vocabulary=common_terms), _COUNTS_SCHEMA
    )("text")["terms"]
    unmatched_df = checkpoint(sample_df.filter(label).filter(size(matched_terms) == 0))
    if (num_unmatched := unmatched_df.count()) < _MIN_DOC_FREQUENCY:
        return common_terms
    second_pass = replace(
        settings,
        max_terms=settings.max_terms - len(common_terms),
        min_association=2 * math.log(num_unmatched + num_clean),
    )
    recounted_df = (
        count_labels_by_term(unmatched_df)
        .drop("contra")
        .join(counts_df.drop("pro"), "term")
    )
    return pa.concat_arrays(
        [
            common_terms,
            _select_discriminative_terms(
                recounted_df, num_unmatched, num_clean, second_pass
            ),
        ]
    )


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.StructArray:
    """Return each text's vocabulary ``terms``, their ``counts``, and its number of ``words``."""
    tokens = _tokenize_normalized(texts)
    text_indices, term_ids, counts = _count_term_occurrences(tokens, vocabulary)
    lengths = np.bincount(text_indices, minlength=len(texts))
    return words.to_struct_array(
        terms=words.to_list_array(term_ids.astype(np.int32), lengths),
        counts=words.to_list_array(counts.astype(np.int32), lengths),
        words=tokens.counts(),
    )


def _select_discriminative_terms(
    counts_df: DataFrame, num_toxic: int, num_clean: int, settings: ToxicitySettings
) -> pa.Array:
    """Select the top terms by G-test on their toxic (``pro``) and clean (``contra``) counts."""
    toxic_freq = col("pro")
    clean_freq = col("contra")

    def scaled_entropy(a: Column, b: Column) -> Column:
        total, *parts = (n * log(greatest(n, lit(1))) for n in (a + b, a, b))
        return total - sum(parts)

    split_entropy = scaled_entropy(toxic_freq, clean_freq) + scaled_entropy(
        num_toxic - toxic_freq, num_clean - clean_freq
    )
    g_statistic = 2 * (scaled_entropy(lit(num_toxic), lit(num_clean)) - split_entropy)
    selected_df = (
        counts_df.filter(
            toxic_freq * num_clean >= settings.min_lift * clean_freq * num_toxic
        )
        .filter(g_statistic >= settings.min_association)
        .orderBy(g_statistic.desc(), "term")
        .limit(settings.max_terms)
    )
    return pa.array([row.term for row in selected_df.collect()], pa.string())


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would make every word of a widely copied insult look toxic."""
    bands = explode(words.make_text_udf(_compute_lsh_bands, "array<long>")("text"))
    bands_df = checkpoint(sample_df.select("draw", bands.alias("band")))
    canonical_df = checkpoint(
        bands_df.groupBy("band").agg(F.min("draw").alias("leader"))
    )
    duplicates_df = (
        bands_df.join(canonical_df, "band")
        .filter(col("draw") != col("leader"))
        .select("draw")
    )
    return sample_df.join(broadcast_if_small(checkpoint(duplicates_df)), "draw", "anti")


def _compute_lsh_bands(texts: pa.Array) -> pa.ListArray:
    shingles = Shingles.of(texts, _SHINGLE_WORDS)
    sizes = np.bincount(shingles.owners, minlength=len(texts))
    hashes = shingles.hashes[shingles.codes]
    starts = words.counts_to_offsets(sizes)[:-1][sizes > 0]
    salts = np.arange(2 * _DEDUP_BANDS, dtype=np.uint64)
    minhashes = np.array(
        [np.minimum.reduceat(words.mix64(hashes + salt), starts) for salt in salts]
    )
    bands = (minhashes[::2] ^ minhashes[1::2]).T.ravel().view(np.int64)
    return words.to_list_array(bands, _DEDUP_BANDS * (sizes > 0))


def _tokenize_normalized(texts: pa.Array) -> words.Tokens:
    tokens = words.split_words(texts)
    return tokens.respelt(
        pc.split_pattern_regex(pc.utf8_lower(tokens.spellings), r"[^\pL\pM\pN]+")
    )


def _term_forms(distinct_words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their fixed-length prefixes as language-independent stems."""
    yield distinct_words
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(distinct_words, 0, length), "-", ""
        )
        yield pc.if_else(
            pc.greater(pc.utf8_length(distinct_words), length), stems, None
        )


def _count_term_occurrences(
    tokens: words.Tokens, vocabulary: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the text index, term id and occurrence count of each distinct (text, term) pair."""
    text_indices, matched_ids = [], []
    for forms in _term_forms(tokens.spellings):
        term_ids = pc.index_in(forms, vocabulary).fill_null(-1).to_numpy()[tokens.codes]
        text_indices.append(tokens.owners[term_ids >= 0])
        matched_ids.append(term_ids[term_ids >= 0])
    return words.distinct_pairs(
        np.concatenate(text_indices), np.concatenate(matched_ids), len(vocabulary)
    )


def _distinct_terms(texts: pa.Array) -> pa.ListArray:
    tokens = _tokenize_normalized(texts)
    vocabulary = pa.concat_arrays(_term_forms(tokens.spellings)).drop_null().unique()
    text_indices, term_ids, _ = _count_term_occurrences(tokens, vocabulary)
    return words.to_list_array(
        vocabulary.take(term_ids), np.bincount(text_indices, minlength=len(texts))
    )


def _compute_idf(docs_df: DataFrame, terms: Column, vocabulary_size: int) -> np.ndarray:
    doc_counts = (
        docs_df.select(explode(terms).alias("term")).groupBy("term").count().toArrow()
    )
    frequencies = np.zeros(vocabulary_size)
    frequencies[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    return 1 + np.log((1 + docs_df.count()) / (1 + frequencies))
