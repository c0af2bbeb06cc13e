"""Quality scoring with a naive Bayes SVM, or NBSVM (Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features. Each feature is scaled by its log-count
ratio between good and bad examples, and a linear hinge-loss model is fitted to the scaled vectors
by dual coordinate descent (Hsieh et al., 2008). Scores are calibrated on cross-validated margins.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from kerbwatch.llm import words
from kerbwatch.llm.columns import with_struct_fields
from kerbwatch.llm.training import Calibration, collect_examples, sample_labelled_texts

NUM_FEATURES = 1 << 20

# A word shape collapses each run of capitals, other letters or digits to a single character.
_WORD_SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "0"))
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class ClassifierSettings:
    """Training settings. At most ``max_examples`` texts and ``max_indicators`` n-grams are sampled.

    Both limits apply to the whole sample. ``cost`` is the SVM's C parameter, which trades hinge
    loss against margin width. Training stops when no projected gradient exceeds ``tolerance``, or
    after ``max_epochs``.
    """

    max_examples: int = 10_000
    max_indicators: int = 8_000_000
    smoothing: float = 1.0
    cost: float = 1.0
    tolerance: float = 0.05
    max_epochs: int = 40
    seed: int = 0


@dataclass(frozen=True)
class LinearModel:
    """A linear model over binary features that are scaled by ``ratios`` and L2-normalized."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the signed margin of each feature array, or just the bias for an empty array."""
        dot_products = (
            _scale_and_normalize(row, self.ratios) @ self.weights.take(row)
            for row in rows
        )
        return np.fromiter(dot_products, np.float64, len(rows)) + self.bias


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality classifier whose size is fixed by ``NUM_FEATURES``."""

    linear: LinearModel
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is high quality, without a shuffle.

        Null and empty texts are scored from the bias alone. Every row is scored, identical texts
        get the same score, and empty input produces an empty result.
        """
        return with_struct_fields(
            docs, words.make_text_udf(self._scores, "score double")("text")
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        margins = self.linear.margins(
            ngram_indicators(texts).to_numpy(zero_copy_only=False)
        )
        return words.to_struct_array(score=self.calibration(margins[:, None]))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityClassifier:
    """Train on the ``text`` of the documents that ``labels`` marks as good (1) or bad (0).

    See :func:`~kerbwatch.llm.training.sample_labelled_texts` for null and duplicate label handling.
    With no labels every score is 0.5, and with a single class every score is close to its label.
    """
    indicators = words.make_text_udf(ngram_indicators, "array<int>")("text")
    sample_df = sample_labelled_texts(
        docs, labels, settings.max_examples, settings.seed
    )
    examples = collect_examples(
        sample_df.select("draw", "label", indicators.alias("indicators")),
        settings.max_examples,
        size("indicators"),
        settings.max_indicators,
    )
    vectors = examples["indicators"].to_numpy()
    targets = examples["label"].to_numpy()
    margins = np.zeros(len(targets))
    for fold in range(_CALIBRATION_FOLDS):
        held_out = np.arange(len(targets)) % _CALIBRATION_FOLDS == fold
        fold_model = fit_linear_model(vectors[~held_out], targets[~held_out], settings)
        margins[held_out] = fold_model.margins(vectors[held_out])
    calibration = Calibration.fit(margins[:, None], targets)
    return QualityClassifier(fit_linear_model(vectors, targets, settings), calibration)


def ngram_indicators(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct hashed word 1- and 2-grams and word shape 1- to 3-grams.

    A shape encodes a word's case pattern, its punctuation and whether it repeats the previous word.
    Shapes let the model detect all caps, symbol noise and repetition in out-of-vocabulary words.
    """
    tokens = words.split_words(texts)
    shapes = tokens.spellings
    for pattern, replacement in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    word_hashes = words.string_hashes(pc.utf8_lower(tokens.spellings))[tokens.codes]
    shape_hashes = ~words.string_hashes(shapes.dictionary)[shapes.indices.to_numpy()][
        tokens.codes
    ]
    shape_hashes[1:] += (word_hashes[1:] == word_hashes[:-1]) & (
        tokens.owners[1:] == tokens.owners[:-1]
    )

    row_ids, features = [], []
    for hashes, max_n in ((word_hashes, 2), (words.mix64(shape_hashes), 3)):
        for n in range(1, max_n + 1):
            starts = words.ngram_starts(tokens.owners, n)
            row_ids.append(tokens.owners[starts])
            features.append(
                (words.hash_ngrams(hashes, starts, n) % NUM_FEATURES).astype(np.int32)
            )
    row_id, feature, _ = words.distinct_pairs(
        *map(np.concatenate, (row_ids, features)), NUM_FEATURES
    )
    return words.to_list_array(
        feature.astype(np.int32), np.bincount(row_id, minlength=len(texts))
    )


def log_count_ratios(
    rows: np.ndarray, targets: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each feature's log-count ratio of positive to negative examples, or 0 if unseen."""
    pos_counts, neg_counts = np.zeros((2, NUM_FEATURES), np.int32)
    for row, is_positive in zip(rows, targets):
        (pos_counts if is_positive else neg_counts)[row] += 1
    seen = pos_counts + neg_counts > 0
    pos_smoothed = pos_counts[seen] + smoothing
    neg_smoothed = neg_counts[seen] + smoothing
    ratios = np.zeros(NUM_FEATURES, np.float32)
    ratios[seen] = np.log(pos_smoothed / pos_smoothed.sum()) - np.log(
        neg_smoothed / neg_smoothed.sum()
    )
    return ratios


def fit_linear_model(
    rows: np.ndarray, targets: np.ndarray, settings: ClassifierSettings
) -> LinearModel:
    """Minimize the hinge loss by solving exactly for one example's dual variable at a time.

    ``rows`` holds one array of feature indices per example.
    """
    ratios = log_count_ratios(rows, targets, settings.smoothing)
    scaled = [_scale_and_normalize(row, ratios) for row in rows]
    # The bias is the weight of a feature that is always 1.
    hessian_diag = [float(values @ values) + 1 for values in scaled]
    signs = np.where(targets, 1.0, -1.0).tolist()
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            gradient = signs[i] * (float(weights.take(rows[i]) @ scaled[i]) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), settings.cost)
            if dual != duals[i]:
                step = signs[i] * (dual - duals[i])
                weights[rows[i]] += step * scaled[i]
                bias += step
                duals[i] = dual
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= settings.tolerance:
            break
    return LinearModel(ratios, weights, bias)


def _scale_and_normalize(row: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios.take(row)
    return values / (np.sqrt(values @ values) or 1)
