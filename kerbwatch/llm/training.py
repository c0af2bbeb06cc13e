"""Bounded, deterministic sampling of labelled documents, and probability calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, lit, xxhash64

from kerbwatch.llm.columns import text_or_empty
from kerbwatch.operators.ordering import first_row
from kerbwatch.runtime import checkpoint

_NEWTON_STEPS = 50
_L2_PENALTY = 1e-2


def in_fold(num_folds: int, fold: int) -> Column:
    """Check ``crc32(doc_id) % num_folds == fold`` on the string id. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_bottom_k(df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` rows with the lowest ``draw``, a 64-bit hash.

    Hashes far above the expected cutoff are filtered out first, so the final merge task receives
    a few times ``k`` rows in total rather than ``k`` rows from every partition.
    """
    fraction = (2 * k + 100) / max(df.count(), 1)
    return df.filter(col("draw") / 2.0**64 + 0.5 <= fraction).orderBy("draw").limit(k)


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``label`` and a hash ``draw`` for at most ``max_examples`` ids.

    ``labels_df`` has ``doc_id`` and ``label`` (0 or 1). Null ids, null labels and labels without a
    document are ignored. Duplicate labels are resolved by majority vote, with ties going to 1.
    Identical texts are deduplicated, keeping the smallest id, to prevent leakage during validation.
    """
    majority_labels_df = checkpoint(
        labels_df.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg((avg(col("label").cast("int")) >= 0.5).alias("label"))
        .join(docs_df.select("doc_id").distinct(), "doc_id", "semi")
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
    )
    sampled_labels_df = broadcast(
        sample_bottom_k(majority_labels_df, max_examples).drop("draw")
    )
    texts_df = docs_df.select("doc_id", text_or_empty("text").alias("text")).join(
        sampled_labels_df, "doc_id"
    )
    hashed_df = texts_df.withColumn("draw", xxhash64(lit(seed), "text"))
    return first_row(hashed_df, ["draw"], ["doc_id"])


def collect_examples(
    examples_df: DataFrame, max_examples: int, size: Column, max_size: int
) -> pa.Table:
    """Collect examples in ``draw`` order, up to ``max_examples`` rows and ``max_size`` in total."""
    examples_df = checkpoint(examples_df).filter(size <= max_size)
    sizes = sample_bottom_k(
        examples_df.select("draw", size.alias("size")), max_examples
    ).toArrow()
    selected_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_size
    ]
    is_selected = (
        col("draw") <= int(selected_hashes[-1]) if len(selected_hashes) else lit(False)
    )
    return examples_df.filter(is_selected).toArrow().sort_by("draw")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic model that maps raw features, one per column, to a probability."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit on out-of-sample ``features``, computed without access to ``labels``.

        The targets are smoothed, so the coefficients stay finite with a single class or perfectly
        separable classes. With no examples, every probability is 0.5.
        """
        positives = labels.sum()
        negatives = len(labels) - positives
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack([features, np.ones(len(labels))])
        ridge = _L2_PENALTY * np.eye(design.shape[1])

        def loss(weights: np.ndarray) -> float:
            logits = design @ weights
            return (
                np.logaddexp(0.0, logits) - targets * logits
            ).sum() + weights @ ridge @ weights / 2

        weights = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probabilities = sigmoid(design @ weights)
            hessian = (
                design.T * (probabilities * (1 - probabilities))
            ) @ design + ridge
            step = np.linalg.solve(
                hessian, design.T @ (probabilities - targets) + ridge @ weights
            )
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
            if np.abs(step).max() < 1e-8:
                break
        return cls(weights[:-1], float(weights[-1]))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((features * self.slopes).sum(axis=1) + self.intercept)
