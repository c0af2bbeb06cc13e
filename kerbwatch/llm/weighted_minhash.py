"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010)."""

import numpy as np

from kerbwatch.llm.words import hash_ngrams, mix64

_FEATURES_PER_STEP = 128
_UNIFORM_BITS = 21


def consistent_samples(
    features: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw ``num_samples`` samples, one hash each, from a weighted set of 64-bit features.

    The probability that two sets match on a sample equals their weighted Jaccard similarity. Each
    feature's random variates are derived from its hash, so no lookup table is needed.
    """
    sample_indices = np.arange(num_samples)
    salts = mix64(sample_indices.astype(np.uint64) + np.uint64(1))
    min_cost = np.full(num_samples, np.inf, np.float32)
    samples = np.zeros(num_samples, np.uint64)
    for start in range(0, len(features), _FEATURES_PER_STEP):
        chunk = slice(start, start + _FEATURES_PER_STEP)
        hashes = mix64(features[chunk, None] ^ salts)
        rehashed = mix64(hashes)
        rate = _gamma(hashes)
        scale = _gamma(rehashed)
        shift = _uniform(hashes, 2)
        level = np.floor(np.log(weights[chunk, None], dtype=np.float32) / rate + shift)
        cost = np.log(scale) - rate * (level - shift + 1)
        min_index = cost.argmin(axis=0), sample_indices
        candidates = hashes[min_index] + level[min_index].astype(np.int64).view(
            np.uint64
        )
        samples = np.where(cost[min_index] < min_cost, candidates, samples)
        min_cost = np.minimum(cost[min_index], min_cost)
    return samples


def band_hashes(
    features: np.ndarray, weights: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Return one hash per LSH band of ``rows`` samples. Different bands do not collide."""
    signature = consistent_samples(features, weights, bands * rows)
    return hash_ngrams(signature, np.arange(bands) * rows, rows)


def intersection_weights(
    features: np.ndarray,
    weights: np.ndarray,
    other_features: np.ndarray,
    other_weights: np.ndarray,
) -> np.ndarray:
    """Return the weight each of ``other_features`` shares with ``features`` (sorted ascending)."""
    indices = np.minimum(np.searchsorted(features, other_features), len(features) - 1)
    min_weights = np.minimum(weights[indices], other_weights, dtype=np.float64)
    return min_weights * (features[indices] == other_features)


def reaches(
    intersection: np.ndarray,
    left_total: np.ndarray,
    right_total: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Check whether these weight sums give a weighted Jaccard similarity >= ``threshold``."""
    return intersection >= (threshold - 1e-9) * (
        left_total + right_total - intersection
    )


def _uniform(bits: np.ndarray, field: int) -> np.ndarray:
    """Derive a uniform variate strictly between 0 and 1 from one of a hash's three bit fields."""
    value = (bits >> np.uint64(field * _UNIFORM_BITS)).astype(np.int32) & (
        (1 << _UNIFORM_BITS) - 1
    )
    return (value.astype(np.float32) + 0.5) / (1 << _UNIFORM_BITS)


def _gamma(bits: np.ndarray) -> np.ndarray:
    """Derive a Gamma(2, 1) variate from the first two bit fields of each hash."""
    return -np.log(_uniform(bits, 0) * _uniform(bits, 1))
