"""Brute-force reference implementations of the models, using exact fractions where ties matter."""

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np


def sigma_clip(counts):
    """Iteratively remove 3-sigma outliers from daily counts.

    Return the number of observed days, retained days and passes that removed outliers, followed by
    the mean and standard deviation of the retained counts.
    """
    retained, num_passes = list(counts), 0
    while True:
        mean = Fraction(sum(retained), len(retained))
        variance = sum((count - mean) ** 2 for count in retained) / len(retained)
        inliers = [
            count
            for count in retained
            if not variance or (count - mean) ** 2 < 9 * variance
        ]
        if inliers == retained:
            return (
                len(counts),
                len(retained),
                num_passes,
                float(mean),
                math.sqrt(variance),
            )
        retained, num_passes = inliers, num_passes + 1


def find_level_shifts(counts):
    """Return (index, mean before, mean after) per level shift by exhaustive binary segmentation."""
    prefix_sums = [0, *accumulate(counts)]
    prefix_squares = [0, *accumulate(count * count for count in counts)]

    def mean(start, end):
        return Fraction(prefix_sums[end] - prefix_sums[start], end - start)

    def sse(start, end):
        return (
            prefix_squares[end]
            - prefix_squares[start]
            - (end - start) * mean(start, end) ** 2
        )

    def find_splits(start, end):
        candidates = [
            (sse(start, k) + sse(k, end), k) for k in range(start + 14, end - 13)
        ]
        total_sse = sse(start, end)
        if (
            not candidates
            or not total_sse
            or min(candidates)[0] > total_sse * Fraction(9, 10)
        ):
            return []
        best_split = min(candidates)[1]
        return [
            *find_splits(start, best_split),
            best_split,
            *find_splits(best_split, end),
        ]

    bounds = [0, *find_splits(0, len(counts)), len(counts)]
    return [
        (split, float(mean(start, split)), float(mean(split, end)))
        for start, split, end in zip(bounds, bounds[1:], bounds[2:])
    ]


def fit_settlement_model(examples):
    """Fit an L2-regularized logistic regression by Newton's method and return its predictor.

    Each example is a row of (camera, balance, age, settled).
    """

    def build_features(is_camera, balance, age):
        return [1, is_camera, math.log1p(balance), math.log1p(max(age or 0, 0))]

    x = np.array([build_features(*example[:3]) for example in examples], float)
    y = np.array([example[3] for example in examples], float)
    weights, penalty = np.zeros(4), np.diag([0, 0.001, 0.001, 0.001])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + penalty @ weights)
    return lambda *inputs: 1 / (1 + math.exp(-weights @ build_features(*inputs)))
