"""Outlier scoring with an isolation forest (Liu, Ting and Zhou, 2008).

Outliers take fewer random splits to isolate than typical points. All trees are grown together, one
level at a time: a single aggregation over all points computes each node's size and feature ranges,
and a split is sampled within those ranges. Model size depends only on the number and depth of the
trees, so the forest is fitted on all points without subsampling.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pandas_udf, percentile

from kerbwatch.operators.tallies import as_dated_aggregate, aggregate_tickets
from kerbwatch.runtime import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

# Scores range from 0 to 1. Inliers score around 0.5 or below.
OUTLIER_THRESHOLD = 0.65

_DAILY_FEATURES = ("records", "amount_due", "camera_records")


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. The same seed and input give the same scores on any cluster."""

    trees: int = 100
    depth: int = 8
    seed: int = 0


class _LevelSplits(NamedTuple):
    """The split feature and threshold of each node at one level, ordered by tree."""

    features: np.ndarray
    cuts: np.ndarray


def isolation_scores(
    points: DataFrame,
    features: Sequence[Column],
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Add ``isolation_score`` to ``points``. Features must not be null."""
    points = checkpoint(
        points.withColumn("_point", array(*features).cast("array<double>"))
    )
    point_count = points.count()
    if point_count < 2:
        return points.withColumn("isolation_score", lit(0.5)).drop("_point")

    rng = np.random.default_rng(forest.seed)
    levels, path_lengths = [], np.zeros(forest.trees)
    for _ in range(forest.depth):
        _, low, high = _compute_node_stats(points, forest.trees, levels, len(features))
        levels.append(_sample_splits(low, high, rng))
        path_lengths = np.repeat(path_lengths + np.isfinite(levels[-1].cuts), 2)
    leaf_sizes, *_ = _compute_node_stats(points, forest.trees, levels, len(features))
    path_lengths += _expected_path_length(leaf_sizes)

    @pandas_udf("double")
    def score(batch: pd.Series) -> pd.Series:
        depths = path_lengths[_traverse_trees(np.stack(batch), forest.trees, levels)]
        return pd.Series(
            2.0 ** (-depths.mean(axis=1) / _expected_path_length(point_count))
        )

    return points.withColumn("isolation_score", score("_point")).drop("_point")


def isolation_anomalies(
    tickets: DataFrame, key: str = "county", forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score each key's issue days jointly on ticket count, amount due and camera ticket count.

    Features are scaled within each key, so a large county is not flagged for its size alone.
    ``is_anomaly`` is true for scores at or above :data:`OUTLIER_THRESHOLD`.
    """
    key_window = Window.partitionBy(key)

    def robust_scale(feature: str) -> Column:
        value = col(feature).cast("double")
        p10, median, p90 = (col(f"{feature}_range")[index] for index in range(3))
        # Add 1 to avoid division by zero when a key's daily values are nearly constant.
        return (value - median) / (p90 - p10 + 1)

    percentiles = {
        f"{feature}_range": percentile(feature, [0.1, 0.5, 0.9]).over(key_window)
        for feature in _DAILY_FEATURES
    }
    daily = aggregate_tickets(as_dated_aggregate(tickets), key, "issue_day").select(
        key, "issue_day", *_DAILY_FEATURES
    )
    scored = isolation_scores(
        daily.withColumns(percentiles), [*map(robust_scale, _DAILY_FEATURES)], forest
    )
    is_anomaly = col("isolation_score") >= OUTLIER_THRESHOLD
    return scored.select(
        *daily.columns, "isolation_score", is_anomaly.alias("is_anomaly")
    )


def _traverse_trees(
    matrix: np.ndarray, num_trees: int, levels: list[_LevelSplits]
) -> np.ndarray:
    """Return the node each point reaches in each tree after applying the splits in ``levels``."""
    rows, nodes = np.indices((len(matrix), num_trees))
    for features, thresholds in levels:
        nodes = 2 * nodes + (matrix[rows, features[nodes]] > thresholds[nodes])
    return nodes


def _compute_node_stats(
    points: DataFrame, num_trees: int, levels: list[_LevelSplits], num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the size and per-feature minimum and maximum of each node below ``levels``."""
    aggs = {"size": (0, "size")} | {
        f"{stat}_{i}": (i, stat) for stat in ("min", "max") for i in range(num_features)
    }

    def pre_aggregate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = np.stack(batch["_point"])
            assignments = pd.DataFrame(np.repeat(matrix, num_trees, axis=0))
            assignments["node"] = _traverse_trees(matrix, num_trees, levels).ravel()
            yield assignments.groupby("node").agg(**aggs).astype(float).reset_index()

    merge_funcs = {"size": F.sum, "min": F.min, "max": F.max}
    stats = (
        points.select("_point")
        .mapInPandas(
            pre_aggregate,
            ", ".join(["node long", *(f"{name} double" for name in aggs)]),
        )
        .groupBy("node")
        .agg(*(merge_funcs[stat](name).alias(name) for name, (_, stat) in aggs.items()))
        .toArrow()
        .to_pandas()
    )
    nodes = (
        stats.set_index("node")
        .reindex(range(num_trees << len(levels)), fill_value=0)
        .to_numpy()
    )
    return nodes[:, 0], nodes[:, 1 : 1 + num_features], nodes[:, 1 + num_features :]


def _sample_splits(
    low: np.ndarray, high: np.ndarray, rng: np.random.Generator
) -> _LevelSplits:
    """Split each node on a random non-constant feature. If there is none, all points go left."""
    features = np.where(low < high, rng.random(low.shape), -1).argmax(axis=1)
    low, high = (bound[np.arange(len(features)), features] for bound in (low, high))
    thresholds = np.minimum(rng.uniform(low, high), np.nextafter(high, -np.inf))
    return _LevelSplits(features, np.where(low < high, thresholds, np.inf))


def _expected_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of ``size`` points."""
    n = np.maximum(size, 3)
    estimate = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(size > 2, estimate, size == 2)
