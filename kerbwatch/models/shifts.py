"""Change point detection for daily volume using binary segmentation."""

from datetime import date
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, pandas_udf, struct

from kerbwatch.operators.volume import (
    date_from_day_number,
    count_daily_records,
    day_count,
)
from kerbwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_SHIFTS_SCHEMA = "array<struct<day_no: int, mean_before: double, mean_after: double>>"


def detect_level_shifts(
    tickets: DataFrame,
    first_day: date,
    last_day: date,
    key: str = "violation",
    min_days: int = 14,
    min_gain: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Return the days of sustained volume shifts per key, with the daily mean before and after.

    A rolling baseline absorbs such a shift within two weeks. Instead, each series is repeatedly
    split at the point that minimizes squared error, as long as both segments span ``min_days`` days
    or more and the error falls by at least the fraction ``min_gain``. Days without tickets count
    as 0.
    """
    num_days = day_count(first_day, last_day)

    @pandas_udf(_SHIFTS_SCHEMA)
    def find_shifts(day_numbers: pd.Series, counts: pd.Series) -> pd.Series:
        shifts = []
        for observed_days, observed_counts in zip(day_numbers, counts):
            series = np.zeros(num_days, dtype=np.int64)
            series[observed_days - 1] = observed_counts
            shifts.append(
                _summarize_shifts(
                    series, _find_change_points(series, min_days, min_gain)
                )
            )
        return pd.Series(shifts, dtype=object)

    return (
        count_daily_records(tickets, key, first_day, last_day)
        .groupBy(key)
        .agg(collect_list(struct("day_no", "records")).alias("days"))
        .select(key, inline(find_shifts("days.day_no", "days.records")))
        .select(
            key,
            date_from_day_number(first_day, col("day_no")).alias("shift_day"),
            "mean_before",
            "mean_after",
        )
    )


def _find_change_points(
    series: np.ndarray, min_days: int, min_gain: Fraction
) -> list[int]:
    """Return the start index of each segment after the first."""
    change_points, segments = [], [(0, len(series))]
    while segments:
        start, end = segments.pop()
        left_size = _find_best_split(series[start:end], min_days, min_gain)
        if left_size is not None:
            change_points.append(start + left_size)
            segments += [(start, start + left_size), (start + left_size, end)]
    return sorted(change_points)


def _find_best_split(
    segment: np.ndarray, min_days: int, min_gain: Fraction
) -> int | None:
    """Return the left segment length for the best split, or None if no split qualifies."""
    size, total = len(segment), int(segment.sum())
    if size < 2 * min_days:
        return None
    left_sizes = np.arange(min_days, size - min_days + 1)
    cusum = np.cumsum(segment)[left_sizes - 1] * size - total * left_sizes
    weight = size * left_sizes * (size - left_sizes)
    # A split reduces the squared error by cusum^2 / weight. Select candidates in floating point,
    # then compare them as exact fractions. Ties go to the earliest split.
    gains = cusum.astype(float) ** 2 / weight
    if not gains.any():
        return None
    exact_gains = {
        int(left_sizes[i]): Fraction(int(cusum[i]) ** 2, int(weight[i]))
        for i in np.flatnonzero(gains >= gains.max() * (1 - 1e-9))
    }
    best_split = max(exact_gains, key=exact_gains.get)
    squared_error = sum(count * count for count in segment.tolist()) - Fraction(
        total * total, size
    )
    return best_split if exact_gains[best_split] >= min_gain * squared_error else None


def _summarize_shifts(series: np.ndarray, change_points: list[int]) -> list[dict]:
    means = [float(segment.mean()) for segment in np.split(series, change_points)]
    return [
        {"day_no": change_point + 1, "mean_before": before, "mean_after": after}
        for change_point, (before, after) in zip(change_points, pairwise(means))
    ]
