"""Daily volume baselines estimated with sigma clipping."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lit,
    size,
    sqrt,
    struct,
    when,
)

from kerbwatch.functions.ratios import decimal_literal
from kerbwatch.operators.tallies import as_dated_aggregate, aggregate_tickets

_INTEGER_DECIMAL = "decimal(38,0)"


def robust_baselines(
    tickets: DataFrame, key: str = "violation", sigmas: float = 3
) -> DataFrame:
    """Compute the mean and standard deviation of daily ticket counts per key, excluding outliers.

    A spike inflates the standard deviation used to detect it, so clipping is iterative: each pass
    removes all days at least ``sigmas`` standard deviations from the mean, until no outliers remain.
    The iteration runs within one row per key, on a histogram of daily counts, in integer arithmetic.
    """
    if sigmas <= 1:
        raise ValueError("sigmas must be above 1, or every day could be removed")
    histograms = (
        aggregate_tickets(as_dated_aggregate(tickets), key, "issue_day")
        .groupBy(key, col("records").cast(_INTEGER_DECIMAL).alias("tickets"))
        .agg(count("*").alias("days"))
        .groupBy(key)
        .agg(
            F.sum("days").alias("observed_days"),
            collect_list(struct("tickets", "days")).alias("bars"),
        )
    )

    def clip_outliers(state: Column, _: Column) -> Column:
        inliers = _aggregate_histogram(
            state["bars"], lambda sums: _filter_outliers(state["bars"], sums, sigmas)
        )
        next_state = _clipping_state(inliers, size(state["bars"]), state["passes"] + 1)
        return when(size(state["bars"]) == state["bars_before"], state).otherwise(
            next_state
        )

    # Every pass except the last removes a bin, so one pass per bin guarantees convergence.
    result = aggregate(
        "bars", _clipping_state(col("bars"), lit(-1), lit(0)), clip_outliers
    )
    num_days = col("sums.days")
    return (
        histograms.withColumn("state", result)
        .withColumn("sums", _aggregate_histogram(col("state.bars")))
        .select(
            key,
            "observed_days",
            num_days.cast("long").alias("kept_days"),
            (col("state.passes") - 1).alias("rounds"),
            (col("sums.tickets").cast("double") / num_days).alias("baseline_mean"),
            (sqrt(_scaled_variance(col("sums"))) / num_days).alias("baseline_std"),
        )
    )


def _clipping_state(bins: Column, prev_num_bins: Column, passes: Column) -> Column:
    return struct(
        bins.alias("bars"), prev_num_bins.alias("bars_before"), passes.alias("passes")
    )


def _aggregate_histogram(
    bins: Column, finish: Callable[[Column], Column] | None = None
) -> Column:
    """Reduce a histogram to its number of days, sum of counts and sum of squared counts."""

    def make_sums(days: Column, tickets: Column, squares: Column) -> Column:
        return struct(
            days.alias("days"), tickets.alias("tickets"), squares.alias("squares")
        )

    def add_bin(acc: Column, hist_bin: Column) -> Column:
        tickets = hist_bin["tickets"] * hist_bin["days"]
        return make_sums(
            acc["days"] + hist_bin["days"],
            acc["tickets"] + tickets,
            acc["squares"] + tickets * hist_bin["tickets"],
        )

    zero = lit(0).cast(_INTEGER_DECIMAL)
    return aggregate(bins, make_sums(zero, zero, zero), add_bin, finish)


def _scaled_variance(sums: Column) -> Column:
    """Return the population variance multiplied by the squared number of days."""
    return sums["days"] * sums["squares"] - sums["tickets"] * sums["tickets"]


def _filter_outliers(bins: Column, sums: Column, sigmas: float) -> Column:
    variance = _scaled_variance(sums)

    def is_inlier(hist_bin: Column) -> Column:
        deviation = sums["days"] * hist_bin["tickets"] - sums["tickets"]
        return (variance == 0) | (
            deviation * deviation
            < decimal_literal(sigmas) * decimal_literal(sigmas) * variance
        )

    return F.filter(bins, is_inlier)
