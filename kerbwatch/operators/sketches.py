"""Approximate aggregations using mergeable sketches, to avoid shuffling every key.

Each task aggregates its rows into a fixed-size sketch, and only the sketches are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from kerbwatch.operators.runs import build_run_calendar, with_calendar
from kerbwatch.operators.skew import get_shuffle_partitions
from kerbwatch.runtime import checkpoint
from kerbwatch.schemas import KEY

# Sketches of 2^15 entries have a standard error of about 0.6%.
LG_SKETCH_SIZE = 15
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_RUNS_PER_BAND = 8


def estimate_distinct_summonses(records: DataFrame, num_runs: int = 7) -> DataFrame:
    """Estimate distinct key counts for each run, over the last ``num_runs`` runs and to date."""
    sketches_df = records.groupBy("report_date").agg(
        hll_sketch_agg(KEY, LG_SKETCH_SIZE).alias("sketch")
    )

    def estimate_distinct_since(window_start: int) -> Column:
        window = Window.orderBy("report_date").rowsBetween(
            window_start, Window.currentRow
        )
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return sketches_df.select(
        "report_date",
        estimate_distinct_since(1 - num_runs).alias(f"last_{num_runs}_runs"),
        estimate_distinct_since(Window.unboundedPreceding).alias("to_date"),
    )


def estimate_snapshot_churn(records: DataFrame) -> DataFrame:
    """Estimate the shared, new and missing key counts for every pair of runs.

    The result has one row per date pair, but tickets are never self-joined: they are scanned once
    into a theta sketch per run. Runs are grouped into fixed-size bands and each pair of bands is
    joined in one task, so a sketch is shuffled once per band rather than once per pair of runs.
    """
    sketches_df = checkpoint(
        records.groupBy("report_date").agg(
            theta_sketch_agg(KEY, LG_SKETCH_SIZE).alias("sketch")
        )
    )
    banded_df = with_calendar(sketches_df, build_run_calendar(sketches_df)).withColumns(
        {
            "band": ceil(col("run_no") / _RUNS_PER_BAND),
            "last_band": ceil(col("run_count") / _RUNS_PER_BAND),
        }
    )
    join_keys = ["earlier_band", "later_band"]

    def build_join_side(side: str, other_side: str, other_bands: Column) -> DataFrame:
        return banded_df.select(
            col("report_date").alias(f"{side}_date"),
            col("sketch").alias(side),
            theta_sketch_estimate("sketch").alias(f"{side}_keys"),
            col("band").alias(f"{side}_band"),
            explode(other_bands).alias(f"{other_side}_band"),
        ).repartition(get_shuffle_partitions(records), *join_keys)

    def estimate_unmatched_keys(side: str) -> Column:
        return greatest(col(f"{side}_keys") - col("shared_keys"), lit(0))

    earlier_df = build_join_side("earlier", "later", sequence("band", "last_band"))
    later_df = build_join_side("later", "earlier", sequence(lit(1), "band"))
    shared_count = theta_sketch_estimate(theta_intersection("earlier", "later"))
    return (
        earlier_df.join(later_df.hint("merge"), join_keys)
        .filter(col("earlier_date") < col("later_date"))
        .withColumn("shared_keys", shared_count)
        .select(
            "earlier_date",
            "later_date",
            "shared_keys",
            estimate_unmatched_keys("later").alias("new_keys"),
            estimate_unmatched_keys("earlier").alias("missing_keys"),
        )
    )


def estimate_open_balance_quantiles(
    snapshot: DataFrame, by: Sequence[str] = ("violation",)
) -> DataFrame:
    """Return the exact count of open balances and their approximate p50, p90 and p99."""
    balances = col("amount_due").cast("double")
    quantiles = percentile_approx(balances, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        snapshot.filter(col("amount_due") > 0)
        .groupBy(*by)
        .agg(
            count("*").alias("open_records"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )
