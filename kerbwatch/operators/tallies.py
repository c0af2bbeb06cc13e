"""Additive measures used by every trend and ranking.

An *aggregate* holds these measures per group:

``records``           all rows
``violations_count``  rows that have a summons number
``camera_records``    camera tickets
``amount_due``        the sum of balances, negatives included
``payments``          the sum of payments

An aggregate can be rolled up to a coarser grain. Operators built on :func:`aggregate_tickets`
therefore accept a snapshot or any aggregate with the required columns, so a job can build many
tables from a single scan of its tickets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, hour, lit, when

from kerbwatch.runtime import checkpoint
from kerbwatch.schemas import KEY, MONEY_TOTAL

_COUNT_COLUMNS = ("records", "violations_count", "camera_records")
_SUM_COLUMNS = ("amount_due", "payments")


def aggregate_tickets(tickets: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the measures grouped by ``keys``, which may include ``issue_day`` and ``issue_hour``.

    Partial aggregation runs in each task before the shuffle, so a hot group costs no more than any
    other. Catalyst prunes the measures that the caller does not use.
    """
    return as_aggregate(tickets).groupBy(*keys).agg(*measure_sums())


def aggregate_by_dimensions(
    tickets: DataFrame, keys: Sequence[str], dimensions: Sequence[str]
) -> dict[str, DataFrame]:
    """Aggregate by ``keys`` plus each of ``dimensions`` in one scan, and checkpoint the results."""
    grouping_sets = [[*keys, dim] for dim in dimensions]
    dimension_name = coalesce(*(when(grouping(dim) == 0, dim) for dim in dimensions))
    aggregated_df = checkpoint(
        as_aggregate(tickets)
        .groupingSets(grouping_sets, *keys, *dimensions)
        .agg(dimension_name.alias("detail"), *measure_sums())
    )
    return {
        dim: aggregated_df.filter(col("detail") == dim).select(
            *keys, dim, *_COUNT_COLUMNS, *_SUM_COLUMNS
        )
        for dim in dimensions
    }


def measure_sums() -> list[Column]:
    """Return a sum expression for each additive measure."""
    counts = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return counts + [F.sum(name).cast(MONEY_TOTAL).alias(name) for name in _SUM_COLUMNS]


def as_aggregate(tickets: DataFrame) -> DataFrame:
    """Convert each snapshot row to a single-ticket aggregate. Aggregates are returned unchanged."""
    if "records" in tickets.columns:
        return tickets
    return tickets.withColumns(
        {
            "issue_day": col("issue_date").cast("date"),
            "issue_hour": hour("issue_date"),
            "records": lit(1),
            "violations_count": col(KEY).isNotNull().cast("int"),
            "camera_records": col("is_camera_violation").cast("int"),
            "payments": col("payment_amount"),
        }
    )


def as_dated_aggregate(tickets: DataFrame) -> DataFrame:
    """Apply :func:`as_aggregate` and drop rows with a null issue date."""
    return as_aggregate(tickets).filter(col("issue_day").isNotNull())
