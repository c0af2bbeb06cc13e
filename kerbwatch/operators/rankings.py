"""Top-N rankings. The group name is always the final tiebreaker, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from kerbwatch.operators.ordering import top_rows
from kerbwatch.operators.tallies import as_aggregate, aggregate_tickets
from kerbwatch.schemas import MONEY_TOTAL

RANK_BY_COUNT = ("violations_count", "amount_due")
RANK_BY_AMOUNT_DUE = ("amount_due", "violations_count")

# Bar chart name -> (label column, measure, maximum number of bars).
CHARTS = {
    "violations": ("violation", "records", 10),
    "counties": ("county", "amount_due", 5),
    "agencies": ("issuing_agency", "records", 8),
}


def top_groups(
    tickets: DataFrame,
    dimension: str,
    measures: Sequence[str],
    limit: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by ``dimension`` and return the top ``limit`` groups ranked by ``measures``."""
    order_by = [*map(desc, measures), dimension]
    return top_rows(aggregate_tickets(tickets, *by, dimension), by, order_by, limit)


def top_violations(
    tickets: DataFrame, limit: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the most common violation types, with the amount due on each."""
    return _build_ranking_table(tickets, "violation", RANK_BY_COUNT, limit, by)


def top_counties(
    tickets: DataFrame, limit: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top counties by amount due. Different codes for the same area are not merged."""
    return _build_ranking_table(tickets, "county", RANK_BY_AMOUNT_DUE, limit, by)


def top_agencies(
    tickets: DataFrame, limit: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the agencies that issue the most tickets."""
    return _build_ranking_table(tickets, "issuing_agency", RANK_BY_COUNT, limit, by)


def compute_chart_rankings(
    tickets: DataFrame, by: Sequence[str] = (), charts: Sequence[str] = tuple(CHARTS)
) -> DataFrame:
    """Compute the bars for ``charts`` in one aggregation, ranked by each chart's single measure."""
    chart_structs = [
        struct(
            lit(chart).alias("chart"),
            lit(limit).alias("size"),
            col(label_col).alias("label"),
            col(measure).cast(MONEY_TOTAL).alias("value"),
        )
        for chart, (label_col, measure, limit) in CHARTS.items()
        if chart in charts
    ]
    totals_df = (
        as_aggregate(tickets)
        .select(*by, inline(array(*chart_structs)))
        .groupBy(*by, "chart", "size", "label")
        .agg(F.sum("value").alias("value"))
    )
    max_bars = max(CHARTS[chart][2] for chart in charts)
    return (
        top_rows(totals_df, [*by, "chart"], [desc("value"), "label"], max_bars)
        .filter(col("rank") <= col("size"))
        .select(*by, "chart", "rank", "label", "value")
    )


def _build_ranking_table(
    tickets: DataFrame,
    dimension: str,
    measures: Sequence[str],
    limit: int,
    by: Sequence[str],
) -> DataFrame:
    ranked_df = top_groups(tickets, dimension, measures, limit, by)
    return ranked_df.select(*by, "rank", dimension, "violations_count", "amount_due")
