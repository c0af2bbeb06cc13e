"""KPIs and summary totals for a snapshot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from kerbwatch.functions.ratios import Ratio
from kerbwatch.operators.tallies import measure_sums, aggregate_tickets
from kerbwatch.schemas import KEY, DIMENSION_FIELDS, MONEY_TOTAL

# (inclusive upper bound in days, label) for each age band. Older tickets are "91+".
_AGE_BANDS = ((-1, "future"), (30, "0-30"), (60, "31-60"), (90, "61-90"))


def kpi_aggregates(snapshot: DataFrame) -> list[Column]:
    """Return the eight KPI aggregate expressions. Empty input or a missing column yields 0."""

    def sum_or_zero(column: str) -> Column:
        amount = F.sum(column) if column in snapshot.columns else lit(None)
        return coalesce(amount, lit(0)).cast(MONEY_TOTAL)

    has_camera_flag = "is_camera_violation" in snapshot.columns
    camera_count = count_if(
        col("is_camera_violation") if has_camera_flag else lit(False)
    )
    return [
        F.count("*").alias("total_records_pulled"),
        sum_or_zero("amount_due").alias("total_open_amount_due"),
        sum_or_zero("fine_amount").alias("total_fine_amount"),
        sum_or_zero("penalty_amount").alias("total_penalty_amount"),
        sum_or_zero("interest_amount").alias("total_interest_amount"),
        sum_or_zero("payment_amount").alias("total_payment_amount"),
        camera_count.alias("total_camera_violations"),
        (F.count("*") - camera_count).alias("total_non_camera_parking_violations"),
    ]


def compute_kpis(snapshot: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the record count, five monetary totals, and camera and non-camera ticket counts."""
    return snapshot.groupBy(*by).agg(*kpi_aggregates(snapshot))


def run_metrics(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the three metrics stored per run from :func:`compute_kpis` output or a run summary."""
    return totals.select(
        *by,
        "report_date",
        col("total_records_pulled").alias("records"),
        col("total_open_amount_due").alias("total_amount_due"),
        col("total_camera_violations").alias("camera_records"),
    )


def camera_split(tickets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute camera and non-camera ticket counts and percentages. Empty input yields no rows."""
    total_count = col("records")
    camera_count = col("camera_records")

    def build_category(label: str, count: Column) -> Column:
        share_pct = Ratio(count * 100, total_count).rounded_size(1).cast("double")
        return struct(
            lit(label).alias("category"),
            count.alias("records"),
            share_pct.alias("share_pct"),
        )

    categories = array(
        build_category("Camera", camera_count),
        build_category("Non-Camera Parking", total_count - camera_count),
    )
    return (
        aggregate_tickets(tickets, *by)
        .filter(total_count > 0)
        .select(*by, inline(categories))
    )


def build_kpi_cube(tickets: DataFrame) -> DataFrame:
    """Compute totals for every combination of violation, county and agency; null means all values.

    Tickets are pre-aggregated at the finest grain to avoid replicating each one across the cube's
    eight grouping sets.
    """
    cube_df = (
        aggregate_tickets(tickets, *DIMENSION_FIELDS)
        .cube(*DIMENSION_FIELDS)
        .agg(*measure_sums())
    )
    return cube_df.select(*DIMENSION_FIELDS, "records", "amount_due", "camera_records")


def compute_open_balance_aging(
    snapshot: DataFrame, by: Sequence[str] = ("county",)
) -> DataFrame:
    """Aggregate unpaid balances into bands by ticket age in days, as of the report date."""
    age_days = datediff("report_date", col("issue_date").cast("date"))
    age_band = when(age_days.isNull(), "undated")
    for max_days, label in _AGE_BANDS:
        age_band = age_band.when(age_days <= max_days, label)
    sums = [
        F.sum(name).alias(name)
        for name in ("amount_due", "penalty_amount", "interest_amount")
    ]
    return (
        snapshot.filter(col("amount_due") > 0)
        .groupBy(*by, age_band.otherwise("91+").alias("age_band"))
        .agg(F.count(KEY).alias("violations_count"), *sums)
    )
