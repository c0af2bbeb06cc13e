"""One-row run summaries: totals, comparison with the previous run, and data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from kerbwatch.operators.comparison import compute_key_churn, with_comparison
from kerbwatch.operators.quality import check_aggregates, with_check_results
from kerbwatch.operators.totals import kpi_aggregates
from kerbwatch.schemas import SUMMARY


def build_run_summaries(
    snapshots: DataFrame, calendar: DataFrame, churn: DataFrame | None = None
) -> DataFrame:
    """Build one summary per run in ``calendar``, with its ``checks``. Empty runs have zero totals.

    ``churn`` defaults to :func:`compute_key_churn` on the snapshots. Pass it explicitly when the
    keys have a cheaper source, such as records that have not been deduplicated yet.
    """
    if churn is None:
        churn = compute_key_churn(snapshots, calendar)
    totals_df = _compute_totals_with_checks(snapshots, calendar.select("report_date"))
    return _build_comparison_summary(totals_df.join(churn, "report_date", "left"), ())


def build_first_run_summaries(
    snapshots: DataFrame, runs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Build summaries for independent ``runs``, keyed by ``by``, that have no previous run."""
    totals_df = _compute_totals_with_checks(snapshots, runs.select(*by, "report_date"))
    return _build_comparison_summary(
        totals_df.withColumns({"new_keys": lit(0), "missing_keys": lit(0)}), by
    )


def _compute_totals_with_checks(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    aggregates = [*kpi_aggregates(snapshots), *check_aggregates(snapshots)]
    totals_df = snapshots.groupBy(*runs.columns).agg(*aggregates)
    return with_check_results(
        runs.join(totals_df, runs.columns, "left").fillna(0), snapshots.schema
    )


def _build_comparison_summary(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    return with_comparison(totals, by).select(*by, *SUMMARY.names, "checks")
