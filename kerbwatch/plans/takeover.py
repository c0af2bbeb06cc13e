"""Migrate history from a legacy installation that stored it in CSV files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from kerbwatch.operators.ordering import first_row
from kerbwatch.operators.runs import (
    count_rows_per_run,
    report_date_in,
    collect_report_dates,
)
from kerbwatch.runtime import checkpoint, run_concurrently
from kerbwatch.schemas import KEY, SNAPSHOT
from kerbwatch.sources.csv_history import validate_snapshot_lines
from kerbwatch.storage.snapshots import sort_newest_first
from kerbwatch.storage.store import ReportStore


def import_history(
    store: ReportStore,
    snapshot_lines: DataFrame,
    run_metrics: DataFrame,
    alert_history: DataFrame,
) -> None:
    """Import legacy snapshots, run metrics and alerts so the next daily run continues from them.

    Lines are deduplicated by report date and summons, keeping the first with its values unchanged.
    Malformed and undated lines go to ``rejected_lines``. If the store has no finished runs, the
    newest imported snapshot becomes its latest snapshot. Output from the store's own runs is
    preserved, so the import is idempotent both before and after such runs.
    """
    lines = checkpoint(validate_snapshot_lines(snapshot_lines))
    valid_lines = lines.filter(col("error").isNull())
    finished_dates = store.finished_dates()
    import_dates = sorted(set(collect_report_dates(valid_lines)) - set(finished_dates))
    lines_to_import = valid_lines.filter(report_date_in(import_dates))
    snapshots = first_row(lines_to_import, [KEY, "report_date"], ["line_id"]).select(
        *SNAPSHOT.names
    )
    run_concurrently(
        store.spark,
        lambda: store.snapshots.overwrite(snapshots, import_dates),
        lambda: store.rejected_lines.overwrite(lines.filter(col("error").isNotNull())),
    )
    latest_snapshot = store.snapshots.read(import_dates[-1:]) if import_dates else None
    steps = [
        lambda: store.snapshots.export_csv(import_dates),
        lambda: store.adopt(run_metrics, alert_history, latest_snapshot),
    ]
    if import_dates and not finished_dates:
        steps.append(
            lambda: store.latest_snapshot.overwrite(sort_newest_first(latest_snapshot))
        )
    run_concurrently(store.spark, *steps)
    store.alert_log.export_csv()


def reconcile(store: ReportStore) -> DataFrame:
    """Compare each date's snapshot row count and amount due with its run metrics, and count alerts.

    Each gap is the run metric minus the snapshot value, or null if either is missing. Nonzero gaps
    indicate missing or duplicate lines. ``is_latest`` flags the latest date that has a snapshot.
    """
    snapshot_totals = (
        store.snapshots.read()
        .groupBy("report_date")
        .agg(
            count("*").alias("snapshot_rows"),
            zeroifnull(F.sum("amount_due")).alias("snapshot_amount_due"),
        )
    )
    snapshot_date = when(col("snapshot_rows").isNotNull(), col("report_date"))
    latest_snapshot_date = F.max(snapshot_date).over(Window.partitionBy())
    return (
        snapshot_totals.join(store.run_metrics.read(), "report_date", "full")
        .join(
            count_rows_per_run(alert_rows=store.alert_log.read()), "report_date", "full"
        )
        .select(
            *snapshot_totals.columns,
            "records",
            "total_amount_due",
            (col("records") - col("snapshot_rows")).alias("record_gap"),
            (col("total_amount_due") - col("snapshot_amount_due")).alias("amount_gap"),
            zeroifnull("alert_rows").alias("alert_rows"),
            col("report_date").eqNullSafe(latest_snapshot_date).alias("is_latest"),
        )
    )
