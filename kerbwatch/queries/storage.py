"""Queries that write tables to storage and read them back."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbwatch.operators.runs import report_date_in, collect_report_dates
from kerbwatch.plans.findings import RunFindings
from kerbwatch.plans.results import ResultWriter, build_result_inventory
from kerbwatch.queries.inputs import (
    REPORT_DATE,
    DataFolder,
    create_empty_store,
    cast_decimals_to_double,
)
from kerbwatch.runtime import run_concurrently
from kerbwatch.storage.snapshots import sort_newest_first
from kerbwatch.storage.tables import FILE_FORMATS


def write_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily pulls archived as JSON and read back, after a rerun of the latest date."""
    pulls_df = DataFolder(spark, data_dir).table("daily_pulls")
    archive = create_empty_store(spark, "archive").raw
    archive.overwrite(pulls_df)
    rerun_dates = collect_report_dates(pulls_df)[-1:]
    archive.overwrite(pulls_df.filter(report_date_in(rerun_dates)), rerun_dates)
    image_columns = {
        f"image_{field}": col("summons_image")[field] for field in ("url", "caption")
    }
    return archive.read().withColumns(image_columns).drop("position", "summons_image")


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full pull's dated and latest snapshots; read the latest back in both formats."""
    store = create_empty_store(spark, "snapshot")
    dates = [REPORT_DATE]
    store.snapshots.overwrite(DataFolder(spark, data_dir).snapshot(), dates)
    run_concurrently(
        spark,
        lambda: store.snapshots.export_csv(dates),
        lambda: store.latest_snapshot.overwrite(
            sort_newest_first(store.snapshots.read(dates))
        ),
    )
    snapshot_dfs = [
        store.latest_snapshot.read(file_format).select(
            lit(file_format).alias("file_format"), "*"
        )
        for file_format in FILE_FORMATS
    ]
    return cast_decimals_to_double(reduce(DataFrame.union, snapshot_dfs))


def write_by_issue_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issue-day history after applying the latest daily pull on top of earlier pulls."""
    data = DataFolder(spark, data_dir)
    history = create_empty_store(spark, "issue-days").issue_days
    snapshots_df = data.daily_snapshots()
    dates = collect_report_dates(data.table("daily_pulls"))
    history.apply_runs(snapshots_df.filter(report_date_in(dates[:-1])), dates[:-1])
    history.replace_days(snapshots_df.filter(report_date_in(dates[-1:])))
    return cast_decimals_to_double(history.read())


def write_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full pull's summary and nine analytics tables; return row counts per format."""
    data = DataFolder(spark, data_dir)
    store = create_empty_store(spark, "results")
    store.snapshots.overwrite(data.snapshot(), [REPORT_DATE])
    snapshot_df = store.snapshots.read([REPORT_DATE])
    writer = ResultWriter(store)

    def write_summary_and_history() -> None:
        previous_df = data.table("stored_snapshot")
        history_df = data.stored_metrics()
        findings = RunFindings.from_snapshot(
            snapshot_df, REPORT_DATE, previous_df, history_df
        )
        writer.summary(findings.summary)
        writer.history(findings.history)

    run_concurrently(
        spark, write_summary_and_history, lambda: writer.trends(snapshot_df)
    )
    return cast_decimals_to_double(build_result_inventory(store))


def upsert_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily pull's metrics into the stored run history by date; return the history."""
    data = DataFolder(spark, data_dir)
    history = create_empty_store(spark, "run-metrics").run_metrics
    history.publish(data.stored_metrics())
    history.upsert(data.daily_metrics())
    return cast_decimals_to_double(history.read())


def merge_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily pulls into the stored snapshot and return the latest state per summons."""
    data = DataFolder(spark, data_dir)
    state = create_empty_store(spark, "current-state").current_state
    state.start_from(data.table("stored_snapshot"))
    state.merge(data.daily_records())
    return cast_decimals_to_double(state.read())
