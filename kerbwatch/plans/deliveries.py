"""Jobs for deliveries that may be incomplete: JSON file drops and paginated pulls.

A partial snapshot would report its missing tickets as resolved. Each delivery is therefore
validated first, and nothing is published for it if any part is invalid.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from kerbwatch.operators.cleaning import clean_snapshots
from kerbwatch.operators.runs import (
    build_calendar_from_dates,
    report_date_in,
    collect_report_dates,
)
from kerbwatch.operators.summary import build_first_run_summaries
from kerbwatch.operators.totals import run_metrics
from kerbwatch.plans.results import ResultWriter
from kerbwatch.plans.runner import PipelineRunner
from kerbwatch.runtime import checkpoint, run_concurrently
from kerbwatch.schemas import KPIS, PULL_OUTCOMES
from kerbwatch.settings import DEFAULT_PAGE_SIZE, RunSettings
from kerbwatch.sources.pages import PageLogReader
from kerbwatch.sources.payloads import invalid_files, parse_payload_records
from kerbwatch.storage.snapshots import sort_newest_first
from kerbwatch.storage.store import RunOutputs
from kerbwatch.storage.tables import Table


def run_payload_files(runner: PipelineRunner, files: DataFrame) -> DataFrame:
    """Run the pipeline for every report date whose ``files`` are all valid.

    Invalid files are recorded in ``store.invalid_files``. Returns each date with its ``status``
    and, if the status is ``ok``, its stored summary.
    """
    store = runner.store
    dates, rejected_files = run_concurrently(
        store.spark,
        lambda: collect_report_dates(files),
        lambda: checkpoint(invalid_files(files)),
    )
    valid_dates = sorted(set(dates) - set(collect_report_dates(rejected_files)))
    records = parse_payload_records(files.filter(report_date_in(valid_dates)))
    run_concurrently(
        store.spark,
        lambda: store.invalid_files.replace(dates, rejected_files),
        lambda: runner.run(checkpoint(records), valid_dates),
    )
    status = when(report_date_in(valid_dates), "ok").otherwise("failed")
    summaries = store.summaries().filter(report_date_in(valid_dates))
    run_statuses = build_calendar_from_dates(store.spark, dates).select(
        "report_date", status.alias("status")
    )
    return run_statuses.join(summaries, "report_date", "left")


def run_paged_pulls(
    page_log: DataFrame,
    root: str,
    page_size: int = DEFAULT_PAGE_SIZE,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Process each complete pull in ``page_log`` independently, with no prior state.

    ``root`` must be dedicated to this log. Each ``pull_id=<id>`` directory holds all tables for one
    pull, and ``pull_outcomes`` records the page at which each failed pull stopped. Returns each
    pull with its ``status`` and, if the status is ``ok``, its stored totals.
    """
    spark = page_log.sparkSession
    reader = PageLogReader(page_log, page_size)
    outputs = RunOutputs(spark, root, by=("pull_id",))
    outcomes = Table(spark, f"{root}/pull_outcomes", PULL_OUTCOMES)
    run_concurrently(
        spark,
        lambda: outcomes.overwrite(reader.outcomes()),
        lambda: _write_independent_runs(
            outputs, reader.complete(), reader.records(), settings
        ),
    )
    summaries = outputs.results["latest_summary"].read().withColumn("status", lit("ok"))
    totals = summaries.select(
        "pull_id", "status", *KPIS.names, "checks_passed", "checks_failed"
    )
    pull_statuses = outcomes.read().drop("last_offset", "error")
    joined = pull_statuses.join(totals, ["pull_id", "status"], "left")
    return joined.select(*pull_statuses.columns, *totals.columns[2:])


def _write_independent_runs(
    outputs: RunOutputs, runs: DataFrame, pulls: DataFrame, settings: RunSettings
) -> None:
    """Write the outputs of all ``runs`` in one batch."""
    spark, by, pulls = outputs.spark, outputs.by, checkpoint(pulls)
    cleaned = clean_snapshots(pulls, settings.camera_violations, by)
    run_concurrently(
        spark,
        lambda: outputs.raw.overwrite(pulls),
        lambda: outputs.snapshots.overwrite(cleaned),
    )
    snapshots = outputs.snapshots.read()
    writer = ResultWriter(outputs)

    def write_summaries_and_history() -> None:
        summaries = checkpoint(build_first_run_summaries(snapshots, runs, by))
        writer.summary(summaries)
        writer.history(run_metrics(summaries, by), settings.anomaly_rule)

    run_concurrently(
        spark,
        write_summaries_and_history,
        lambda: writer.trends(snapshots),
        outputs.snapshots.export_csv,
        lambda: outputs.latest_snapshot.overwrite(sort_newest_first(snapshots, by)),
    )
