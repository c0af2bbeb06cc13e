"""Tests that batch jobs are order-independent, idempotent and recoverable after interruption."""

import json
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from kerbwatch.plans import daily, history
from kerbwatch.plans.dashboard import refresh_dashboard
from kerbwatch.plans.deliveries import run_paged_pulls, run_payload_files
from kerbwatch.plans.findings import RunFindings
from kerbwatch.plans.report import publish_reports
from kerbwatch.plans.runner import PipelineRunner
from kerbwatch.runtime import run_concurrently
from kerbwatch.schemas import KEY, PAGE_LOG, PAYLOAD_FILES, SELECTIONS
from kerbwatch.settings import DEFAULT_PAGE_SIZE, PullFilter
from kerbwatch.storage.ledgers import AlertLog
from kerbwatch.storage.store import ReportStore, RunOutputs
from tests.support import (
    BUS_LANE,
    day,
    files_under,
    make_df,
    with_report_day,
    pulls,
    raw,
    rows,
    values,
)

NOW = datetime(2026, 5, 9, 6, tzinfo=UTC)
RUNS = {
    1: [raw("a", "10", "2026-04-01"), raw("b", "20", "2026-04-02"), raw("b", "99")],
    2: [
        raw("b", "25", "2026-04-02"),
        raw("c", "50", "2026-04-03"),
        raw(None, "-1", "junk"),
    ],
    4: [raw("d", "70", "2026-04-03", BUS_LANE), raw("e", "5", "2026-04-03", "A|B\nC")],
}


def make_all_pulls(spark):
    return pulls(
        spark,
        [
            record
            for n, records in RUNS.items()
            for record in with_report_day(n, *records)
        ],
    )


def read_stored_tables(store):
    """Return the rows of every table a run writes, except the raw archive and the alert log."""
    exports = store.results | {"latest_snapshot": store.latest_snapshot}
    tables = {(name, "csv"): export.csv for name, export in exports.items()}
    tables |= {(name, "parquet"): export.parquet for name, export in exports.items()}
    tables |= {
        "dated": store.snapshots,
        "dated csv": store.snapshots.csv,
        "days": store.issue_days,
    }
    tables |= {"metrics": store.run_metrics, "runs": store.finished_runs}
    readers = [lambda table=table: rows(table.read()) for table in tables.values()]
    return dict(zip(tables, run_concurrently(store.spark, *readers)))


@pytest.fixture(scope="module")
def day_by_day(spark, tmp_path_factory):
    """Return a store populated by one daily run per date, in chronological order."""
    store = ReportStore(spark, str(tmp_path_factory.mktemp("day-by-day")))
    for n, records in RUNS.items():
        daily.run_daily(PipelineRunner(store, now=NOW), pulls(spark, records), day(n))
    return store


def test_runs_write_tables_despite_failed_quality_checks(day_by_day):
    stored = read_stored_tables(day_by_day)
    summaries = day_by_day.summaries()
    assert rows(summaries, "report_date", "previous_record_count", "checks_failed") == [
        (day(1), 0, 0),
        (day(2), 2, 3),
        (day(4), 3, 0),
    ]
    assert day_by_day.quality_checks().count() == 18
    assert [(row[1], row[-1].day) for row in stored["days"]] == list(
        zip("abde", (1, 2, 4, 4))
    )
    assert [row[0] for row in stored["latest_snapshot", "csv"]] == ["d", "e"]
    assert stored["latest_summary", "csv"] == rows(summaries)[-1:]
    assert stored["monthly_trend", "csv"] == [("2026-04", 2, 75)]
    assert all(
        stored[name, "csv"] == stored[name, "parquet"] for name in day_by_day.results
    )


@pytest.mark.parametrize("n", [2, 4], ids=["an older date", "the latest date"])
def test_rerun_is_idempotent(spark, day_by_day, n):
    alert_log = day_by_day.alert_log
    archive = day_by_day.raw
    before = (
        read_stored_tables(day_by_day),
        rows(alert_log.read()),
        rows(archive.read()),
    )
    outcome = daily.run_daily(PipelineRunner(day_by_day), pulls(spark, RUNS[n]), day(n))
    assert rows(outcome, "previous_record_count", "alert_count") == [
        {2: (2, 2), 4: (3, 0)}[n]
    ]
    after = (
        read_stored_tables(day_by_day),
        rows(alert_log.read("csv")),
        rows(archive.read()),
    )
    assert after == before


def test_archive_replay_matches_sequential_daily_runs(day_by_day, store):
    history.replay(PipelineRunner(store, now=NOW), day_by_day.raw.read())
    assert read_stored_tables(store) == read_stored_tables(day_by_day)
    assert rows(store.alert_log.read()) == rows(day_by_day.alert_log.read())


def test_task_retries_do_not_lose_or_duplicate_rows(spark, day_by_day, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    all_pulls = make_all_pulls(spark).coalesce(2)
    flaky_pulls = all_pulls.mapInArrow(fail_on_first_attempt, all_pulls.schema)
    PipelineRunner(store).run(flaky_pulls, [day(n) for n in RUNS])
    assert read_stored_tables(store) == read_stored_tables(day_by_day)
    assert rows(history.audit_store(store)) == rows(history.audit_store(day_by_day))


def test_replay_spark_job_count_is_nearly_independent_of_run_count(spark, tmp_path):
    def count_replay_jobs(run_count):
        job_group = f"replay of {run_count}"
        store = ReportStore(spark, str(tmp_path / str(run_count)))
        spark.sparkContext.setJobGroup(job_group, job_group)
        records = [
            record
            for n in range(run_count)
            for record in with_report_day(n, raw(str(n)))
        ]
        history.replay(PipelineRunner(store), pulls(spark, records))
        assert values(store.summaries(), "new_records_pulled") == [1] * run_count
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    short_jobs, long_jobs = run_concurrently(
        spark, lambda: count_replay_jobs(3), lambda: count_replay_jobs(60)
    )
    assert 0 < long_jobs < short_jobs + 12


def test_partial_run_is_excluded_from_comparisons_and_completed_by_catch_up(
    spark, day_by_day, store, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    runner = PipelineRunner(store)
    all_pulls = make_all_pulls(spark)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AlertLog, "append", raise_interrupted)
        daily.run_daily(runner, pulls(spark, RUNS[2]), day(2))
    assert history.catch_up(runner, all_pulls.filter(all_pulls.report_date != day(2)))
    assert rows(history.audit_store(store), "report_date", "previous_record_count") == [
        (day(1), 0),
        (day(2), None),
        (day(4), 2),
    ]
    latest_partition_files = files_under(store.snapshots.parquet.partition_path(day(4)))
    assert history.catch_up(runner, all_pulls) == [day(2)]
    assert read_stored_tables(store) == read_stored_tables(day_by_day)
    files_after_catch_up = files_under(store.root)
    assert latest_partition_files.items() <= files_after_catch_up.items()
    assert history.catch_up(runner, all_pulls) == []
    assert files_under(store.root) == files_after_catch_up


def test_interrupted_rerun_marks_date_unfinished_and_empty_rerun_clears_data(
    spark, store
):
    runner = PipelineRunner(store)
    daily.run_daily(runner, pulls(spark, RUNS[1]), day(1))
    runner.ingest(pulls(spark, with_report_day(1, raw("z"))), [day(1)])
    assert store.finished_dates() == []
    outcome = daily.run_daily(runner, pulls(spark, []), day(1))
    assert rows(outcome) == [(day(1), *[0] * 14, 5, 1, 0, 0)]
    cleared_tables = [
        store.raw,
        store.snapshots,
        store.latest_snapshot,
        store.results["monthly_trend"],
    ]
    assert all(table.read().isEmpty() for table in cleared_tables)


def test_rerun_with_invalid_input_preserves_finished_run(spark, day_by_day):
    source = pulls(spark, RUNS[2]).repartition(2)
    files_before = files_under(day_by_day.root)
    failing_key = when(col(KEY) == "c", raise_error("unreadable")).otherwise(col(KEY))
    for invalid_source in (
        source.drop("ingest_seq"),
        source.withColumn(KEY, failing_key),
    ):
        with pytest.raises(PySparkException):
            daily.run_daily(PipelineRunner(day_by_day), invalid_source, day(2))
    assert files_under(day_by_day.root) == files_before


def test_issue_days_missing_from_rerun_revert_to_previous_run_or_are_cleared(
    spark, store
):
    notified_counts = []
    runner = PipelineRunner(
        store, notify=lambda alerts: notified_counts.append(alerts.count())
    )
    incorrect_records = with_report_day(
        2, raw("c", "50", "2026-04-02"), raw("d", "50", "2026-04-09")
    )
    runner.run(
        pulls(spark, with_report_day(1, *RUNS[1]) + incorrect_records), [day(1), day(2)]
    )
    corrected_records = [raw("c", "50", "2026-04-03"), raw("d", "50", "2026-04-03")]
    daily.run_daily(runner, pulls(spark, corrected_records), day(2))
    stored = rows(store.issue_days.read(), KEY, F.day("issue_day"))
    assert stored == [("a", 1), ("b", 2), ("c", 3), ("d", 3)]
    assert notified_counts == [3, 0]


def test_single_date_replay_leaves_other_partitions_unchanged(day_by_day):
    def get_other_partition_files():
        files = files_under(day_by_day.root)
        return {
            p: t for p, t in files.items() if "_date=" in p and f"={day(2)}" not in p
        }

    before = get_other_partition_files(), read_stored_tables(day_by_day)
    assert history.replay_archive(PipelineRunner(day_by_day), [day(2)]) == [day(2)]
    assert (get_other_partition_files(), read_stored_tables(day_by_day)) == before
    with pytest.raises(ValueError, match="nothing for 2026-05-03"):
        history.replay_archive(PipelineRunner(day_by_day), [day(3)])


def test_backfill_rejects_row_limit(spark, store):
    with pytest.raises(ValueError, match="no row limit"):
        daily.backfill(
            PipelineRunner(store), pulls(spark, RUNS[4]), PullFilter(limit=1)
        )
    assert not files_under(store.root)


def test_backfill_writes_only_issue_day_partitions(spark, store):
    source = pulls(
        spark, [raw("a", "1", "2026-04-01"), raw("a", "2", "2026-05-01"), raw("a", "3")]
    )
    daily.backfill(PipelineRunner(store), source, PullFilter(start_date=day(1)), day(9))
    assert rows(store.issue_days.read(), "issue_day", "amount_due") == [(day(1), 2)]
    assert all("/issue_days/" in path for path in files_under(store.root))


def test_malformed_file_fails_only_its_report_date(spark, store):
    # The truncated file is synthetic test data.
    payloads = [
        (1, json.dumps(RUNS[1])),
        (2, json.dumps(RUNS[2])),
        (2, "[{"),
        (3, "[]"),
    ]
    files = [
        (n, day(run), f"file {n}", text)
        for n, (run, text) in enumerate(payloads + payloads[:1])
    ]
    outcome = run_payload_files(
        PipelineRunner(store), make_df(spark, PAYLOAD_FILES, files)
    )
    assert rows(
        outcome, "report_date", "status", "total_records_pulled", "net_record_change"
    ) == [
        (day(1), "ok", 2, 2),
        (day(2), "failed", None, None),
        (day(3), "ok", 0, -2),
    ]
    assert values(store.invalid_files.read(), "file_name") == ["file 2"]
    assert not any(f"={day(2)}" in path for path in files_under(store.root))


def test_both_json_jobs_archive_all_records_of_default_size_page(
    spark, store, tmp_path
):
    page = json.dumps([raw(str(n)) for n in range(DEFAULT_PAGE_SIZE)])
    requests = [
        (1, 7, day(1), 0, 200, page),
        (2, 7, day(1), DEFAULT_PAGE_SIZE, 200, "[]"),
    ]
    paged_outputs = RunOutputs(spark, str(tmp_path / "paged"), by=("pull_id",))
    files = make_df(spark, PAYLOAD_FILES, [(1, day(1), "page.json", page)])
    run_concurrently(
        spark,
        lambda: run_payload_files(PipelineRunner(store), files),
        lambda: run_paged_pulls(make_df(spark, PAGE_LOG, requests), paged_outputs.root),
    )
    for outputs in (store, paged_outputs):
        assert values(outputs.raw.read(), "position") == list(range(DEFAULT_PAGE_SIZE))
        assert outputs.raw.dates() == [day(1)]


def test_dashboard_filters_snapshot_but_not_trends(spark, day_by_day):
    panels = refresh_dashboard(
        day_by_day, make_df(spark, SELECTIONS, [(1, [BUS_LANE], [])])
    )
    assert rows(panels["overview"].read()) == [(1, 1, 70, 1)]
    assert values(panels["preview"].read(), KEY) == ["d"]
    assert values(panels["top_violations"].read(), "violation") == [BUS_LANE]
    assert values(panels["filter_lists"].read(), "value") == [
        "A|B\nC",
        BUS_LANE,
        "Unknown",
    ]
    assert values(panels["daily_trend"].read(), "violations_count") == [2]


def test_report_has_all_sections_and_older_report_does_not_overwrite_latest(
    spark, day_by_day
):
    reports = {}
    for n in (4, 2):
        publish_reports(day_by_day, RunFindings.from_store(day_by_day, [day(n)]))
        reports[n] = {
            row[2]: row[-1] for row in rows(day_by_day.reports.sections([day(n)]))
        }
    assert len(reports[4]) == 13
    assert "- Open amount due: $75.00\n" in reports[4]["Summary"]
    assert reports[4]["Top violation types"].splitlines()[2:] == [
        f"| 1 | {BUS_LANE} | 1 | 70.00 |",
        "| 2 | A\\|B C | 1 | 5.00 |",
    ]
    assert (
        "| 1 | METER | 0 | 0.00 | 2 | 74.00 | -2 | -74.00 |"
        in reports[4]["Biggest changes"]
    )
    assert (reports[4]["Alerts"], reports[2]["Alerts"].count("- [")) == (
        "_No alerts._",
        2,
    )
    assert (
        "passed" in reports[4]["Quality note"]
        and "failed" in reports[2]["Quality note"]
    )
    (latest,) = spark.read.text(
        f"{day_by_day.root}/reports/latest/report", wholetext=True
    ).first()
    assert [line[3:] for line in latest.splitlines() if line.startswith("## ")] == list(
        reports[4]
    )
    assert all(text in latest for text in reports[4].values())
