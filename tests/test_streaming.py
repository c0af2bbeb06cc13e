"""Streaming results match batch results regardless of batching, arrival order and restarts."""

import os
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from kerbwatch.operators.alerts import detect_change_alerts, run_changes, with_alerts
from kerbwatch.operators.anomalies import detect_metric_anomalies
from kerbwatch.operators.cleaning import clean_snapshots
from kerbwatch.operators.runs import build_run_calendar
from kerbwatch.operators.summary import build_run_summaries
from kerbwatch.operators.totals import compute_kpis, run_metrics
from kerbwatch.operators.trends import daily_trend
from kerbwatch.plans.runner import PipelineRunner
from kerbwatch.schemas import DATED_PULLS, KEY, PAYLOAD_FILES
from kerbwatch.settings import AnomalyRule, RunSettings
from kerbwatch.storage.snapshots import IssueDayHistory
from kerbwatch.streaming import landing
from kerbwatch.streaming.landing import read_landing_stream
from kerbwatch.streaming.payloads import PayloadIngest
from kerbwatch.streaming.runs import (
    AlertStream,
    AnomalyStream,
    DailyRunStream,
    SnapshotStream,
)
from kerbwatch.streaming.trend import DailyTrendStream
from tests.support import (
    day,
    make_df,
    with_ingest_metadata,
    with_report_day,
    raw,
    rows,
    values,
    write_parquet,
)

# Out-of-order input: day 2 arrives last, day 3 is split across two micro-batches, and the first
# record for "a" on day 1 arrives after its duplicate.
RECORDS = with_ingest_metadata(
    [
        *with_report_day(
            1, raw("a", "10"), raw(" a", "900", "2026-04-02"), raw(None, "10")
        ),
        *with_report_day(
            2,
            raw("a", "10"),
            raw("b", "10"),
            raw("c", "10", "1971-01-01"),
            raw("d", "10"),
        ),
        *with_report_day(
            3,
            raw("a", "10", "2094-01-01"),
            raw("b", "10"),
            raw("c", "10"),
            raw("", "10"),
        ),
        *with_report_day(
            5, raw("a", "10"), raw("b", "10"), raw("c", "10"), raw("d", "10")
        ),
    ]
)
MICRO_BATCHES = [
    RECORDS[1:3] + RECORDS[7:8] + RECORDS[11:],
    RECORDS[:1] + RECORDS[8:11],
    RECORDS[3:7],
]


@contextmanager
def stopping_after_its_writes(job):
    """Make ``job`` fail after writing its next micro-batch but before the checkpoint commit."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise InterruptedError

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        yield
    job.apply = original_apply


def make_recording_runner(store, published_runs):
    """Return a runner that appends each list of dates it publishes to ``published_runs``."""

    class RecordingRunner(PipelineRunner):
        def publish(self, dates):
            super().publish(dates)
            published_runs.append(dates)

    return RecordingRunner(store)


def run_stream_with_crash(
    spark, job, base_dir, batches, schema=DATED_PULLS, watched=None
):
    """Process each item in ``batches`` as a micro-batch, crashing and restarting on the second.

    Return the rows of the ``watched`` table, if given, after the first micro-batch.
    """

    def write_batch(index):
        path = str(base_dir / "landing" / f"{index}.parquet")
        write_parquet(path, schema, batches[index])
        os.utime(path, (index + 1, index + 1))

    def drain():
        job.drain(
            read_landing_stream(
                spark, str(base_dir / "landing"), schema, files_per_batch=1
            )
        )

    write_batch(0)
    drain()
    initial_rows = watched and rows(watched.read())
    for index in range(1, len(batches)):
        write_batch(index)
    with stopping_after_its_writes(job):
        drain()
    drain()
    return initial_rows


@pytest.fixture(scope="module")
def snapshots(spark):
    return clean_snapshots(make_df(spark, DATED_PULLS, RECORDS))


@pytest.fixture(scope="module")
def metrics(snapshots):
    return run_metrics(compute_kpis(snapshots, ["report_date"]))


def test_incremental_runs_match_batch(spark, store, tmp_path, snapshots, metrics):
    run_stream_with_crash(
        spark, DailyRunStream(PipelineRunner(store)), tmp_path, MICRO_BATCHES
    )
    summaries = with_alerts(
        build_run_summaries(snapshots, build_run_calendar(snapshots))
    )
    assert rows(store.finished_runs.read()) == rows(summaries)
    assert rows(store.snapshots.read()) == rows(snapshots)
    assert rows(store.run_metrics.read()) == rows(metrics)
    batch_history = IssueDayHistory(spark, str(tmp_path / "in one go"))
    batch_history.apply_runs(snapshots, store.finished_dates())
    assert rows(store.issue_days.read()) == rows(batch_history.read())
    assert values(store.raw.read(), "ingest_seq") == [
        record["ingest_seq"] for record in RECORDS
    ]
    logged_alerts = rows(store.alert_log.read().drop("timestamp_utc"))
    assert logged_alerts and len(logged_alerts) == len(set(logged_alerts))


def test_date_split_across_batches_runs_once_and_preserves_archived_records(
    spark, store, tmp_path
):
    archived, *incoming = with_ingest_metadata([raw(key) for key in "abcd"])
    store.raw.overwrite(make_df(spark, DATED_PULLS, [archived]))
    for index, record in enumerate(incoming):
        write_parquet(
            str(tmp_path / "landing" / f"{index}.parquet"), DATED_PULLS, [record]
        )
    published_runs = []
    for _ in range(2):
        stream = read_landing_stream(
            spark, str(tmp_path / "landing"), DATED_PULLS, files_per_batch=1
        )
        DailyRunStream(make_recording_runner(store, published_runs)).drain(stream)
    assert published_runs == [[day(6)]]
    assert (
        values(store.snapshots.read(), KEY)
        == values(store.raw.read(), KEY)
        == list("abcd")
    )


def test_follow_sleeps_for_poll_interval_between_drains(spark, tmp_path, monkeypatch):
    def interrupt(seconds):
        raise InterruptedError(seconds)

    job = SnapshotStream(spark, str(tmp_path / "job"))
    write_parquet(str(tmp_path / "landing" / "0.parquet"), DATED_PULLS, RECORDS[:1])
    stream = read_landing_stream(spark, str(tmp_path / "landing"), DATED_PULLS)
    monkeypatch.setattr(landing, "time", SimpleNamespace(sleep=interrupt))
    with pytest.raises(ValueError, match="not an interval"):
        job.follow(stream, "soon")
    with pytest.raises(InterruptedError, match="300"):
        job.follow(stream, "5 minutes")
    assert values(job.snapshots.read(), KEY) == ["a"]


def test_snapshot_stream_matches_batch(spark, tmp_path, snapshots):
    job = SnapshotStream(spark, str(tmp_path / "job"))
    run_stream_with_crash(spark, job, tmp_path, MICRO_BATCHES + [[]])
    assert rows(job.snapshots.read()) == rows(snapshots)


def test_alerts_on_incomplete_pulls_are_retracted(spark, tmp_path, metrics):
    job = AlertStream(spark, str(tmp_path / "job"))
    initial_rows = run_stream_with_crash(
        spark, job, tmp_path, MICRO_BATCHES, watched=job.alerts
    )
    assert rows(job.alerts.read()) == rows(detect_change_alerts(run_changes(metrics)))
    assert day(5) in {row[0] for row in initial_rows} - set(
        values(job.alerts.read(), "report_date")
    )


def test_late_run_recomputes_anomalies_for_subsequent_runs(spark, tmp_path, metrics):
    rule = AnomalyRule(window=2, min_history=1)
    job = AnomalyStream(spark, str(tmp_path / "job"), RunSettings(anomaly_rule=rule))
    initial_rows = run_stream_with_crash(
        spark, job, tmp_path, MICRO_BATCHES, watched=job.anomalies
    )
    assert rows(job.anomalies.read()) == rows(detect_metric_anomalies(metrics, rule))
    assert day(5) in {row[0] for row in initial_rows} - set(
        values(job.anomalies.read(), "report_date")
    )


def test_out_of_order_duplicate_moves_ticket_to_another_trend_day(spark, tmp_path):
    records = with_ingest_metadata(
        [
            raw(key, str(n), issued)
            for n, issued in enumerate(("5/3/2026", None), 1)
            for key in "a "
        ]
        + [raw("b", "4", "2094-01-01"), raw("a", "8"), raw(None, "16"), raw("b", "32")]
    )
    job = DailyTrendStream(spark, str(tmp_path / "job"))
    run_stream_with_crash(
        spark, job, tmp_path, [records[4:7], records[2:4] + records[7:], records[:2]]
    )
    expected = rows(daily_trend(clean_snapshots(make_df(spark, DATED_PULLS, records))))
    assert rows(job.trend.read()) == expected
    assert [row[1:3] for row in expected] == [(1, 2), (1, 4)]


def test_files_are_loaded_exactly_once_or_quarantined_with_payload(spark, tmp_path):
    # The malformed payloads are synthetic.
    payloads = [
        '[{"summons_number": 1}, {}]',
        "<html>",
        "[]",
        None,
        '[{"summons_number": 1}]',
    ]
    files = [
        (n, day(n % 2), "same name", payload) for n, payload in enumerate(payloads)
    ]
    job = PayloadIngest(spark, str(tmp_path / "job"))
    run_stream_with_crash(
        spark, job, tmp_path, [files[4:], files[:2], files[2:4]], PAYLOAD_FILES
    )
    assert [row[2:] for row in rows(job.file_status())] == [
        ("loaded", 2),
        ("rejected", 0),
        ("loaded", 0),
        ("rejected", 0),
        ("loaded", 1),
    ]
    assert rows(job.records.read(), "file_id", KEY) == [(0, "1"), (0, None), (4, "1")]
    assert rows(job.quarantine.read(), "file_id", "payload_text") == [
        (1, "<html>"),
        (3, None),
    ]
