"""Reports stay up to date for every run regardless of delivery order, corrections and crashes."""

from datetime import datetime
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from kerbwatch.operators.anomalies import get_anomalies_as_of
from kerbwatch.operators.runs import build_calendar_from_dates
from kerbwatch.plans import history
from kerbwatch.plans.report import SECTION_TITLES, publish_pending_reports
from kerbwatch.plans.runner import PipelineRunner
from kerbwatch.queries.alerts_sql import CHANGE_ALERTS
from kerbwatch.queries.streams import recurring_reports
from kerbwatch.queries.totals_sql import TOP_COUNTIES
from kerbwatch.runtime import run_concurrently
from kerbwatch.schemas import ANOMALIES, DATED_PULLS, KEY
from kerbwatch.settings import AnomalyRule, RunSettings
from kerbwatch.storage.reports import PartitionedReports
from kerbwatch.storage.store import ReportStore
from kerbwatch.streaming.landing import read_landing_stream
from kerbwatch.streaming.runs import DailyReportStream
from tests.awkward_data import write_data_folder
from tests.support import (
    day,
    files_under,
    make_df,
    with_ingest_metadata,
    with_report_day,
    pulls,
    raw,
    rows,
    run_sql,
    write_parquet,
)

SETTINGS = RunSettings(anomaly_rule=AnomalyRule(min_history=1))
RUNS = {
    1: [raw("a", "10"), raw("b", "10")],
    2: [raw("a", "10"), raw("b", "900"), raw("c", "10", violation="HYDRANT")],
    3: [raw("a", "10"), raw("c", "10", "junk")],
    5: [raw("a", "10"), raw("d", "12")],
}


def get_records_for_days(*day_numbers):
    return [record for n in day_numbers for record in with_report_day(n, *RUNS[n])]


def read_published_reports(store):
    """Return the stored report sections and a (directory, content) pair per text or CSV file."""
    reports_dir = Path(store.root, "reports")
    files = [*reports_dir.rglob("part-*.txt"), *reports_dir.rglob("part-*.csv")]
    contents = sorted(
        (str(path.parent.relative_to(reports_dir)), path.read_text()) for path in files
    )
    return rows(store.reports.editions()), contents


@pytest.fixture(scope="module")
def one_by_one(spark, tmp_path_factory):
    """Baseline reports from running and publishing each date sequentially."""
    store = ReportStore(spark, str(tmp_path_factory.mktemp("one-by-one")))
    for n in RUNS:
        PipelineRunner(store, SETTINGS).run(
            pulls(spark, get_records_for_days(n)), [day(n)]
        )
        assert publish_pending_reports(store, SETTINGS.anomaly_rule) == [day(n)]
    return read_published_reports(store)


def test_reports_are_up_to_date_after_late_data_and_crash(
    spark, store, tmp_path, monkeypatch, one_by_one
):
    def interrupt(*args):
        raise InterruptedError

    def drain():
        stream = read_landing_stream(spark, str(tmp_path / "in"), DATED_PULLS)
        DailyReportStream(PipelineRunner(store, SETTINGS)).drain(stream)

    records = with_ingest_metadata(get_records_for_days(*RUNS))
    write_parquet(
        f"{tmp_path}/in/early.parquet", DATED_PULLS, records[:1] + records[5:]
    )
    drain()
    write_parquet(f"{tmp_path}/in/late.parquet", DATED_PULLS, records[1:5])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedReports, "_write", interrupt)
        drain()
    drain()
    assert read_published_reports(store) == one_by_one
    assert publish_pending_reports(store, SETTINGS.anomaly_rule) == []


def test_correction_republishes_only_affected_reports(spark, store, one_by_one):
    runner = PipelineRunner(store, SETTINGS)
    mistyped = [
        r | {"amount_due": r["amount_due"].replace("900", "10")}
        for r in get_records_for_days(*RUNS)
    ]
    runner.run(pulls(spark, mistyped), [*map(day, RUNS)])
    assert publish_pending_reports(store, SETTINGS.anomaly_rule) == [*map(day, RUNS)]
    other_partitions = [
        store.snapshots.parquet.partition_path(day(n)) for n in (1, 3, 5)
    ]
    files_before = [*map(files_under, other_partitions)]

    store.raw.overwrite(pulls(spark, get_records_for_days(2)))
    assert history.rerun(runner, [day(2)]) == [day(2), day(3), day(5)]
    assert read_published_reports(store) == one_by_one
    assert history.rerun(runner, [day(2)]) == [day(2), day(3)]
    assert read_published_reports(store) == one_by_one
    assert [*map(files_under, other_partitions)] == files_before


def test_empty_run_publishes_all_sections(spark, store):
    PipelineRunner(store).run(pulls(spark, []), [day(1)])
    publish_pending_reports(store)
    sections = rows(
        store.reports.sections(), "section_no", "section", "entry_count", "body"
    )
    assert tuple(section[1] for section in sections) == SECTION_TITLES
    assert sections[1][2:] == (0, "_No data._")
    assert store.reports.text("status", day(1)).startswith("- Records pulled: 0\n")


def test_each_run_lists_latest_anomalies_as_of_its_report_date(spark):
    detected = [
        (2, "b", "MEDIUM"),
        (2, "a", "HIGH"),
        (3, "c", "HIGH"),
        (9, "d", "HIGH"),
    ]
    anomalies = [
        {"report_date": day(n), "metric": m, "severity": s} for n, m, s in detected
    ]
    runs = build_calendar_from_dates(spark, map(day, (1, 2, 4)))
    result_df = get_anomalies_as_of(make_df(spark, ANOMALIES, anomalies), runs, shown=2)
    assert rows(result_df, "report_date", "position", "metric") == [
        (day(2), 1, "b"),
        (day(2), 2, "a"),
        (day(4), 1, "a"),
        (day(4), 2, "c"),
    ]


def test_snapshot_files_are_sorted_by_issue_date_descending(spark, store):
    issue_dates = ["2026-04-01", "junk", "2026-04-03", "2026-04-02"]
    records = [
        raw(f"k{n * 7 % 40:02}", issued=issue_dates[n % 4]) for n in range(40)
    ] + [raw(None)]
    PipelineRunner(store).run(
        pulls(spark, with_report_day(1, *records) + with_report_day(2, *records)),
        [day(1), day(2)],
    )
    readers = {".parquet": pq.read_table, ".csv": pyarrow.csv.read_csv}
    row_count = 0
    for path in Path(store.root).glob("*snapshot*/**/part-*"):
        tickets = readers[path.suffix](path).to_pylist()
        ages = [
            datetime.max - (ticket["issue_date"] or datetime.min) for ticket in tickets
        ]
        sort_keys = [
            (age, not ticket[KEY], ticket[KEY]) for age, ticket in zip(ages, tickets)
        ]
        assert sort_keys == sorted(sort_keys), path
        row_count += len(tickets)
    assert row_count == 6 * len(records)


def test_recurring_reports_match_sql(spark, awkward_dir, tmp_path):
    write_data_folder(tmp_path, {})
    reports_df, empty_df = run_concurrently(
        spark,
        lambda: recurring_reports(spark, awkward_dir),
        lambda: recurring_reports(spark, str(tmp_path)),
    )
    assert empty_df.isEmpty()
    dated_df = reports_df.filter("edition = 'dated'").drop("edition")
    latest_df = reports_df.filter("edition = 'latest'").drop("edition")
    assert rows(latest_df) == rows(dated_df)[-len(SECTION_TITLES) :]
    section_queries = {
        "Top counties by amount due": (TOP_COUNTIES, "county, '|' ORDER BY rank"),
        "Alerts": (CHANGE_ALERTS, "alert_type, '|' ORDER BY rule_no"),
    }
    for title, (sql, agg_args) in section_queries.items():
        query = f"SELECT report_date, count(*), string_agg({agg_args}) FROM ({sql}) GROUP BY 1"
        section_df = dated_df.filter(
            (dated_df.section == title) & (dated_df.entry_count > 0)
        )
        actual = rows(section_df, "report_date", "entry_count", "entries")
        assert actual == sorted(run_sql(query, awkward_dir)[1])
