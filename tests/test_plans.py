"""Tests for the physical plan properties that determine query performance on a large cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from kerbwatch.operators.cleaning import audit_duplicates, normalize_records
from kerbwatch.operators.facets import prefilter_by_selections
from kerbwatch.operators.filters import filter_records
from kerbwatch.operators.lifecycle import upsert_latest_records
from kerbwatch.operators.tallies import aggregate_tickets
from kerbwatch.plans.results import ResultWriter
from kerbwatch.plans.runner import PipelineRunner
from kerbwatch.queries import (
    anomalies,
    cleaning,
    estimates,
    quality,
    totals,
    trends,
)
from kerbwatch.queries.inputs import DataFolder
from kerbwatch.schemas import SELECTIONS, SNAPSHOT
from kerbwatch.settings import PullFilter
from kerbwatch.sources.pages import PageLogReader, get_latest_responses
from kerbwatch.sources.payloads import parse_payload_records
from tests.support import (
    day,
    make_df,
    get_query_plan,
    pulls,
    raw,
    settings,
    make_snapshot,
    make_ticket,
)

AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}
# The JVM does not JIT-compile methods above this size in bytes, so they run several times slower.
JIT_METHOD_SIZE_LIMIT = 8000


def name_of(query):
    return getattr(query, "__name__", None)


def test_cleaning_partially_deduplicates_before_single_shuffle(spark, data_dir):
    plan = get_query_plan(cleaning.clean_snapshot(spark, data_dir))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_ranking_prunes_unused_columns(spark, data_dir):
    plan = get_query_plan(totals.top_violations(spark, data_dir), "formatted")
    columns = (
        "ingest_seq:bigint,summons_number:string,violation:string,amount_due:string"
    )
    assert f"ReadSchema: struct<{columns}>" in plan
    assert "TakeOrderedAndProject" in plan


def test_stored_snapshot_filters_are_pushed_down(spark, data_dir):
    snapshot = DataFolder(spark, data_dir).table("stored_snapshot")
    filtered = filter_records(snapshot, PullFilter(open_only=True, start_date=day(1)))
    selections = make_df(spark, SELECTIONS, [(1, ["A"], ["N"]), (2, [], ["S", "N"])])
    plan = get_query_plan(prefilter_by_selections(filtered, selections), "formatted")
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan)
    assert "violation" not in pushed_filters
    for condition in (
        "GreaterThan(amount_due",
        "GreaterThanOrEqual(issue_date",
        "In(county",
    ):
        assert condition in pushed_filters


def test_trend_tables_share_single_snapshot_scan(spark, store):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    snapshot = make_snapshot(spark, [make_ticket(str(n)) for n in range(50)])
    ResultWriter(store).trends(snapshot.mapInArrow(count_rows, snapshot.schema))
    assert rows_read.value == 50


def test_run_scans_snapshot_once_per_output(spark, store, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_read = store.snapshots.read

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        store.snapshots,
        "read",
        lambda dates: original_read(dates).mapInArrow(count_rows, SNAPSHOT),
    )
    PipelineRunner(store).run(pulls(spark, [raw(str(n)) for n in range(50)]), [day(6)])
    outputs = [
        "dated CSV",
        "latest CSV",
        "latest Parquet",
        "issue days",
        "trends",
        "totals",
        "churn",
    ]
    assert rows_read.value == 50 * len(outputs)
    assert store.issue_days.read().count() == 50


def test_fraction_regex_runs_once_per_valid_page(spark, data_dir):
    page_log = DataFolder(spark, data_dir).table("api_pages")
    first_count_attempt = get_query_plan(get_latest_responses(page_log)).split(
        "from_json"
    )[1]
    assert "response_body" in first_count_attempt and "RLIKE" not in first_count_attempt
    assert get_query_plan(PageLogReader(page_log).records()).count("RLIKE") == 1


def test_explode_does_not_copy_file_payload_to_each_record(spark, data_dir):
    plan = get_query_plan(
        parse_payload_records(DataFolder(spark, data_dir).table("payload_files")),
        "formatted",
    )
    (passthrough_attrs,) = re.findall(r"Arguments: posexplode.*, \[(.*)\], false", plan)
    column_names = set(re.findall(r"(\w+)#", passthrough_attrs))
    assert column_names == {"file_id", "report_date", "file_name", "ingest_seq"}


def test_small_upsert_does_not_shuffle_target(spark, data_dir):
    target = DataFolder(spark, data_dir).table("stored_snapshot")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(
            upsert_latest_records(
                target, normalize_records(pulls(spark, [raw("a")])), None
            )
        )
    assert re.findall(r"\w*Exchange", plan) == ["BroadcastExchange"]


@pytest.mark.parametrize(
    "query",
    [
        totals.chart_rankings,
        totals.kpi_cube,
        trends.violation_pivot,
        quality.raw_quality_profile,
        anomalies.seasonal_anomalies,
        estimates.robust_baselines,
        estimates.daily_volume_forecast,
    ],
    ids=name_of,
)
def test_tickets_are_scanned_once_and_not_joined(spark, data_dir, query):
    plan = get_query_plan(query(spark, data_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_duplicate_audit_distributes_hot_key_across_tasks(spark):
    with settings(spark, AQE_DISABLED_CONF):
        audit = audit_duplicates(
            normalize_records(pulls(spark, [raw("VOID")] * 4000)), hot_rows=100
        )
        rows_per_task = Counter(
            row[0] for row in audit.select(spark_partition_id()).collect()
        )
    assert sum(rows_per_task.values()) == 3999 and max(rows_per_task.values()) < 2000


def test_skewed_issue_day_is_written_by_multiple_tasks(spark, store):
    store.issue_days.replace_days(
        make_snapshot(spark, [make_ticket(str(n)) for n in range(4000)])
    )
    assert len(store.issue_days.read().inputFiles()) == 8


def test_known_partition_sizes_limit_file_count_and_split_skewed_day_evenly(
    spark, store
):
    high_volume = [
        make_ticket(str(n) if n % 2 else None, n, day(10)) for n in range(2000)
    ]
    low_volume = [make_ticket(f"q{n}", 0, day(11 + n % 20)) for n in range(2000)]
    undated = [make_ticket(f"u{n}", 0, None) for n in range(2000)]
    snapshot = make_snapshot(spark, high_volume + low_volume + undated)
    store.issue_days.replace_days(snapshot, aggregate_tickets(snapshot, "issue_day"))
    file_row_counts = (
        store.issue_days.read()
        .groupBy("issue_day", input_file_name())
        .count()
        .collect()
    )
    files_per_day = Counter(row.issue_day for row in file_row_counts)
    assert files_per_day.pop(day(10)) == 4 and list(files_per_day.values()) == [1] * 20
    assert max(row["count"] for row in file_row_counts) < 600
