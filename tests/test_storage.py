import gzip
import json
from datetime import UTC, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from kerbwatch.operators.cleaning import normalize_records
from kerbwatch.operators.tallies import aggregate_tickets
from kerbwatch.schemas import (
    ALERT_LOG,
    ALERTS,
    DATED_PULLS,
    KEY,
    LONG,
    PAYLOAD_FILES,
    RUN_METRICS,
    SNAPSHOT,
    build_schema,
)
from kerbwatch.settings import DEFAULT_PAGE_SIZE
from kerbwatch.sources.payloads import parse_payload_records
from kerbwatch.storage.tables import FILE_FORMATS, VersionedTable
from tests.support import (
    MAY_6,
    day,
    files_under,
    make_df,
    with_report_day,
    pulls,
    raw,
    rows,
    make_snapshot,
    make_ticket,
    values,
)

# Synthetic strings that exercise edge cases in CSV and JSON serialization.
EDGE_CASE_TEXTS = [
    "007",
    "NA",
    "null",
    "a,b",
    '"',
    '""',
    'say "no"',
    "\\",
    'a\\"',
    "a\nb",
    "a\r\nb",
]
EDGE_CASE_TEXTS += [
    "a\rb",
    "#1",
    "é😀",
    "\ufeffx",
    "a\x00b",
    " padded ",
    "",
    "}",
    "x" * 20_000,
]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_snapshots_round_trip_unchanged(spark, store, file_format):
    timestamps = [
        None,
        datetime(1, 1, 1),
        datetime(2026, 3, 8, 2, 30, 0, 120),
        datetime.max,
    ]
    tickets = [
        make_ticket(text, "-0.01", violation=text, county=text)
        for text in EDGE_CASE_TEXTS
    ]
    tickets += [make_ticket(None, "9999999999999999.99", ts) for ts in timestamps]
    snapshot = make_snapshot(spark, tickets)
    store.latest_snapshot.overwrite(snapshot.repartition(3))
    assert rows(store.latest_snapshot.read(file_format)) == rows(snapshot)


def test_special_character_sequences_round_trip_through_csv(spark, store):
    texts = map("".join, product('a",\\\n\r #\x00', repeat=3))
    snapshot = make_snapshot(
        spark, [make_ticket(text, issuing_agency=text) for text in texts]
    )
    store.latest_snapshot.overwrite(snapshot.repartition(5))
    assert rows(store.latest_snapshot.read("csv")) == rows(snapshot)


def test_unwritten_tables_are_empty(store):
    tables = [
        store.raw,
        store.snapshots,
        store.issue_days,
        store.run_metrics,
        store.alert_log,
    ]
    assert all(table.read().isEmpty() for table in [*tables, *store.results.values()])
    assert store.latest_snapshot.read("csv").columns == SNAPSHOT.names


def test_archive_preserves_values_and_overwrites_only_rerun_partitions(spark, store):
    records = [
        raw(text, None, text, summons_image={"url": text}) for text in EDGE_CASE_TEXTS
    ]
    records += [
        raw(None, summons_image={}),
        *with_report_day(1, raw("old")),
        *with_report_day(2, raw("gone")),
    ]
    initial_df = pulls(spark, records)
    rerun_df = pulls(spark, with_report_day(1, raw("new"), raw("new")))
    store.raw.overwrite(initial_df)
    store.raw.overwrite(rerun_df, [day(1), day(2)])
    expected_df = initial_df.filter(initial_df.report_date == MAY_6).union(rerun_df)
    assert rows(store.raw.read(), *DATED_PULLS.names) == rows(expected_df)


def test_archive_preserves_fields_not_in_schema(spark, store, tmp_path):
    pull = pulls(spark, [{KEY: "1"}]).withColumns(
        {"delivery": lit("van"), "a.b": lit([1])}
    )
    for _ in range(2):
        store.raw.add_delivery(pull, 4)
    contents = (gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("part-*"))
    (line,) = b"".join(contents).splitlines()
    assert json.loads(line) == {
        "report_date": "2026-05-06",
        "ingest_seq": 1,
        "record": {KEY: "1", "delivery": "van", "a.b": [1]},
    }


def test_multiline_json_is_archived_as_json_lines(spark, store):
    records = [
        {"summons_image": "not an object", KEY: text} for text in EDGE_CASE_TEXTS
    ]
    files = make_df(
        spark, PAYLOAD_FILES, [(7, MAY_6, "pull.json", json.dumps(records, indent=2))]
    )
    store.raw.overwrite(parse_payload_records(files))
    expected = [(7, position, text) for position, text in enumerate(EDGE_CASE_TEXTS)]
    assert rows(store.raw.read(), "ingest_seq", "position", KEY) == expected


def test_archive_preserves_full_page_and_numeric_precision(spark, store):
    template = (
        '{"summons_number":"%d","amount_due":1.00499999999999999999,"extra":[1e400]}'
    )
    records = [template % n for n in range(DEFAULT_PAGE_SIZE)]
    files = make_df(
        spark, PAYLOAD_FILES, [(1, MAY_6, "page.json", f"[{','.join(records)}]")]
    )
    store.raw.overwrite(parse_payload_records(files))
    lines = values(spark.read.text(f"{store.root}/raw"), "value")
    assert sorted(line.partition('"record":')[2][:-1] for line in lines) == sorted(
        records
    )


def test_archive_raises_on_missing_record_json(spark, store):
    pull = (
        pulls(spark, [raw("a")]).withColumn("record_json", col("county")).repartition(1)
    )
    with pytest.raises(SparkRuntimeException, match="no JSON text"):
        store.raw.overwrite(pull)


def test_failed_overwrite_leaves_previous_snapshot_readable(spark, store):
    store.latest_snapshot.overwrite(make_snapshot(spark, [make_ticket("a")]))
    failing_col = when(col(KEY) == "b", raise_error("stopped")).otherwise(col(KEY))
    failing_df = (
        make_snapshot(spark, [make_ticket("b")])
        .repartition(2)
        .withColumn(KEY, failing_col)
    )
    for _ in range(2):
        with pytest.raises(SparkRuntimeException, match="stopped"):
            store.latest_snapshot.overwrite(failing_df)
    assert [values(store.latest_snapshot.read(fmt), KEY) for fmt in FILE_FORMATS] == [
        ["a"]
    ] * 2


def test_versioned_table_rotates_through_fixed_number_of_directories(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "v000002"))
    (tmp_path / "v000002" / "_COMPLETE").touch()
    table = VersionedTable(spark, str(tmp_path), build_schema(id=LONG), kept=2)
    for _ in range(5):
        table.publish(table.read().select((col("id") + 1).alias("id")))
    assert rows(table.read()) == [(5,)] and len(list(tmp_path.iterdir())) == 2


def test_rerun_overwrites_report_date_partition_even_with_no_rows(spark, store):
    dates = [day(1), day(2), day(3)]
    initial = [
        make_ticket(key, report_date=report_date)
        for key in "ab"
        for report_date in dates
    ]
    for tickets, run_dates in (
        (initial, dates),
        ([make_ticket("c", report_date=day(2))], dates[:2]),
    ):
        store.snapshots.overwrite(make_snapshot(spark, tickets), run_dates)
        store.snapshots.export_csv(run_dates)
    for table in (store.snapshots.parquet, store.snapshots.csv):
        actual = rows(table.read(), "report_date", KEY)
        assert actual == [(day(2), "c"), (day(3), "a"), (day(3), "b")]
    assert store.snapshots.read([day(1)]).isEmpty()


def test_replace_days_overwrites_only_issue_days_in_input(spark, store):
    earliest = datetime(1, 1, 1, 9)
    first_run = [
        make_ticket("a", 0, earliest),
        make_ticket("b", 0, day(2)),
        make_ticket("c", 0, day(2)),
    ]
    second_run = [make_ticket("a", 0, day(2)), make_ticket("d", 0, None)]
    for tickets in (first_run, second_run, []):
        store.issue_days.replace_days(make_snapshot(spark, tickets))
    assert rows(store.issue_days.read(), "issue_day", KEY) == [
        (earliest.date(), "a"),
        (day(2), "a"),
    ]


@pytest.mark.parametrize("tallied", [7, 1, 0], ids=["whole", "partial", "empty"])
def test_partition_size_hints_do_not_affect_stored_tickets(spark, store, tallied):
    dated_tickets = [
        make_ticket("a", 1, datetime(1, 1, 1, 9)),
        make_ticket("", 2, datetime.max),
    ]
    dated_tickets += [
        make_ticket("b", 3, day(2)),
        make_ticket(None, 4, day(2), None),
    ] * 2
    for tickets in ([*dated_tickets, make_ticket("undated", 5, None)], []):
        counts_df = aggregate_tickets(
            make_snapshot(spark, tickets[:tallied]), "issue_day", "issue_hour"
        )
        store.issue_days.replace_days(make_snapshot(spark, tickets), counts_df)
        stored_df = store.issue_days.read()
        assert rows(stored_df, *SNAPSHOT.names) == rows(
            make_snapshot(spark, dated_tickets)
        )
        assert all(
            row.issue_day == row.issue_date.date() for row in stored_df.collect()
        )


def test_failed_merge_leaves_previous_state_readable(spark, store):
    state = store.current_state
    state.start_from(make_snapshot(spark, [make_ticket("a", 1), make_ticket("b", 2)]))
    records = normalize_records(
        pulls(spark, [raw("b", "5"), raw("c", "6")])
    ).repartition(2)
    failing_col = when(col(KEY) == "c", raise_error("stopped")).otherwise(col("county"))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        state.merge(records.withColumn("county", failing_col))
    assert rows(state.read(), KEY, "amount_due") == [("a", 1), ("b", 2)]
    for _ in range(2):
        state.merge(records)
        assert rows(state.read(), KEY, "amount_due") == [("a", 1), ("b", 5), ("c", 6)]


def test_upsert_keeps_latest_run_metrics_per_date(spark, store):
    for runs in ([(1, 10), (2, 20)], [(2, 5), (3, 30)]):
        metrics = [(day(n), record_count, Decimal(0), 0) for n, record_count in runs]
        store.run_metrics.upsert(make_df(spark, RUN_METRICS, metrics))
    assert [row[1] for row in rows(store.run_metrics.read())] == [10, 5, 30]


def test_alert_log_is_append_only_and_idempotent(spark, store):
    existing_alert = ("2026-05-01T06:00:00Z", day(1), "type", "HIGH", "known")
    store.alert_log.start_from(
        make_df(spark, ALERT_LOG, [existing_alert, existing_alert])
    )
    alert_rows = [
        (day(1), 1, "type", "MEDIUM", message) for message in ("known", "new")
    ]
    alerts = make_df(spark, ALERTS, alert_rows)
    store.alert_log.append(alerts, datetime(2026, 5, 2, tzinfo=UTC))
    files_before = files_under(store.root)
    assert store.alert_log.append(alerts).isEmpty()
    assert files_under(store.root) == files_before
    assert values(store.alert_log.read(), "message") == ["known", "known", "new"]
