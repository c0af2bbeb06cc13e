"""Tests for the JSON file, page log and CSV history sources. Malformed inputs are synthetic."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from kerbwatch.schemas import KEY, PAGE_LOG, RUN_METRICS, SNAPSHOT, SNAPSHOT_LINES
from kerbwatch.sources import csv_history, payloads
from kerbwatch.sources.errors import SourceReadError, log_errors
from kerbwatch.sources.pages import PageLogReader
from tests.support import MAY_6, day, make_df, rows, make_snapshot, make_ticket, values


def make_page_body(*keys):
    return json.dumps([{KEY: key} for key in keys])


def test_records_are_sequenced_by_file_name_then_position(spark, tmp_path):
    (tmp_path / "b é%20.json").write_text(make_page_body("3"))
    (tmp_path / "a.json").write_text(
        json.dumps([{KEY: "2", "extra": [1]}, {KEY: 1}], indent=2)
    )
    (tmp_path / "c.json").write_text("[]")
    records = payloads.read_json_pull(spark, [str(tmp_path)], MAY_6)
    assert rows(records, "ingest_seq", "position", KEY) == [
        (1, 0, "2"),
        (1, 1, "1"),
        (2, 0, "3"),
    ]
    assert {KEY: "2", "extra": [1]} in map(json.loads, values(records, "record_json"))


def test_invalid_files_are_reported_by_name(spark, tmp_path, caplog):
    contents = {
        "cut": b'[{"a"',
        "empty file": b"",
        "error": b"{}",
        "good": b"[{}]",
        "x": b"\xff",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    invalid_df = payloads.invalid_files(
        payloads.read_payload_files(spark, [str(tmp_path)], MAY_6)
    )
    assert values(invalid_df, "file_id") == [1, 2, 3, 5]
    log_errors(invalid_df.filter("file_id = 3"), "files")
    assert "/error" in caplog.text and "not a JSON array" in caplog.text
    with pytest.raises(SourceReadError, match="/cut"):
        payloads.read_json_pull(
            spark, [str(tmp_path / "good"), str(tmp_path / "cut")], MAY_6
        )


def test_empty_directory_raises_source_read_error(spark, tmp_path):
    with pytest.raises(SourceReadError, match="no files"):
        payloads.read_json_pull(spark, [str(tmp_path)], MAY_6)


FULL = make_page_body("a", "b")
SHORT = make_page_body("c")
PAGINATION_CASES = {
    "ends on a short page": ([(0, 200, FULL), (2, 200, SHORT)], "abc"),
    "ends on an empty page": ([(2, 200, "[]"), (0, 200, FULL)], "ab"),
    "has no records": ([(0, 200, "[]")], ""),
    "has an overlong page": (
        [(0, 200, make_page_body(*"abx")), (2, 304, SHORT)],
        "abxc",
    ),
    "was repaired by a retry": ([(0, 500, None), (0, 200, FULL), (0, 200, SHORT)], "c"),
    "has pages off the walk": ([(0, 200, SHORT), (2, 500, None), (-2, 200, FULL)], "c"),
    "has a page between two": ([(0, 200, FULL), (1, 200, SHORT), (2, 200, "[]")], "ab"),
    "was broken by a retry": (
        [(0, 200, SHORT), (0, 503, SHORT)],
        (0, "HTTP status 503"),
    ),
    "lacks its start": ([(3, 200, SHORT)], (0, "the page is missing")),
    "lacks a middle page": (
        [(0, 200, FULL), (4, 200, SHORT)],
        (2, "the page is missing"),
    ),
    "lacks its end": ([(0, 200, FULL), (2, 200, FULL)], (4, "the page is missing")),
    "timed out": ([(0, None, SHORT)], (0, "the request got no answer")),
    "got an error object": (
        [(0, 200, "{}")],
        (0, "the body is not a JSON array of objects"),
    ),
}


def test_pagination_stops_at_first_short_page_or_fails_entire_pull(spark):
    requests = [
        (n, response)
        for n, (responses, _) in enumerate(PAGINATION_CASES.values())
        for response in responses
    ]
    log = [
        (seq, pull_id, day(seq), *response)
        for seq, (pull_id, response) in enumerate(requests)
    ]
    reader = PageLogReader(make_df(spark, PAGE_LOG, log), page_size=2)
    actual = dict.fromkeys(values(reader.complete(), "pull_id"), "")
    for pull_id, *_, key in rows(
        reader.records(), "pull_id", "ingest_seq", "position", KEY
    ):
        actual[pull_id] += key
    actual |= {row[0]: row[1:] for row in rows(reader.failures())}
    assert actual == {
        pull_id: outcome
        for pull_id, (_, outcome) in enumerate(PAGINATION_CASES.values())
    }
    assert rows(reader.outcomes())[0] == (0, day(0), "ok", 2, 3, 2, None)
    assert set(values(reader.records().filter("pull_id = 0"), "report_date")) == {
        day(0)
    }


def test_edge_case_pages_have_consistent_counts_and_preserve_numeric_precision(spark):
    amounts = ["65.50", "1e400", "1e-999999999999", "0." + "1" * 2000, "[0.10]"]
    records = {f'{{"{KEY}":null,"amount_due":{amount}}}': amount for amount in amounts}
    records["{}"] = None
    bodies = [f"[{record},{record}]" for record in records] + [
        "[]",
        "",
        None,
        '[{"a":1.5}',
    ]
    log = [(n, n, MAY_6, 0, 200, body) for n, body in enumerate(bodies)]
    reader = PageLogReader(make_df(spark, PAGE_LOG, log).repartition(2), page_size=3)
    counts = [count for _, count in rows(reader.outcomes(), "pull_id", "raw_records")]
    assert counts == [2] * len(records) + [0, None, None, None]
    expected = [
        (n, None, *record) for n, record in enumerate(records.items()) for _ in range(2)
    ]
    assert (
        rows(reader.records(), "pull_id", KEY, "record_json", "amount_due") == expected
    )


def test_random_page_logs_match_sequential_pagination(spark):
    rng, log, expected = random.Random(12), [], []
    for pull_id in range(400):
        sizes = {}
        for offset in rng.choices([0, 0, 2, 2, 4, 6, 1, -2], k=rng.randint(1, 12)):
            size = sizes[offset] = rng.choice([2, 2, 2, 2, 3, 1, 0, None])
            response = (
                (500, None) if size is None else (200, make_page_body(*"k" * size))
            )
            log.append((len(log), pull_id, MAY_6, offset, *response))
        offset = record_count = 0
        while (sizes.get(offset) or 0) >= 2:
            offset, record_count = offset + 2, record_count + sizes[offset]
        last_size = sizes.get(offset)
        expected.append(
            (pull_id, offset, None if last_size is None else record_count + last_size)
        )
    outcomes = PageLogReader(make_df(spark, PAGE_LOG, log), page_size=2).outcomes()
    assert rows(outcomes, "pull_id", "last_offset", "raw_records") == expected


def test_csv_lines_are_parsed_strictly_and_cast_leniently(spark):
    lines = [
        ",".join(SNAPSHOT.names),
        '007, 2026-05-01 08:30:00 ,"A, ""B""\n\\",1.005,-2,"3",1e1, 5 ,NA, x ,tRUE ,2026-05-06',
        ',05/01/2026,"",$1,,,,,"""",,yes,2026-02-30',
        "1,2,3",
        "1" + "," * 12,
        '1,,"unclosed' + "," * 9,
        '1,,"closed"early' + "," * 9,
        "",
        None,
    ]
    lines_df = make_df(
        spark, SNAPSHOT_LINES, [(n, "f", line) for n, line in enumerate(lines)]
    )
    issue_date = datetime(2026, 5, 1, 8, 30)
    amounts = (Decimal("1.01"), -2, 3, 10, 5)
    assert rows(csv_history.parse_snapshot_lines(lines_df)) == [
        (1, "007", issue_date, 'A, "B"\n\\', *amounts, "NA", " x ", True, MAY_6),
        (2, *[None] * 8, '"', None, None, None),
    ]


def test_csv_snapshot_reads_keys_as_strings(spark, tmp_path):
    lines = [
        ",".join(SNAPSHOT.names),
        "007,2026-05-01,A,1,0,0,0,1.0,NA,X,False,2026-05-06",
        ",,B",
    ]
    (tmp_path / "snapshot.csv").write_text("\n".join(lines))
    snapshot = csv_history.read_snapshot_csv(spark, str(tmp_path / "snapshot.csv"))
    assert rows(snapshot, KEY, "issue_date", "county", "is_camera_violation") == [
        ("007", datetime(2026, 5, 1), "NA", False),
        (None, None, None, None),
    ]


def test_csv_export_can_seed_another_store(spark, store):
    snapshot = make_snapshot(
        spark, [make_ticket("007", "1.50", datetime(2026, 5, 1, 8, 30, 0, 250))]
    )
    store.latest_snapshot.overwrite(snapshot)
    seed_df = csv_history.read_snapshot_csv(spark, store.latest_snapshot.csv.path)
    assert rows(seed_df) == rows(snapshot)


def test_run_history_keeps_last_line_per_date(spark, tmp_path):
    lines = [
        ",".join(RUN_METRICS.names),
        "2026-05-02,10,1097.0800000000002,3",
        "2026-05-01,900,900,900",
        "latest,1,1,1",
        '5/1/2026 8:00,500.9,"41,200",0.995',
    ]
    (tmp_path / "metrics.csv").write_text("\n".join(lines))
    assert rows(
        csv_history.read_run_history_csv(spark, str(tmp_path / "metrics.csv"))
    ) == [
        (date(2026, 5, 1), 500, 0, 1),
        (date(2026, 5, 2), 10, Decimal("1097.08"), 3),
    ]


@pytest.mark.parametrize(
    ("read", "schema"),
    [
        (csv_history.read_snapshot_csv, SNAPSHOT),
        (csv_history.read_run_history_csv, RUN_METRICS),
    ],
)
def test_missing_history_returns_empty_dataframe_with_schema(
    spark, tmp_path, read, schema
):
    df = read(spark, str(tmp_path / "absent.csv"))
    assert (df.schema.simpleString(), df.count()) == (schema.simpleString(), 0)
