import json

import pytest

from kerbwatch import cli
from kerbwatch.schemas import DATED_PULLS, KEY, SNAPSHOT
from tests.support import (
    MAY_6,
    day,
    with_ingest_metadata,
    with_report_day,
    raw,
    rows,
    make_sample_records,
    values,
    write_parquet,
)


@pytest.fixture
def kerbwatch(spark, store, monkeypatch):
    monkeypatch.setenv(cli.WEBHOOK_ENV_VAR, " ")

    def run_cli(command, *args):
        return cli.main([command, "--output", store.root, *map(str, args)], spark)

    return run_cli


def camera_split(tmp_path, report_version):
    prefix = (
        "latest/"
        if report_version == "latest"
        else f"report_date={report_version}/part="
    )
    (csv_path,) = (tmp_path / f"store/reports/{prefix}camera_split").glob("*.csv")
    return csv_path.read_text()


def test_migrates_state_from_csv_files(kerbwatch, store, tmp_path, capsys):
    files = {
        "pull.json": json.dumps(make_sample_records()),
        "snapshot.csv": ",".join(SNAPSHOT.names)
        + "\n1000000001,,A,0,0,0,0,400,N,X,False,2026-05-05",
        "alerts.csv": "timestamp_utc,report_date,type,severity,message\nthen,2026-05-01,a,HIGH,old",
        "metrics.csv": "report_date,records,total_amount_due,camera_records\n"
        + "\n".join(f"{day(-n)},1,400,3" for n in range(7)),
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    pull_path, snapshot_path, alerts_path, metrics_path = (
        tmp_path / name for name in files
    )

    state_options = [
        "--run-metrics",
        metrics_path,
        "--alert-log",
        alerts_path,
        "--snapshot",
    ]
    assert kerbwatch("adopt", *state_options, tmp_path / "mistyped.csv") == 1
    assert kerbwatch("adopt", *state_options, snapshot_path) == 0
    options = ["--report-date", MAY_6, "--alert-amount", 20]
    assert kerbwatch("daily", "--input-file", pull_path, *options) == 0
    assert capsys.readouterr().out.splitlines() == [
        "- Records pulled: 5",
        "- Open amount due: $420.00",
        "- New since the previous run: 4",
        "- Net change in records: 4",
        "- Quality checks passed: 5",
        "- Quality checks failed: 1",
        "- Anomalies: 1",
        "- [HIGH] records moved to 5.00 (baseline=1.00, z=0.00, pct_change=400.00%).",
        "- [FAIL] issue_date parsed successfully: Rows with invalid issue_date: 1",
    ]
    assert values(store.alert_log.read(), "alert_type") == [
        "a",
        "amount_due_absolute_change",
        "record_count_pct_change",
    ]
    assert kerbwatch("dashboard", "--county", "BX", "--county", "Q") == 0
    assert "215.00" in capsys.readouterr().out


def test_catch_up_then_replay_with_different_camera_types(kerbwatch, store, tmp_path):
    table_path = tmp_path / "pulls" / "all.parquet"
    write_parquet(
        str(table_path),
        DATED_PULLS,
        with_ingest_metadata(
            with_report_day(1, raw("a")) + with_report_day(2, raw("b"))
        ),
    )
    assert kerbwatch("catch-up", "--pulls", table_path) == 0
    assert values(store.summaries(), "total_camera_violations") == [0, 0]
    assert "Camera,0,0.0" in camera_split(tmp_path, "latest")
    assert kerbwatch("replay", "--camera-violation", "METER") == 0
    assert values(store.summaries(), "total_camera_violations") == [1, 1]
    assert "Camera,1,100.0" in camera_split(tmp_path, "latest")

    assert kerbwatch("replay", "--report-date", day(3)) == 1
    assert kerbwatch("report", "--report-date", day(3)) == 1
    assert kerbwatch("report", "--report-date", day(1)) == 0
    assert "Camera,1,100.0" in camera_split(tmp_path, day(1))


def test_watches_landing_directory_and_merges_pulls(kerbwatch, store, tmp_path):
    records = with_ingest_metadata(
        with_report_day(1, raw("a", "5"), raw("b", "5"))
        + with_report_day(2, raw("b", "0"))
    )
    write_parquet(str(tmp_path / "landing" / "first.parquet"), DATED_PULLS, records)
    assert kerbwatch("watch", "--landing", tmp_path / "landing") == 0
    assert store.finished_dates() == [day(1), day(2)]
    assert camera_split(tmp_path, "latest") == camera_split(tmp_path, day(2))
    assert kerbwatch("merge", "--pulls", tmp_path / "landing") == 0
    assert rows(store.current_state.read(), KEY, "amount_due") == [("a", 5), ("b", 0)]


def test_backfills_from_table(kerbwatch, store, tmp_path):
    table_path = tmp_path / "pull.parquet"
    write_parquet(
        str(table_path), DATED_PULLS, with_ingest_metadata(make_sample_records())
    )
    assert kerbwatch("backfill", "--input-table", table_path, "--end-date", day(4)) == 0
    assert rows(store.issue_days.read(), KEY) == [("1000000003",), ("1000000004",)]


@pytest.mark.parametrize(
    ("text", "options", "complaint"),
    [
        ('{"error": true}', [], "pull.json"),
        ("[]", ["--start-date", day(2), "--end-date", day(1)], "after end date"),
    ],
)
def test_invalid_input_fails_without_writing_output(
    kerbwatch, tmp_path, capsys, text, options, complaint
):
    (tmp_path / "pull.json").write_text(text)
    assert kerbwatch("daily", "--input-file", tmp_path / "pull.json", *options) == 1
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "store").exists()
