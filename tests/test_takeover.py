"""Tests for importing legacy CSV history. Malformed lines are synthetic."""

from decimal import Decimal

import pyarrow.parquet as pq

from kerbwatch import cli
from kerbwatch.plans.daily import run_daily
from kerbwatch.plans.runner import PipelineRunner
from kerbwatch.plans.takeover import import_history, reconcile
from kerbwatch.queries import jobs
from kerbwatch.schemas import ALERT_LOG, KEY, RUN_METRICS, SNAPSHOT, SNAPSHOT_LINES
from tests.awkward_data import write_data_folder
from tests.support import day, make_df, pulls, raw, rows, values

HEADER = ",".join(SNAPSHOT.names)


def make_csv_line(key, amount_due, report_date, violation="METER"):
    return f"{key},2026-04-01,{violation},0,0,0,0,{amount_due},N,X,False,{report_date}"


def test_import_is_idempotent_and_preserves_later_runs(spark, store):
    lines = [HEADER, KEY, "", None, "cut,off", make_csv_line("u", 1, "someday")]
    lines += [
        make_csv_line("a", 10, day(1)),
        make_csv_line("a", 99, day(1)),
        make_csv_line(" a", 1, day(1)),
    ]
    lines += [
        make_csv_line("", 2, day(1)),
        make_csv_line("", 3, day(1)),
        make_csv_line("007", "junk", day(2)),
    ]
    lines_df = make_df(
        spark, SNAPSHOT_LINES, [(n, "old.csv", line) for n, line in enumerate(lines)]
    )
    metrics = make_df(
        spark, RUN_METRICS, [(day(1), 5, Decimal(20), 0), (day(3), 1, Decimal(1), 0)]
    )
    alerts = make_df(spark, ALERT_LOG, [("then", day(0), "old", "HIGH", "twice")] * 2)
    for _ in range(2):
        import_history(store, lines_df, metrics, alerts)
        assert rows(reconcile(store)) == [
            (day(0), None, None, None, None, None, None, 2, False),
            (day(1), 3, 13, 5, 20, 2, 7, 0, False),
            (day(2), 1, 0, None, None, None, None, 0, True),
            (day(3), None, None, 1, 1, None, None, 0, False),
        ]
        assert rows(store.rejected_lines.read(), "csv_line", "error") == [
            ("cut,off", "not 12 well-formed fields"),
            (lines[5], "no readable report date"),
        ]
        assert rows(store.latest_snapshot.read(), KEY, "amount_due") == [("007", None)]

    outcome = run_daily(
        PipelineRunner(store), pulls(spark, [raw("007"), raw("new")]), day(4)
    )
    assert rows(outcome, "previous_record_count", "new_records_pulled") == [(1, 1)]
    import_history(store, lines_df, metrics, alerts)
    assert values(store.latest_snapshot.read(), KEY) == ["007", "new"]
    assert values(store.run_metrics.read(), "report_date") == [day(1), day(3), day(4)]


def test_import_command_reads_csv_directory(spark, store, tmp_path, capsys):
    (tmp_path / "old").mkdir()
    multiline_row = make_csv_line("b", 5, day(2), '"A, ""B""\nC\\ D"')
    (tmp_path / "old/1.csv").write_text(
        f"{HEADER}\n{make_csv_line('a', 1, day(1))}\n\ncut,off\n"
    )
    (tmp_path / "old/2.csv").write_text(
        f"{HEADER}\n{multiline_row}\n{make_csv_line('b', 6, day(2))}\n"
    )
    (tmp_path / "metrics.csv").write_text(
        f"{','.join(RUN_METRICS.names)}\n{day(1)},2,4,0"
    )
    path_args = [
        "--snapshots",
        f"{tmp_path}/old",
        "--run-metrics",
        f"{tmp_path}/metrics.csv",
    ]
    assert cli.main(["import", "--output", store.root, *path_args], spark) == 0
    assert "Set 1 line(s) aside." in capsys.readouterr().out
    assert rows(store.latest_snapshot.read(), "violation", "amount_due") == [
        ('A, "B"\nC\\ D', 5)
    ]
    ((file_name, line),) = rows(store.rejected_lines.read(), "file_name", "csv_line")
    assert file_name.endswith("1.csv") and line.strip() == "cut,off"
    assert rows(reconcile(store), "record_gap", "amount_gap") == [(1, 3), (None, None)]


def test_empty_history_imports_no_rows(spark, tmp_path):
    write_data_folder(tmp_path, {})
    assert jobs.import_csv_history(spark, str(tmp_path)).isEmpty()
