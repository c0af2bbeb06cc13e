import io
import json
import urllib.error
import urllib.request
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from kerbwatch.operators import alerts
from kerbwatch.plans.notify import post_digests
from kerbwatch.schemas import RUN_METRICS
from kerbwatch.settings import AlertThresholds
from tests.support import day, make_df, rows, values


def changes(spark, *runs):
    metrics = [
        (day(n), record_count, Decimal(str(due)), 0)
        for n, (record_count, due) in enumerate(runs, start=1)
    ]
    return alerts.run_changes(make_df(spark, RUN_METRICS, metrics))


def get_raised_alerts(spark, before, after, thresholds=AlertThresholds()):
    alerts_df = alerts.detect_change_alerts(changes(spark, before, after), thresholds)
    return alerts_df.filter(alerts_df.report_date == day(2))


@pytest.mark.parametrize(
    ("before", "after", "expected"),
    [
        ((1000, 1_000_000), (1010, 1_000_500), []),
        ((1000, 0.2), (1499, 0.27), [(3, "MEDIUM")]),
        ((1000, 100), (500, 30), [(1, "MEDIUM"), (3, "HIGH")]),
        ((10**6, 10**7), (10**6 - 5000, 10**7 + 250_000), [(2, "HIGH"), (4, "HIGH")]),
        ((0, -50), (5, 0.01), [(1, "HIGH"), (3, "HIGH")]),
        ((0, -50), (0, -5000), []),
    ],
)
def test_default_thresholds_are_inclusive(spark, before, after, expected):
    assert (
        rows(get_raised_alerts(spark, before, after), "rule_no", "severity") == expected
    )


def test_messages_include_metric_values(spark):
    assert rows(
        get_raised_alerts(spark, (5, 420), (50_000, 636.94)), "rule_no", "message"
    ) == [
        (1, "Record count changed by 999900.00% (previous=5, current=50,000)."),
        (2, "Absolute net record change is 49,995, which exceeds threshold 5,000."),
        (3, "Open amount due changed by 51.65% (previous=$420.00, current=$636.94)."),
    ]
    assert dict(
        rows(get_raised_alerts(spark, (800, 300_000), (1201, -5)), "rule_no", "message")
    ) == {
        1: "Record count changed by 50.12% (previous=800, current=1,201).",
        3: "Open amount due changed by -100.00% (previous=$300,000.00, current=$-5.00).",
        4: "Absolute open amount due change is $-300,005.00, which exceeds threshold $250,000.00.",
    }


def test_low_thresholds_do_not_escalate_small_changes_to_high_severity(spark):
    alerts_df = get_raised_alerts(
        spark, (1000, 1000), (1740, 1500), AlertThresholds(20, 500, 10, 0.5)
    )
    assert [row[1] for row in rows(alerts_df, "rule_no", "severity")] == ["MEDIUM"] + [
        "HIGH"
    ] * 3


def test_missing_metrics_default_to_zero(spark):
    summary_df = spark.sql(
        "SELECT DATE '2026-05-06' AS report_date, 3 AS total_records_pulled"
    )
    assert values(alerts.detect_change_alerts(summary_df), "alert_type") == [
        "record_count_pct_change"
    ]


def test_backtest_counts_alerts_per_threshold_setting(spark):
    backtest_df = alerts.alert_backtest(
        changes(spark, (100, 0), (130, 0), (208, 0), (208, 0))
    )
    assert backtest_df.count() == 12
    assert rows(backtest_df.filter("alerts > 0").drop("alert_type")) == [
        ("default", 50, 2, 1, day(3)),
        ("double", 100, 1, 0, day(1)),
        ("half", 25, 3, 1, day(3)),
    ]


def test_log_timestamps_are_in_utc(spark):
    now = datetime(2026, 5, 7, 0, 52, 12, 999, timezone(timedelta(hours=-4)))
    log_df = alerts.alert_log_rows(get_raised_alerts(spark, (1, 0), (2, 0)), now)
    assert values(log_df, "timestamp_utc") == ["2026-05-07T04:52:12Z"]


def test_post_digests_continues_after_failed_request(spark, monkeypatch):
    posted_messages = []

    def fake_urlopen(request, timeout):
        posted_messages.append(json.loads(request.data)["text"])
        if len(posted_messages) == 1:
            raise urllib.error.URLError("down")
        return io.BytesIO()

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    changes_df = changes(spark, (1200, 5), (1200, 5), (1, 5))
    digests_df = alerts.alert_digest(alerts.detect_change_alerts(changes_df))
    # The webhook URL is a placeholder; no real request is sent.
    assert post_digests("https://chat.invalid/hook", digests_df) == 1
    assert posted_messages == [
        "Parking violations alerts for 2026-05-01:\n"
        "- [HIGH] Record count changed by 100.00% (previous=0, current=1,200).\n"
        "- [HIGH] Open amount due changed by 100.00% (previous=$0.00, current=$5.00).",
        "Parking violations alerts for 2026-05-03:\n"
        "- [MEDIUM] Record count changed by -99.92% (previous=1,200, current=1).",
    ]
