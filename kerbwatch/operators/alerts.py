"""Threshold alerts on run-over-run metric changes."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    format_string,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from kerbwatch.functions.evaluation import built_once
from kerbwatch.functions.printing import count_text, dollar_text
from kerbwatch.functions.ratios import Ratio, decimal_literal
from kerbwatch.operators.runs import previous_run_value
from kerbwatch.schemas import ALERT_LOG, MONEY_TOTAL
from kerbwatch.settings import AlertThresholds

# Message template for each published alert type, in rule order.
MESSAGE_TEMPLATES = {
    "record_count_pct_change": "Record count changed by %s%% (previous=%s, current=%s).",
    "record_count_absolute_change": "Absolute net record change is %s, which exceeds threshold %s.",
    "amount_due_pct_change": "Open amount due changed by %s%% (previous=%s, current=%s).",
    "amount_due_absolute_change": (
        "Absolute open amount due change is %s, which exceeds threshold %s."
    ),
}
# A percentage alert is HIGH when the change reaches both twice its threshold and its floor below.
HIGH_COUNT_PCT_FLOOR = 75
HIGH_AMOUNT_PCT_FLOOR = 50

BACKTEST_MULTIPLIERS = {"half": 0.5, "default": 1, "double": 2}

# Run summary columns used by the alert rules.
_METRIC_COLUMNS = (
    "total_records_pulled",
    "previous_record_count",
    "total_open_amount_due",
    "previous_open_amount_due",
)


@dataclass(frozen=True)
class _AlertRule:
    alert_type: str
    threshold: float
    fires: Column
    is_high: Column
    message: Column


@dataclass(frozen=True)
class _MonitoredMetric:
    """A metric monitored for both percentage and absolute change."""

    current: Column
    previous: Column
    printed: Callable[[Column], Column]

    def percent_rule(
        self, alert_type: str, threshold: float, high_floor: float
    ) -> _AlertRule:
        # If the previous value is not positive, any positive current value is a 100% change.
        has_baseline = self.previous > 0
        change = when(has_baseline, (self.current - self.previous) * 100)
        pct_change = Ratio(
            change.when(self.current > 0, 100).otherwise(0),
            when(has_baseline, self.previous).otherwise(1),
        )
        format_args = map(self.printed, (self.previous, self.current))
        return _AlertRule(
            alert_type,
            threshold,
            fires=pct_change.reaches(threshold),
            is_high=pct_change.reaches(max(2 * threshold, high_floor)),
            message=format_string(
                MESSAGE_TEMPLATES[alert_type], pct_change.text(), *format_args
            ),
        )

    def absolute_rule(self, alert_type: str, threshold: float) -> _AlertRule:
        change = self.current - self.previous
        fires = F.abs(change) >= decimal_literal(threshold)
        format_args = map(self.printed, (change, decimal_literal(threshold)))
        message = format_string(MESSAGE_TEMPLATES[alert_type], *format_args)
        return _AlertRule(
            alert_type, threshold, fires=fires, is_high=fires, message=message
        )


def run_changes(run_metrics: DataFrame) -> DataFrame:
    """Derive the input columns for :func:`detect_change_alerts` from run metrics."""
    return run_metrics.select(
        "report_date",
        col("records").alias("total_records_pulled"),
        previous_run_value("records").alias("previous_record_count"),
        col("total_amount_due").alias("total_open_amount_due"),
        previous_run_value("total_amount_due").alias("previous_open_amount_due"),
    )


def with_alerts(
    summaries: DataFrame, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Add an ``alerts`` array of triggered rules. Null or missing metrics are treated as 0.

    The four rules check the percentage and absolute changes in record count and amount due.
    """
    alerts = _evaluate_rules(thresholds).alias("alerts")
    return _fill_missing_metrics(summaries).select(*summaries.columns, alerts)


def detect_change_alerts(
    summaries: DataFrame, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Return one row per run and triggered rule; see :func:`with_alerts`."""
    return alert_rows(with_alerts(summaries, thresholds))


def alert_rows(summaries: DataFrame) -> DataFrame:
    """Explode the ``alerts`` array into one row per alert."""
    return summaries.select("report_date", inline("alerts"))


def alert_backtest(
    summaries: DataFrame, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Count how often each rule would have fired at 0.5x, 1x and 2x ``thresholds``."""
    scenarios = [
        struct(
            lit(rule.alert_type).alias("alert_type"),
            lit(setting).alias("setting"),
            lit(float(rule.threshold)).alias("threshold"),
            count_if(rule.fires).alias("alerts"),
            count_if(rule.is_high).alias("high_alerts"),
            F.max(when(rule.fires, col("report_date"))).alias("last_alert_date"),
        )
        for setting, multiplier in BACKTEST_MULTIPLIERS.items()
        for rule in _build_rules(thresholds.scaled(multiplier))
    ]
    results = _fill_missing_metrics(summaries).agg(array(*scenarios).alias("trials"))
    return results.select(inline("trials"))


def alert_log_rows(alerts: DataFrame, now: datetime | None = None) -> DataFrame:
    """Convert ``alerts`` to log rows timestamped with ``now`` in UTC (default: current time)."""
    timestamp = (
        (now or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return alerts.withColumn("timestamp_utc", lit(timestamp)).select(*ALERT_LOG.names)


def alert_line() -> Column:
    """Format an alert as a single line for a notification or report."""
    return format_string("- [%s] %s", "severity", "message")


def alert_digest(alerts: DataFrame) -> DataFrame:
    """Build one notification message per run with alerts. A run has at most one alert per rule."""
    lines = sort_array(collect_list(struct("rule_no", alert_line().alias("line"))))
    heading = concat(lit("Parking violations alerts for "), "report_date", lit(":"))
    return alerts.groupBy("report_date").agg(
        F.count("*").alias("alert_count"),
        concat_ws("\n", heading, lines["line"]).alias("digest"),
    )


def _fill_missing_metrics(summaries: DataFrame) -> DataFrame:
    present = {
        name: zeroifnull(name) for name in _METRIC_COLUMNS if name in summaries.columns
    }
    metrics = {
        f"_{name}": present.get(name, lit(0)).cast(MONEY_TOTAL)
        for name in _METRIC_COLUMNS
    }
    return summaries.withColumns(metrics)


@built_once
def _evaluate_rules(thresholds: AlertThresholds) -> Column:
    def to_alert(rule_no: int, rule: _AlertRule) -> Column:
        return struct(
            lit(rule_no).alias("rule_no"),
            lit(rule.alert_type).alias("alert_type"),
            when(rule.is_high, "HIGH").otherwise("MEDIUM").alias("severity"),
            rule.message.alias("message"),
        )

    rules = enumerate(_build_rules(thresholds), start=1)
    return array_compact(
        array(*(when(rule.fires, to_alert(n, rule)) for n, rule in rules))
    )


def _build_rules(thresholds: AlertThresholds) -> list[_AlertRule]:
    records, previous_records, due, previous_due = (
        col(f"_{name}") for name in _METRIC_COLUMNS
    )
    count = _MonitoredMetric(records, previous_records, count_text)
    amount = _MonitoredMetric(due, previous_due, dollar_text)
    return [
        count.percent_rule(
            "record_count_pct_change", thresholds.count_pct, HIGH_COUNT_PCT_FLOOR
        ),
        count.absolute_rule("record_count_absolute_change", thresholds.count),
        amount.percent_rule(
            "amount_due_pct_change", thresholds.amount_pct, HIGH_AMOUNT_PCT_FLOOR
        ),
        amount.absolute_rule("amount_due_absolute_change", thresholds.amount),
    ]
