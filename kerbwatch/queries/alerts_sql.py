"""SQL equivalents of the queries in :mod:`kerbwatch.queries.alerts`."""

from kerbwatch.queries.anomalies_sql import ALL_METRICS, format_hundredths_sql
from kerbwatch.queries.totals_sql import DAILY_METRICS


def _run_changes_sql(metrics_sql: str) -> str:
    """Build SQL for run-over-run changes, with amounts in cents and percentages in hundredths."""
    return f"""
    SELECT *, size - size_before AS size_change, due - due_before AS due_change,
           if(size_before > 0, 10000 * size_change / size_before, if(size > 0, 10000, 0))
               AS size_pct,
           if(due_before > 0, 10000 * due_change / due_before, if(due > 0, 10000, 0)) AS due_pct
    FROM (
        SELECT *, lag(size, 1, 0) OVER (ORDER BY report_date) AS size_before,
               lag(due, 1, 0) OVER (ORDER BY report_date) AS due_before
        FROM (SELECT report_date, records AS size, (total_amount_due * 100)::HUGEINT AS due
              FROM ({metrics_sql})))
    """


def run_alerts_sql(metrics_sql: str) -> str:
    """Build SQL for the alerts raised by the run metrics in ``metrics_sql``."""
    return f"""
    SELECT report_date, rule_no, alert_type, if(high, 'HIGH', 'MEDIUM') AS severity, message
    FROM ({_run_changes_sql(metrics_sql)}), LATERAL (VALUES
        (1, 'record_count_pct_change', abs(size_pct) >= 5000, abs(size_pct) >= 10000,
         format('Record count changed by {{}}% (previous={{:,}}, current={{:,}}).',
                {format_hundredths_sql("size_pct")}, size_before, size)),
        (2, 'record_count_absolute_change', abs(size_change) >= 5000, true,
         format('Absolute net record change is {{:,}}, which exceeds threshold 5,000.',
                size_change)),
        (3, 'amount_due_pct_change', abs(due_pct) >= 3500, abs(due_pct) >= 7000,
         format('Open amount due changed by {{}}% (previous=${{}}, current=${{}}).',
                {format_hundredths_sql("due_pct")}, {format_hundredths_sql("due_before", grouped=True)},
                {format_hundredths_sql("due", grouped=True)})),
        (4, 'amount_due_absolute_change', abs(due_change) >= 25000000, true,
         format('Absolute open amount due change is ${{}}, which exceeds threshold $250,000.00.',
                {format_hundredths_sql("due_change", grouped=True)}))
    ) rules(rule_no, alert_type, fires, high, message)
    WHERE fires
    """


CHANGE_ALERTS = run_alerts_sql(DAILY_METRICS)

ALERT_DIGEST = f"""
SELECT report_date, count(*) AS alert_count,
       'Parking violations alerts for ' || report_date || ':'
       || string_agg(chr(10) || '- [' || severity || '] ' || message, '' ORDER BY rule_no) AS digest
FROM ({CHANGE_ALERTS}) GROUP BY report_date
"""

ALERT_BACKTEST = f"""
WITH moves AS (
    SELECT report_date, unnest([size_pct, size_change * 100, due_pct, due_change]) AS moved,
           unnest([1, 2, 3, 4]) AS rule_no
    FROM ({_run_changes_sql(ALL_METRICS)})
), trials AS (
    SELECT *, unnest(['half', 'default', 'double']) AS setting,
           base * unnest([0.5, 1, 2])::DOUBLE AS threshold
    FROM (VALUES (1, 'record_count_pct_change', 50, 2, 75),
                 (2, 'record_count_absolute_change', 5000, 1, 0),
                 (3, 'amount_due_pct_change', 35, 2, 50),
                 (4, 'amount_due_absolute_change', 250000, 1, 0)
    ) rules(rule_no, alert_type, base, high, floor)
)
SELECT alert_type, setting, threshold, count(moved) AS alerts,
       count(*) FILTER (abs(moved) >= 100 * greatest(high * threshold, floor)) AS high_alerts,
       max(report_date) AS last_alert_date
FROM trials LEFT JOIN moves ON trials.rule_no = moves.rule_no AND abs(moved) >= 100 * threshold
GROUP BY ALL
"""

APPENDED_ALERT_LOG = f"""
SELECT * FROM alert_history
UNION ALL
SELECT '2025-10-03T06:00:00Z', report_date, alert_type, severity, message
FROM ({CHANGE_ALERTS}) ANTI JOIN alert_history USING (report_date, alert_type, message)
"""
