"""SQL equivalents of the queries in :mod:`kerbwatch.queries.anomalies`.

Thresholds are evaluated with 128-bit integer arithmetic.
"""

from kerbwatch.queries.cleaning_sql import DAILY_SNAPSHOTS, SNAPSHOT
from kerbwatch.queries.sources_sql import STORED_METRICS
from kerbwatch.queries.totals_sql import DAILY_METRICS

_SCORE_COLUMNS = (
    "value::DOUBLE AS value, baseline_mean, baseline_std, z_score, pct_change"
)
_Z_AT_LEAST_3 = "variance > 0 AND gap * gap >= 9 * variance"
_Z_AT_LEAST_4_5 = "variance > 0 AND 4 * gap * gap >= 81 * variance"
_IS_ANOMALY = f"{_Z_AT_LEAST_3} OR total <> 0 AND 2 * abs(gap) >= abs(total)"
_SEVERITY = f"""if({_Z_AT_LEAST_4_5} OR total <> 0 AND 4 * abs(gap) >= 3 * abs(total), 'HIGH', 'MEDIUM')
    AS severity"""


def format_hundredths_sql(hundredths: str, grouped: bool = False) -> str:
    """Build SQL that formats hundredths as a decimal, rounding half to even and keeping the sign."""
    magnitude = f"round_even(abs({hundredths})::DOUBLE, 0)::BIGINT"
    pattern = "{}{:,}.{:02d}" if grouped else "{}{}.{:02d}"
    return f"format('{pattern}', if({hundredths} < 0, '-', ''), {magnitude} // 100, {magnitude} % 100)"


def upsert_metrics_sql(updates_sql: str) -> str:
    """Build SQL for the stored run metrics with ``updates_sql`` upserted by report date."""
    return f"""
    WITH fresh AS ({updates_sql})
    SELECT * FROM fresh
    UNION ALL
    SELECT * FROM ({STORED_METRICS}) ANTI JOIN fresh USING (report_date)
    """


def _scored(series_sql: str, partition_by: str, order_by: str) -> str:
    return f"""
    SELECT *, n * cents - total AS gap, n * squares - total * total AS variance,
           total / n / 100 AS baseline_mean, sqrt(variance) / n / 100 AS baseline_std,
           if(variance = 0, 0, gap / sqrt(variance)) AS z_score,
           if(total = 0, 0, 100 * gap / total) AS pct_change
    FROM (
        SELECT *, count(*) OVER earlier AS n, sum(cents) OVER earlier AS total,
               sum(cents * cents) OVER earlier AS squares
        FROM (SELECT *, (value * 100)::HUGEINT AS cents FROM ({series_sql}))
        WINDOW earlier AS (
            PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
    ) WHERE n >= 7
    """


def _scored_metrics_sql(metrics_sql: str, partition_by: str = "metric") -> str:
    series_sql = f"""SELECT * FROM ({metrics_sql}), LATERAL (VALUES
        ('records', records::DECIMAL(38, 2)), ('total_amount_due', total_amount_due),
        ('camera_records', camera_records)) series(metric, value)"""
    return _scored(series_sql, partition_by, "report_date")


def run_anomalies_sql(metrics_sql: str) -> str:
    """Build SQL that detects anomalies in the run metrics from ``metrics_sql``."""
    return f"""
    SELECT report_date, metric, {_SCORE_COLUMNS}, {_SEVERITY},
           metric || ' moved to ' || {format_hundredths_sql("cents", grouped=True)}
           || ' (baseline=' || {format_hundredths_sql("total / n", grouped=True)}
           || ', z=' || {format_hundredths_sql("if(variance = 0, 0, 100 * gap / sqrt(variance))")}
           || ', pct_change=' || {format_hundredths_sql("if(total = 0, 0, 10000 * gap / total)")}
           || '%).' AS reason
    FROM ({_scored_metrics_sql(metrics_sql)}) WHERE {_IS_ANOMALY}
    """


ALL_METRICS = upsert_metrics_sql(DAILY_METRICS)
METRIC_BASELINES = f"SELECT report_date, metric, {_SCORE_COLUMNS} FROM ({_scored_metrics_sql(ALL_METRICS)})"
METRIC_ANOMALIES = run_anomalies_sql(ALL_METRICS)

RECENT_ANOMALIES = f"""
SELECT row_number() OVER (ORDER BY place)::INT AS position, place > size - 10 AS in_report,
       * EXCLUDE (place, size)
FROM (SELECT *, count(*) OVER () AS size,
             row_number() OVER (ORDER BY report_date, severity = 'HIGH', metric) AS place
      FROM ({METRIC_ANOMALIES}))
WHERE place > size - 20
"""

CURRENT_ANOMALIES = f"""
SELECT report_date, row_number() OVER (ORDER BY severity = 'HIGH', metric)::INT AS position,
       count(*) OVER () AS anomaly_count, metric, severity, reason
FROM ({METRIC_ANOMALIES}) WHERE report_date = (SELECT max(report_date) FROM daily_pulls)
QUALIFY position <= 3
"""

_SEGMENT_METRICS = f"""
WITH members AS (
    SELECT * FROM ({DAILY_SNAPSHOTS})
    UNPIVOT (segment FOR dimension IN (violation, county, issuing_agency))
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT report_date) FROM daily_pulls)) AS report_date
    FROM (SELECT DISTINCT dimension, segment FROM members)
)
SELECT dimension, segment, report_date, count(ingest_seq) AS records,
       coalesce(sum(amount_due), 0) AS total_amount_due,
       count(*) FILTER (is_camera_violation) AS camera_records
FROM grid LEFT JOIN members USING (dimension, segment, report_date) GROUP BY ALL
"""

SEGMENT_ANOMALIES = f"""
SELECT dimension, segment, report_date, metric, {_SCORE_COLUMNS}, {_SEVERITY}
FROM ({_scored_metrics_sql(_SEGMENT_METRICS, "dimension, segment, metric")}) WHERE {_IS_ANOMALY}
"""


def daily_counts_sql(group_col: str) -> str:
    """Build SQL for the ticket count (``value``) per ``group_col`` and day of the issue range."""
    return f"""
    WITH tickets AS (
        SELECT {group_col}, issue_date::DATE AS issue_day, ingest_seq FROM ({SNAPSHOT})
        WHERE issue_day BETWEEN '2024-07-01' AND '2025-08-31'
    ), grid AS (
        SELECT {group_col}, unnest(range(DATE '2024-07-01', DATE '2025-09-01', INTERVAL 1 DAY))::DATE
            AS issue_day
        FROM (SELECT DISTINCT {group_col} FROM tickets)
    )
    SELECT {group_col}, issue_day, count(ingest_seq) AS value
    FROM grid LEFT JOIN tickets USING ({group_col}, issue_day) GROUP BY ALL
    """


SEASONAL_ANOMALIES = f"""
SELECT county, issue_day, {_SCORE_COLUMNS}, if({_Z_AT_LEAST_4_5}, 'HIGH', 'MEDIUM') AS severity
FROM ({_scored(daily_counts_sql("county"), "county, isodow(issue_day)", "issue_day")})
WHERE {_Z_AT_LEAST_3}
"""
