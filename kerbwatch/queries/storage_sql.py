"""SQL equivalents of the queries in :mod:`kerbwatch.queries.storage`."""

from kerbwatch.queries import trends_sql
from kerbwatch.queries.anomalies_sql import (
    ALL_METRICS,
    run_anomalies_sql,
    upsert_metrics_sql,
)
from kerbwatch.queries.cleaning_sql import (
    CLEAN_SNAPSHOT,
    DAILY_SNAPSHOTS,
    SNAPSHOT,
    SNAPSHOT_COLUMNS,
)
from kerbwatch.queries.jobs_sql import run_metrics_sql

ARCHIVED_RECORDS = """
SELECT * EXCLUDE (summons_image), summons_image.url AS image_url,
       summons_image.caption AS image_caption
FROM daily_pulls
"""

SNAPSHOT_COPIES = (
    f"SELECT unnest(['csv', 'parquet']) AS file_format, * FROM ({CLEAN_SNAPSHOT})"
)

ISSUE_DAY_HISTORY = f"""
SELECT issue_date::DATE AS issue_day, {SNAPSHOT_COLUMNS}
FROM ({DAILY_SNAPSHOTS}) WHERE issue_date IS NOT NULL
QUALIFY report_date = max(report_date) OVER (PARTITION BY issue_day)
"""

_HISTORY = upsert_metrics_sql(run_metrics_sql(f"({SNAPSHOT})"))
_RESULT_TABLES = {
    "latest_summary": "SELECT NULL::DOUBLE AS amount_due",
    "daily_issue_trend": trends_sql.DAILY_TREND,
    "weekday_trend": trends_sql.WEEKDAY_TREND,
    "monthly_trend": trends_sql.MONTHLY_TREND,
    "hourly_issue_trend": trends_sql.HOURLY_TREND,
    "rolling_daily_metrics": trends_sql.ROLLING_DAILY_METRICS,
    "violation_time_series": trends_sql.VIOLATION_TIME_SERIES,
    "agency_daily_trend": trends_sql.AGENCY_DAILY_TREND,
    "daily_run_metrics": f"SELECT NULL::DOUBLE AS amount_due FROM ({_HISTORY})",
    "daily_metric_anomalies": f"SELECT NULL::DOUBLE AS amount_due FROM ({run_anomalies_sql(_HISTORY)})",
}
RESULT_TABLE_SIZES = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, unnest(['csv', 'parquet']) AS file_format,
    count(*) AS row_count, sum(amount_due) AS amount_due FROM ({table_sql})"""
    for table_name, table_sql in _RESULT_TABLES.items()
)

UPSERTED_RUN_METRICS = f"""
SELECT * REPLACE (total_amount_due::DOUBLE AS total_amount_due) FROM ({ALL_METRICS})
"""

CURRENT_STATE = f"""
WITH pulled AS (
    SELECT * FROM ({DAILY_SNAPSHOTS}) WHERE summons_number IS NOT NULL
    QUALIFY report_date = max(report_date) OVER (PARTITION BY summons_number)
)
SELECT {SNAPSHOT_COLUMNS},
       report_date = (SELECT max(report_date) FROM daily_pulls) AS in_latest_pull
FROM pulled
UNION ALL
SELECT {SNAPSHOT_COLUMNS}, false FROM stored_snapshot ANTI JOIN pulled USING (summons_number)
WHERE summons_number IS NOT NULL
"""
