"""SQL equivalents of the queries in :mod:`kerbwatch.queries.jobs`."""

from kerbwatch.queries.alerts_sql import run_alerts_sql
from kerbwatch.queries.anomalies_sql import (
    CURRENT_ANOMALIES,
    run_anomalies_sql,
    upsert_metrics_sql,
)
from kerbwatch.queries.cleaning_sql import (
    RECORDS,
    SNAPSHOT_COLUMNS,
    deduplicate_sql,
    normalize_records_sql,
)
from kerbwatch.queries.comparison_sql import RUN_SUMMARY, summaries
from kerbwatch.queries.quality_sql import QUALITY_VERDICT
from kerbwatch.queries.sources_sql import (
    PAGED_RECORDS,
    PARSED_FILES,
    PAYLOAD_RECORDS,
    RECORDS_NEWEST_FIRST,
    TRAVERSED_PAGES,
)
from kerbwatch.queries.totals_sql import FAILED_CHECK_COUNT, KPI_COLUMNS

_TODAY = "DATE '2025-09-01'"
_YESTERDAY = "DATE '2025-08-31'"


def run_metrics_sql(table: str, report_date: str = _TODAY) -> str:
    """Build SQL that aggregates the tickets in ``table`` into a single row of run metrics."""
    return f"""SELECT {report_date} AS report_date, count(*) AS records,
        coalesce(sum(amount_due), 0) AS total_amount_due,
        count(*) FILTER (is_camera_violation) AS camera_records FROM {table}"""


def _run_outcome_sql(records_sql: str) -> str:
    snapshots_sql = f"""SELECT * FROM pulled UNION ALL BY NAME
        SELECT * REPLACE ({_YESTERDAY} AS report_date), 0 AS ingest_seq FROM stored_snapshot"""
    dates_sql = f"(VALUES ({_YESTERDAY}), ({_TODAY})) dates(report_date)"
    alerts_sql = run_alerts_sql(
        f"{run_metrics_sql('pulled')} UNION ALL {run_metrics_sql('stored_snapshot', _YESTERDAY)}"
    )
    anomalies_sql = run_anomalies_sql(upsert_metrics_sql(run_metrics_sql("pulled")))
    return f"""
    WITH pulled AS MATERIALIZED ({deduplicate_sql(records_sql)})
    SELECT *, (SELECT count(*) FROM ({alerts_sql}) WHERE report_date = {_TODAY}) AS alert_count,
           (SELECT count(*) FROM ({anomalies_sql}) WHERE report_date = {_TODAY}) AS anomaly_count
    FROM ({summaries(snapshots_sql, dates_sql)}) WHERE report_date = {_TODAY}
    """


FULL_RUN_OUTCOME = _run_outcome_sql(RECORDS)
BOUNDED_RUN_OUTCOME = _run_outcome_sql(
    f"FROM ({RECORDS_NEWEST_FIRST}) WHERE position <= 50000"
)
FILTERED_RUN_OUTCOME = _run_outcome_sql(
    f"FROM ({RECORDS}) WHERE amount_due > 0 AND is_camera_violation"
)

_FILE_STATUS_BY_DATE = f"""
SELECT report_date, if(count(records) = count(*), 'ok', 'failed') AS status
FROM ({PARSED_FILES}) GROUP BY ALL
"""
_FILE_RECORDS = normalize_records_sql(
    f"""(SELECT *, row_number() OVER (ORDER BY file_id, position) AS ingest_seq
    FROM ({PAYLOAD_RECORDS}) JOIN verdicts USING (report_date) WHERE status = 'ok')"""
)
FILE_RUN_SUMMARIES = f"""
WITH verdicts AS ({_FILE_STATUS_BY_DATE})
SELECT * FROM verdicts
LEFT JOIN ({summaries(deduplicate_sql(_FILE_RECORDS), "verdicts WHERE status = 'ok'")})
USING (report_date)
"""

_PAGE_RECORDS = normalize_records_sql(
    f"""(SELECT *, row_number() OVER (ORDER BY page_offset, position) AS ingest_seq
    FROM ({PAGED_RECORDS}))""",
    run="pull_id",
)
PAGED_RUN_TOTALS = f"""
WITH complete AS (
    SELECT pull_id, count(*) AS pages_read, sum(len(records))::BIGINT AS raw_records
    FROM ({TRAVERSED_PAGES}) WHERE complete GROUP BY ALL
), totals AS (
    SELECT pull_id, pages_read, raw_records, {KPI_COLUMNS},
           6 - ({FAILED_CHECK_COUNT}) AS checks_passed, {FAILED_CHECK_COUNT} AS checks_failed
    FROM complete LEFT JOIN ({deduplicate_sql(_PAGE_RECORDS, run="pull_id")}) USING (pull_id)
    GROUP BY pull_id, pages_read, raw_records
)
SELECT pull_id, report_date, if(pages_read IS NULL, 'failed', 'ok') AS status,
       totals.* EXCLUDE (pull_id)
FROM (SELECT pull_id, min(report_date) AS report_date FROM api_pages GROUP BY ALL)
LEFT JOIN totals USING (pull_id)
"""

_IN_RANGE = (
    f"FROM ({RECORDS}) WHERE issue_date::DATE BETWEEN '2025-01-01' AND '2025-03-31'"
)
BACKFILLED_HISTORY = f"""
WITH pulled AS (
    SELECT issue_date::DATE AS issue_day, {SNAPSHOT_COLUMNS} FROM ({deduplicate_sql(_IN_RANGE)})
), stored AS (
    SELECT issue_date::DATE AS issue_day, {SNAPSHOT_COLUMNS} FROM stored_snapshot
    WHERE issue_date IS NOT NULL
)
SELECT * FROM pulled UNION ALL SELECT * FROM stored ANTI JOIN pulled USING (issue_day)
"""

STATUS_NOTE = f"""
SELECT report_date, concat_ws(chr(10),
    format('- Records pulled: {{:,}}', total_records_pulled),
    format('- Open amount due: ${{:,.2f}}', total_open_amount_due),
    format('- New since the previous run: {{:,}}', new_records_pulled),
    format('- Net change in records: {{:,}}', net_record_change),
    '- Quality checks passed: ' || checks_passed,
    '- Quality checks failed: ' || checks_failed,
    (SELECT concat('- Anomalies: ', count(*),
                   string_agg(chr(10) || '- [' || severity || '] ' || reason, '' ORDER BY position))
     FROM ({CURRENT_ANOMALIES})),
    '- [FAIL] ' || replace(failed_checks, chr(10), chr(10) || '- [FAIL] ')
) AS note
FROM ({RUN_SUMMARY}) JOIN ({QUALITY_VERDICT}) USING (report_date, checks_passed, checks_failed)
ORDER BY report_date DESC LIMIT 1
"""
