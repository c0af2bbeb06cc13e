"""SQL equivalents of the queries in :mod:`kerbwatch.queries.streams` with no batch counterpart."""

from kerbwatch.queries.anomalies_sql import run_anomalies_sql
from kerbwatch.queries.cleaning_sql import DAILY_SNAPSHOTS, SNAPSHOT_COLUMNS
from kerbwatch.queries.sources_sql import PARSED_FILES
from kerbwatch.queries.totals_sql import DAILY_METRICS

FILE_STATUS = f"""
SELECT file_id, report_date, if(records IS NULL, 'rejected', 'loaded') AS status,
       coalesce(len(records), 0) AS stored_records
FROM ({PARSED_FILES})
"""

ALL_DAILY_SNAPSHOTS = f"SELECT {SNAPSHOT_COLUMNS} FROM ({DAILY_SNAPSHOTS})"

DAILY_PULL_ANOMALIES = run_anomalies_sql(DAILY_METRICS)
