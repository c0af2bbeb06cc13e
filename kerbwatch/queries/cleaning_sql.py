"""SQL equivalents of the queries in :mod:`kerbwatch.queries.cleaning`, plus shared fragments."""

from kerbwatch.schemas import AMOUNT_FIELDS, DIMENSION_FIELDS, TICKET_FIELDS
from kerbwatch.settings import CAMERA_VIOLATIONS

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim_to_null_sql(column: str) -> str:
    """Build SQL that trims whitespace from ``column`` and converts empty strings to null."""
    return f"nullif(regexp_replace({column}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')"


def amount(expr: str) -> str:
    """Build SQL that parses the trimmed string ``expr`` as a decimal amount, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast({expr} AS DECIMAL(18, 2)) END"""


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses the trimmed string ``expr`` as a timestamp, or null if invalid."""
    iso_pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?"
    return rf"""CASE
        WHEN regexp_matches({expr}, '^0000|[/ ]0000') THEN NULL
        WHEN regexp_full_match({expr}, '{iso_pattern}')
            THEN try_cast(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}}( \d\d?:\d\d(:\d\d)?)?')
            THEN try_strptime({expr},
                ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y', '%d/%m/%Y'])
        WHEN regexp_full_match({expr}, '\d{{8}}') THEN try_strptime({expr}, '%Y%m%d')
        WHEN regexp_full_match({expr}, '[A-Za-z]{{3}} \d\d?, \d{{4}}')
            THEN try_strptime({expr}, '%b %d, %Y')
    END"""


def normalize_records_sql(table: str, run: str = "report_date") -> str:
    """Build SQL for the typed records of ``table``; the column ``run`` identifies each run."""
    trimmed_columns = ", ".join(
        f"{trim_to_null_sql(name)} AS {name}"
        for name in ("summons_number", *TICKET_FIELDS)
    )
    dimension_columns = ", ".join(
        f"coalesce({name}, 'Unknown') AS {name}" for name in DIMENSION_FIELDS
    )
    amount_columns = ", ".join(
        f"coalesce({amount(name)}, 0) AS {name}" for name in AMOUNT_FIELDS
    )
    return f"""
    SELECT ingest_seq, {run}, summons_number, {parse_timestamp_sql("issue_date")} AS issue_date,
           {dimension_columns}, {amount_columns},
           coalesce(violation IN {CAMERA_VIOLATIONS}, false) AS is_camera_violation
    FROM (SELECT ingest_seq, {run}, {trimmed_columns} FROM {table})
    """


def deduplicate_sql(records_sql: str, run: str = "report_date") -> str:
    """Build SQL that deduplicates typed records, keeping the first ingested per run and key."""
    return f"""SELECT * FROM ({records_sql})
        QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY {run}, summons_number)"""


RECORDS = normalize_records_sql(
    "(SELECT *, DATE '2025-09-01' AS report_date FROM violation_records)"
)
DAILY_RECORDS = normalize_records_sql("daily_pulls")
SNAPSHOT = deduplicate_sql(RECORDS)
DAILY_SNAPSHOTS = deduplicate_sql(DAILY_RECORDS)

_AMOUNT_COLUMNS = ", ".join(f"{name}::DOUBLE AS {name}" for name in AMOUNT_FIELDS)
TICKET_COLUMNS = f"issue_date, violation, {_AMOUNT_COLUMNS}, county, issuing_agency"
SNAPSHOT_COLUMNS = f"summons_number, {TICKET_COLUMNS}, is_camera_violation, report_date"

CLEAN_SNAPSHOT = f"SELECT {SNAPSHOT_COLUMNS} FROM ({SNAPSHOT})"

NORMALIZED_FIELDS = f"""
SELECT ingest_seq, summons_number, violation, county, issuing_agency, is_camera_violation
FROM ({RECORDS})
"""

COERCED_AMOUNTS = f"SELECT ingest_seq, {_AMOUNT_COLUMNS} FROM ({RECORDS})"

PARSED_ISSUE_DATES = f"SELECT ingest_seq, issue_date FROM ({RECORDS})"

DROPPED_DUPLICATES = f"""
SELECT dropped.ingest_seq, dropped.report_date, dropped.summons_number,
       kept.ingest_seq AS kept_ingest_seq,
       {" OR ".join(f"dropped.{f} IS DISTINCT FROM kept.{f}" for f in TICKET_FIELDS)} AS differs
FROM ({DAILY_RECORDS}) dropped
JOIN ({DAILY_SNAPSHOTS}) kept
  ON dropped.report_date = kept.report_date
 AND dropped.summons_number IS NOT DISTINCT FROM kept.summons_number
WHERE dropped.ingest_seq <> kept.ingest_seq
"""

_RECORDS_WHERE = (
    f"SELECT ingest_seq, summons_number, {TICKET_COLUMNS} FROM ({RECORDS}) WHERE"
)
_IN_RANGE = "issue_date >= DATE '2024-10-01' AND issue_date < DATE '2025-07-01'"

OPEN_RECORDS = f"{_RECORDS_WHERE} amount_due > 0"
CAMERA_RECORDS = f"{_RECORDS_WHERE} is_camera_violation"
RECORDS_IN_RANGE = f"{_RECORDS_WHERE} {_IN_RANGE}"
OPEN_CAMERA_RECORDS_IN_RANGE = f"{OPEN_RECORDS} AND is_camera_violation AND {_IN_RANGE}"
