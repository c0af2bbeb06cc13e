"""SQL equivalents of the queries in :mod:`kerbwatch.queries.sources`."""

from kerbwatch.queries.cleaning_sql import (
    RECORDS,
    amount,
    trim_to_null_sql,
    parse_timestamp_sql,
)
from kerbwatch.schemas import REQUIRED_FIELDS

_JSON_FIELDS = ", ".join(f"record ->> '{name}' AS {name}" for name in REQUIRED_FIELDS)


def parse_json_objects_sql(column: str) -> str:
    """Build SQL that parses ``column`` as a JSON array of objects; anything else yields null."""
    elements = f"json_extract({column}, '$[*]')"
    return f"""CASE WHEN json_valid({column}) THEN
        CASE WHEN json_type({column}) = 'ARRAY'
              AND len(list_filter({elements}, lambda e: json_type(e) = 'OBJECT')) = len({elements})
        THEN {elements} END END"""


PARSED_FILES = (
    f"SELECT *, {parse_json_objects_sql('payload_text')} AS records FROM payload_files"
)

PAYLOAD_RECORDS = f"""
SELECT file_id, report_date, (place - 1)::INT AS position, {_JSON_FIELDS}
FROM (SELECT file_id, report_date, unnest(records) AS record,
             generate_subscripts(records, 1) AS place
      FROM ({PARSED_FILES}))
"""

# One row per page visited when paginating through each pull in offset order.
TRAVERSED_PAGES = f"""
WITH RECURSIVE answers AS (
    SELECT pull_id, page_offset, request_id, http_status,
           CASE WHEN http_status < 400 THEN {parse_json_objects_sql("response_body")} END AS records
    FROM api_pages
    QUALIFY request_id = max(request_id) OVER (PARTITION BY pull_id, page_offset)
), sizes AS MATERIALIZED (
    SELECT pull_id, page_offset, len(records) AS size FROM answers
), walk AS (
    SELECT DISTINCT pull_id, 0::BIGINT AS page_offset FROM api_pages
    UNION ALL
    SELECT pull_id, page_offset + 20 FROM walk JOIN sizes USING (pull_id, page_offset)
    WHERE size >= 20
)
SELECT *, bool_and(records IS NOT NULL) OVER (PARTITION BY pull_id) AS complete
FROM walk LEFT JOIN answers USING (pull_id, page_offset)
"""

PAGED_RECORDS = f"""
SELECT pull_id, page_offset, (place - 1)::INT AS position, {_JSON_FIELDS}
FROM (SELECT pull_id, page_offset, unnest(records) AS record,
             generate_subscripts(records, 1) AS place
      FROM ({TRAVERSED_PAGES}) WHERE complete)
"""

PULL_OUTCOMES = f"""
SELECT pull_id, report_date, if(complete, 'ok', 'failed') AS status,
       if(complete, count(*) OVER pull, NULL) AS pages_read,
       if(complete, sum(len(records)) OVER pull, NULL)::BIGINT AS raw_records,
       page_offset AS last_offset,
       CASE WHEN complete THEN NULL WHEN request_id IS NULL THEN 'the page is missing'
            WHEN http_status IS NULL THEN 'the request got no answer'
            WHEN http_status >= 400 THEN 'HTTP status ' || http_status
            ELSE 'the body is not a JSON array of objects' END AS error
FROM ({TRAVERSED_PAGES})
JOIN (SELECT pull_id, min(report_date) AS report_date FROM api_pages GROUP BY ALL) USING (pull_id)
WINDOW pull AS (PARTITION BY pull_id)
QUALIFY page_offset = max(page_offset) OVER pull
"""

RECORDS_NEWEST_FIRST = f"""
SELECT *, row_number() OVER (
    ORDER BY issue_date DESC NULLS LAST, summons_number NULLS LAST, ingest_seq)::INT AS position
FROM ({RECORDS})
"""

LATEST_RAW_RECORDS = f"""
SELECT position, ingest_seq, {", ".join(f"raw.{name}" for name in REQUIRED_FIELDS)}
FROM ({RECORDS_NEWEST_FIRST}) JOIN violation_records raw USING (ingest_seq)
WHERE position <= 10000
"""

STORED_METRICS = f"""
SELECT day AS report_date,
       trunc(coalesce({amount(trim_to_null_sql("records"))}, 0))::BIGINT AS records,
       coalesce({amount(trim_to_null_sql("total_amount_due"))}, 0) AS total_amount_due,
       trunc(coalesce({amount(trim_to_null_sql("camera_records"))}, 0))::BIGINT AS camera_records
FROM (SELECT *, ({parse_timestamp_sql(trim_to_null_sql("report_date"))})::DATE AS day FROM run_history)
WHERE day IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY day)
"""

TYPED_RUN_HISTORY = f"""
SELECT * REPLACE (total_amount_due::DOUBLE AS total_amount_due) FROM ({STORED_METRICS})
"""
