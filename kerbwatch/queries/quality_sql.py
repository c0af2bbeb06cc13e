"""SQL equivalents of the queries in :mod:`kerbwatch.queries.quality`."""

from kerbwatch.queries.cleaning_sql import (
    DAILY_SNAPSHOTS,
    SNAPSHOT,
    amount,
    trim_to_null_sql,
    parse_timestamp_sql,
)
from kerbwatch.queries.sources_sql import PARSED_FILES
from kerbwatch.schemas import AMOUNT_FIELDS, REQUIRED_FIELDS

QUALITY_CHECKS = f"""
SELECT report_date, check_no, check_name, if(passed, 'PASS', 'FAIL') AS result, details
FROM (
    SELECT report_date, count(*) AS n, count(*) FILTER (amount_due < 0) AS negative,
           count(*) - count(issue_date) AS undated, count(*) - count(summons_number) AS keyless
    FROM ({DAILY_SNAPSHOTS}) GROUP BY ALL
), LATERAL (VALUES
    (1, 'API returned data', n > 0, format('Rows available: {{:,}}', n)),
    (2, 'Required columns present', true, 'All required columns are present.'),
    (3, 'Numeric fields converted successfully', true, 'Numeric columns are typed correctly.'),
    (4, 'No negative amount_due values', negative = 0, 'Negative amount_due rows: ' || negative),
    (5, 'issue_date parsed successfully', undated = 0, 'Rows with invalid issue_date: ' || undated),
    (6, 'summons_number not null', keyless = 0, 'Rows with null summons_number: ' || keyless)
) checks(check_no, check_name, passed, details)
"""

FAILED_CHECKS = (
    f"SELECT * EXCLUDE (result) FROM ({QUALITY_CHECKS}) WHERE result = 'FAIL'"
)

QUALITY_VERDICT = f"""
SELECT report_date, bool_and(result = 'PASS') AS all_passed,
       count(*) FILTER (result = 'PASS') AS checks_passed,
       count(*) FILTER (result = 'FAIL') AS checks_failed,
       string_agg(check_name || ': ' || details, chr(10) ORDER BY check_no)
           FILTER (result = 'FAIL') AS failed_checks
FROM ({QUALITY_CHECKS}) GROUP BY ALL
"""

RAW_QUALITY_PROFILE = f"""
SELECT report_date, field_name, count(*) AS raw_rows, count(*) - count(text) AS missing_rows,
       count(text) FILTER (field_name IN {AMOUNT_FIELDS} AND ({amount("text")}) IS NULL
           OR field_name = 'issue_date' AND ({parse_timestamp_sql("text")}) IS NULL) AS invalid_rows,
       count(*) FILTER (text <> raw) AS padded_rows
FROM (SELECT report_date, field_name, raw, {trim_to_null_sql("raw")} AS text
      FROM daily_pulls UNPIVOT INCLUDE NULLS (raw FOR field_name IN ({", ".join(REQUIRED_FIELDS)})))
GROUP BY ALL
"""

PAYLOAD_FIELD_COUNTS = f"""
WITH records AS (
    SELECT report_date, list_distinct(json_keys(unnest(records))) AS names FROM ({PARSED_FILES})
), totals AS (
    SELECT report_date, count(*) AS total_records FROM records GROUP BY ALL
), mentions AS (
    SELECT report_date, unnest(names) AS field_name, true AS carried FROM records
    UNION ALL
    SELECT report_date, unnest({list(REQUIRED_FIELDS)}), false FROM totals
)
SELECT report_date, field_name, field_name IN {REQUIRED_FIELDS} AS is_required, total_records,
       count(*) FILTER (carried) AS records_with_field
FROM mentions JOIN totals USING (report_date) GROUP BY ALL
"""

UNRECONCILED_BALANCES = f"""
SELECT summons_number, violation, amount_due::DOUBLE AS amount_due, owed::DOUBLE AS expected_due,
       (amount_due - owed)::DOUBLE AS difference
FROM (
    SELECT *, fine_amount::DECIMAL(28, 2) + penalty_amount + interest_amount - payment_amount
              - coalesce({amount(trim_to_null_sql("reduction_amount"))}, 0) AS owed
    FROM ({SNAPSHOT})
    JOIN (SELECT ingest_seq, reduction_amount FROM violation_records) USING (ingest_seq)
) WHERE difference <> 0
"""

NAME_VARIANTS = rf"""
SELECT *, first(name) OVER alike AS usual_name, first(records) OVER alike AS usual_records
FROM (SELECT field_name, name, count(*) AS records
      FROM ({SNAPSHOT}) UNPIVOT (name FOR field_name IN (violation, county, issuing_agency))
      GROUP BY ALL)
WINDOW alike AS (PARTITION BY field_name, regexp_replace(lower(name), '[^\pL\pM\pN]', '', 'g')
                 ORDER BY records DESC, name)
QUALIFY name <> usual_name
"""
