"""SQL equivalents of the queries in :mod:`kerbwatch.queries.totals`."""

from kerbwatch.queries.cleaning_sql import DAILY_SNAPSHOTS, SNAPSHOT

VOLUME_AGGREGATES = (
    "count(summons_number) AS violations_count, sum(amount_due)::DOUBLE AS amount_due"
)
ORDER_BY_COUNT = "violations_count DESC, amount_due DESC"
ORDER_BY_AMOUNT_DUE = "amount_due DESC, violations_count DESC"

KPI_COLUMNS = """
count(ingest_seq) AS total_records_pulled,
coalesce(sum(amount_due), 0)::DOUBLE AS total_open_amount_due,
coalesce(sum(fine_amount), 0)::DOUBLE AS total_fine_amount,
coalesce(sum(penalty_amount), 0)::DOUBLE AS total_penalty_amount,
coalesce(sum(interest_amount), 0)::DOUBLE AS total_interest_amount,
coalesce(sum(payment_amount), 0)::DOUBLE AS total_payment_amount,
count(*) FILTER (is_camera_violation) AS total_camera_violations,
count(*) FILTER (NOT is_camera_violation) AS total_non_camera_parking_violations
"""

FAILED_CHECK_COUNT = """
(count(ingest_seq) = 0)::BIGINT + (count(*) FILTER (amount_due < 0) > 0)::INT
+ (count(issue_date) < count(ingest_seq))::INT + (count(summons_number) < count(ingest_seq))::INT
"""

KPIS = f"SELECT report_date, {KPI_COLUMNS} FROM ({DAILY_SNAPSHOTS}) GROUP BY ALL"

DAILY_METRICS = f"""
SELECT report_date, count(*) AS records, sum(amount_due) AS total_amount_due,
       count(*) FILTER (is_camera_violation) AS camera_records
FROM ({DAILY_SNAPSHOTS}) GROUP BY ALL
"""

RUN_METRICS = f"""
SELECT * REPLACE (total_amount_due::DOUBLE AS total_amount_due) FROM ({DAILY_METRICS})
"""

CAMERA_SPLIT = f"""
SELECT report_date, category, part AS records,
       round_even(1000 * part / records, 0) / 10 AS share_pct
FROM ({DAILY_METRICS}), LATERAL (VALUES
    ('Camera', camera_records), ('Non-Camera Parking', records - camera_records)
) parts(category, part)
"""

KPI_CUBE = f"""
SELECT violation, county, issuing_agency, count(*) AS records,
       sum(amount_due)::DOUBLE AS amount_due,
       count(*) FILTER (is_camera_violation) AS camera_records
FROM ({SNAPSHOT}) GROUP BY CUBE (violation, county, issuing_agency) HAVING count(*) > 0
"""

OPEN_BALANCE_AGING = f"""
SELECT county,
       CASE WHEN age IS NULL THEN 'undated' WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30'
            WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '91+' END AS age_band,
       {VOLUME_AGGREGATES}, sum(penalty_amount)::DOUBLE AS penalty_amount,
       sum(interest_amount)::DOUBLE AS interest_amount
FROM (SELECT *, report_date - issue_date::DATE AS age FROM ({SNAPSHOT}) WHERE amount_due > 0)
GROUP BY ALL
"""

TOP_VIOLATIONS = f"""
SELECT row_number() OVER (ORDER BY {ORDER_BY_COUNT}, violation)::INT AS rank, *
FROM (SELECT violation, {VOLUME_AGGREGATES} FROM ({SNAPSHOT}) GROUP BY ALL) QUALIFY rank <= 10
"""

TOP_COUNTIES = f"""
SELECT report_date,
       row_number() OVER (PARTITION BY report_date ORDER BY {ORDER_BY_AMOUNT_DUE}, county)::INT AS rank,
       county, violations_count, amount_due
FROM (SELECT report_date, county, {VOLUME_AGGREGATES} FROM ({DAILY_SNAPSHOTS}) GROUP BY ALL) QUALIFY rank <= 5
"""

COUNTY_BREAKDOWN = f"""
SELECT county, {VOLUME_AGGREGATES} FROM ({SNAPSHOT}) GROUP BY ALL ORDER BY {ORDER_BY_AMOUNT_DUE}, county LIMIT 10
"""

AGENCY_BREAKDOWN = f"""
SELECT issuing_agency, {VOLUME_AGGREGATES} FROM ({SNAPSHOT})
GROUP BY ALL ORDER BY {ORDER_BY_COUNT}, issuing_agency LIMIT 10
"""

CHART_RANKINGS = f"""
WITH tickets AS ({DAILY_SNAPSHOTS}), bars(report_date, chart, size, label, value) AS (
    SELECT report_date, 'violations', 10, violation, count(*)::DOUBLE FROM tickets GROUP BY ALL
    UNION ALL
    SELECT report_date, 'counties', 5, county, sum(amount_due)::DOUBLE FROM tickets GROUP BY ALL
    UNION ALL
    SELECT report_date, 'agencies', 8, issuing_agency, count(*)::DOUBLE FROM tickets GROUP BY ALL
)
SELECT report_date, chart,
       row_number() OVER (PARTITION BY report_date, chart ORDER BY value DESC, label)::INT AS rank,
       label, value
FROM bars QUALIFY rank <= size
"""
