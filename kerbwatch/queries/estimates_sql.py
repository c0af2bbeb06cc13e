"""SQL for the only query in :mod:`kerbwatch.queries.estimates` that has a SQL equivalent."""

from kerbwatch.queries.anomalies_sql import daily_counts_sql

DAILY_VOLUME_FORECAST = f"""
WITH days AS (
    SELECT violation, value, isodow(issue_day) AS weekday, issue_day - DATE '2025-08-31' AS day
    FROM ({daily_counts_sql("violation")})
), weekdays AS (
    SELECT violation, weekday, avg(value) AS mean_value, avg(day) AS mean_day FROM days GROUP BY ALL
), slopes AS (
    SELECT violation, regr_slope(value - mean_value, day - mean_day) AS slope
    FROM days JOIN weekdays USING (violation, weekday) GROUP BY ALL
), ahead AS (
    SELECT *, DATE '2025-08-31' + day AS issue_day, isodow(issue_day) AS weekday
    FROM (SELECT *, unnest(range(1, 15))::INT AS day FROM slopes)
)
SELECT violation, issue_day, greatest(mean_value + slope * (day - mean_day), 0) AS expected_count
FROM ahead JOIN weekdays USING (violation, weekday)
"""
