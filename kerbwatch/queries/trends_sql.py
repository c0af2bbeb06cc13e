"""SQL equivalents of the queries in :mod:`kerbwatch.queries.trends`."""

from kerbwatch.queries.cleaning_sql import DAILY_SNAPSHOTS, SNAPSHOT
from kerbwatch.queries.totals_sql import VOLUME_AGGREGATES

_FROM_DATED_GROUPED = f"FROM ({SNAPSHOT}) WHERE issue_date IS NOT NULL GROUP BY ALL"
_DAILY_COLUMNS = f"issue_date::DATE AS issue_day, {VOLUME_AGGREGATES}, sum(payment_amount)::DOUBLE AS payments"

DAILY_TREND = f"SELECT {_DAILY_COLUMNS} {_FROM_DATED_GROUPED}"

WEEKDAY_TREND = f"""
SELECT isodow(issue_date)::INT AS weekday_no, dayname(issue_date) AS weekday, {VOLUME_AGGREGATES} {_FROM_DATED_GROUPED}
"""

MONTHLY_TREND = f"SELECT strftime(issue_date, '%Y-%m') AS issue_month, {VOLUME_AGGREGATES} {_FROM_DATED_GROUPED}"

HOURLY_TREND = f"SELECT hour(issue_date)::INT AS issue_hour, {VOLUME_AGGREGATES} {_FROM_DATED_GROUPED}"

ROLLING_DAILY_METRICS = f"""
SELECT *, avg(violations_count) OVER week AS rolling_7d_count,
       avg(amount_due) OVER week AS rolling_7d_amount_due
FROM ({DAILY_TREND}) WINDOW week AS (ORDER BY issue_day ROWS 6 PRECEDING)
"""

RECENT_DAILY_TREND = f"""
SELECT report_date,
       row_number() OVER (PARTITION BY report_date ORDER BY issue_day)::INT AS position,
       * EXCLUDE (report_date)
FROM (
    SELECT * FROM (SELECT report_date, {_DAILY_COLUMNS} FROM ({DAILY_SNAPSHOTS})
                   WHERE issue_date IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY issue_day DESC) <= 14
)
"""


def _top_series_sql(column: str) -> str:
    return f"""
    WITH tickets AS ({SNAPSHOT})
    SELECT issue_date::DATE AS issue_day, {column}, {VOLUME_AGGREGATES} FROM tickets
    WHERE {column} IN (SELECT {column} FROM tickets GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5)
    GROUP BY ALL
    """


def _pivot_series_sql(column: str, prefix: str) -> str:
    pivot_columns = ", ".join(
        f"""names[{index}] AS {prefix}_{index},
        sum(({column} = names[{index}])::INT * violations_count)::BIGINT AS count_{index}"""
        for index in range(1, 6)
    )
    return f"""
    WITH series AS ({_top_series_sql(column)})
    SELECT issue_day, {pivot_columns}
    FROM (SELECT *, (SELECT list_sort(list(DISTINCT {column})) FROM series) AS names FROM series)
    GROUP BY ALL
    """


VIOLATION_TIME_SERIES = _top_series_sql("violation")
AGENCY_DAILY_TREND = _top_series_sql("issuing_agency")
VIOLATION_MATRIX = _pivot_series_sql("violation", "violation")
AGENCY_MATRIX = _pivot_series_sql("issuing_agency", "agency")
