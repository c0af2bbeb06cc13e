"""SQL equivalents of the queries in :mod:`kerbwatch.queries.comparison`."""

from kerbwatch.queries.cleaning_sql import DAILY_SNAPSHOTS, TICKET_COLUMNS
from kerbwatch.queries.totals_sql import FAILED_CHECK_COUNT, KPI_COLUMNS
from kerbwatch.schemas import TICKET_FIELDS


def _run_ctes_sql(
    snapshots_sql: str = DAILY_SNAPSHOTS, dates_table: str = "daily_pulls"
) -> str:
    """Build the CTEs ``runs``, ``cur`` and ``prev`` (snapshots shifted to the next run's date)."""
    return f"""
    WITH runs AS (
        SELECT report_date, lead(report_date) OVER (ORDER BY report_date) AS next_date,
               row_number() OVER (ORDER BY report_date) AS run_no
        FROM (SELECT DISTINCT report_date FROM {dates_table})
    ), cur AS MATERIALIZED ({snapshots_sql}), prev AS (
        SELECT cur.* REPLACE (next_date AS report_date) FROM cur JOIN runs USING (report_date)
        WHERE next_date IS NOT NULL
    )"""


def _key_difference_sql(left_table: str, right_table: str) -> str:
    return f"""SELECT report_date, summons_number FROM {left_table} WHERE summons_number IS NOT NULL
        EXCEPT SELECT report_date, summons_number FROM {right_table}"""


def summaries(snapshots_sql: str, dates_table: str) -> str:
    """Build SQL for the summary of each report date in ``dates_table``."""
    return f"""{_run_ctes_sql(snapshots_sql, dates_table)}, totals AS (
        SELECT report_date, {KPI_COLUMNS}, coalesce(sum(amount_due), 0) AS due,
               {FAILED_CHECK_COUNT} AS failed
        FROM runs LEFT JOIN cur USING (report_date) GROUP BY report_date
    ), before AS (
        SELECT report_date, count(ingest_seq) AS size, coalesce(sum(amount_due), 0) AS due
        FROM runs LEFT JOIN prev USING (report_date) GROUP BY report_date
    ), came AS (SELECT report_date, count(*) AS n FROM ({_key_difference_sql("cur", "prev")}) GROUP BY ALL
    ), went AS (SELECT report_date, count(*) AS n FROM ({_key_difference_sql("prev", "cur")}) GROUP BY ALL)
    SELECT totals.* EXCLUDE (due, failed),
           if(size = 0, total_records_pulled, coalesce(came.n, 0)) AS new_records_pulled,
           coalesce(went.n, 0) AS resolved_or_missing_since_yesterday,
           total_records_pulled - size AS net_record_change, size AS previous_record_count,
           before.due::DOUBLE AS previous_open_amount_due,
           (totals.due - before.due)::DOUBLE AS open_amount_due_change,
           6 - failed AS checks_passed, failed AS checks_failed
    FROM totals JOIN before USING (report_date)
    LEFT JOIN came USING (report_date) LEFT JOIN went USING (report_date)
    """


def _group_changes_sql(group_expr: str, alias: str) -> str:
    agg_template = f"""SELECT report_date, {group_expr} AS {alias}, count(summons_number) AS n,
        sum(amount_due) AS due FROM {{}} WHERE {group_expr} IS NOT NULL GROUP BY ALL"""
    return f"""{_run_ctes_sql()}
    SELECT report_date, {alias},
           coalesce(c.n, 0) AS current_count, coalesce(c.due, 0)::DOUBLE AS current_amount_due,
           coalesce(p.n, 0) AS previous_count, coalesce(p.due, 0)::DOUBLE AS previous_amount_due,
           current_count - previous_count AS count_change,
           (coalesce(c.due, 0) - coalesce(p.due, 0))::DOUBLE AS amount_due_change
    FROM ({agg_template.format("cur")}) c FULL JOIN ({agg_template.format("prev")}) p USING (report_date, {alias})
    """


NEW_KEYS = f"{_run_ctes_sql()} {_key_difference_sql('cur', 'prev')}"
MISSING_KEYS = f"{_run_ctes_sql()} {_key_difference_sql('prev', 'cur')}"
RUN_SUMMARY = summaries(DAILY_SNAPSHOTS, "daily_pulls")
GROUP_CHANGES = _group_changes_sql("violation", "violation")

SNAPSHOT_DIFF = f"""
SELECT report_date, new_records_pulled, resolved_or_missing_since_yesterday, net_record_change,
       previous_record_count, previous_open_amount_due, open_amount_due_change
FROM ({RUN_SUMMARY})
"""

BIGGEST_MOVERS = f"""
SELECT report_date,
       row_number() OVER (PARTITION BY report_date ORDER BY abs(count_change) DESC,
           count_change DESC, amount_due_change DESC, violation)::INT AS rank,
       * EXCLUDE (report_date)
FROM ({GROUP_CHANGES}) QUALIFY rank <= 10
"""

TREND_RESTATEMENTS = f"""
SELECT report_date, issue_day, previous_count, current_count, count_change, amount_due_change
FROM ({_group_changes_sql("issue_date::DATE", "issue_day")})
WHERE (count_change <> 0 OR amount_due_change <> 0)
  AND report_date > (SELECT min(report_date) FROM daily_pulls)
"""

_CHANGED_FIELD_EXPRS = (
    f"if(cur.{f} IS DISTINCT FROM prev.{f}, '{f}', NULL)" for f in TICKET_FIELDS
)
CHANGED_RECORDS = f"""{_run_ctes_sql()}
SELECT report_date, summons_number, concat_ws(',', {", ".join(_CHANGED_FIELD_EXPRS)}) AS changed_fields,
       cur.amount_due::DOUBLE - prev.amount_due::DOUBLE AS amount_due_change,
       cur.payment_amount::DOUBLE - prev.payment_amount::DOUBLE AS payment_change
FROM cur JOIN prev USING (report_date, summons_number) WHERE changed_fields <> ''
"""

AMOUNT_DUE_BRIDGE = f"""{_run_ctes_sql()}, pairs AS (
    SELECT report_date, summons_number IS NOT NULL AS keyed,
           cur.amount_due::DECIMAL(28, 2) AS now, prev.amount_due::DECIMAL(28, 2) AS before
    FROM cur FULL JOIN prev USING (report_date, summons_number)
)
SELECT report_date, coalesce(sum(before), 0)::DOUBLE AS previous_due,
       sum(if(keyed AND before IS NULL, now, 0))::DOUBLE AS new_due,
       sum(if(keyed AND now IS NULL, before, 0))::DOUBLE AS missing_due,
       sum(if(now > before, now - before, 0))::DOUBLE AS increased_by,
       sum(if(now < before, before - now, 0))::DOUBLE AS decreased_by,
       sum(if(keyed, 0, coalesce(now, 0) - coalesce(before, 0)))::DOUBLE AS keyless_change,
       coalesce(sum(now), 0)::DOUBLE AS current_due
FROM pairs GROUP BY ALL
"""

_VALUE_COLUMNS = ", ".join(TICKET_FIELDS)
SUMMONS_VERSIONS = f"""{_run_ctes_sql()}, islands AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY summons_number, {_VALUE_COLUMNS} ORDER BY run_no)
        AS island
    FROM cur JOIN runs USING (report_date) WHERE summons_number IS NOT NULL
), versions AS (
    SELECT summons_number, island, {_VALUE_COLUMNS}, min(report_date) AS valid_from, max(run_no) AS run_no
    FROM islands GROUP BY ALL
)
SELECT summons_number,
       row_number() OVER (PARTITION BY summons_number ORDER BY valid_from)::INT AS version_no,
       valid_from, next_date AS valid_to, {TICKET_COLUMNS}
FROM versions JOIN runs USING (run_no)
"""

MISSING_KEY_REASONS = f"""{_run_ctes_sql()}, last_seen AS (
    SELECT summons_number, max(report_date) AS last_date FROM cur GROUP BY ALL
)
SELECT report_date,
       if(last_date > report_date, 'returns', if(amount_due <= 0, 'settled', 'open')) AS reason,
       count(*) AS summonses, sum(amount_due)::DOUBLE AS amount_due
FROM prev ANTI JOIN cur USING (report_date, summons_number) JOIN last_seen USING (summons_number)
GROUP BY ALL
"""

REPORTING_LAG = f"""
WITH first_seen AS (
    SELECT *, (report_date - issue_date::DATE)::INT AS lag_days
    FROM ({DAILY_SNAPSHOTS}) WHERE summons_number IS NOT NULL
    QUALIFY report_date = min(report_date) OVER (PARTITION BY summons_number)
)
SELECT DISTINCT issuing_agency, lag_days,
       count(*) OVER (PARTITION BY issuing_agency, lag_days) AS summonses,
       cume_dist() OVER (PARTITION BY issuing_agency ORDER BY lag_days) AS share_seen
FROM first_seen WHERE lag_days >= 0 AND report_date > (SELECT min(report_date) FROM daily_pulls)
"""
