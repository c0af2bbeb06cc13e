"""SQL equivalents of the queries in :mod:`kerbwatch.queries.dashboard`."""

from kerbwatch.queries.cleaning_sql import SNAPSHOT_COLUMNS
from kerbwatch.queries.totals_sql import (
    ORDER_BY_AMOUNT_DUE,
    ORDER_BY_COUNT,
    VOLUME_AGGREGATES,
)

_SELECTION_PREDICATE = """(coalesce(len(violations), 0) = 0 OR list_contains(violations, violation))
    AND (coalesce(len(counties), 0) = 0 OR list_contains(counties, county))"""
_SELECTION_JOIN = f"facet_selections JOIN stored_snapshot ON {_SELECTION_PREDICATE}"

FACET_VALUES = """
SELECT facet, row_number() OVER (PARTITION BY facet ORDER BY value)::INT AS position, value
FROM (SELECT 'violation' AS facet, violation AS value FROM stored_snapshot
      UNION SELECT 'county', county FROM stored_snapshot)
"""

SELECTED_TICKETS = f"SELECT selection_id, {SNAPSHOT_COLUMNS} FROM {_SELECTION_JOIN}"

SELECTED_TOP_VIOLATIONS = f"""
SELECT * FROM (SELECT selection_id, violation, {VOLUME_AGGREGATES} FROM {_SELECTION_JOIN} GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY {ORDER_BY_COUNT}, violation) <= 10
"""

SELECTED_TOP_COUNTIES = f"""
SELECT * FROM (SELECT selection_id, county, {VOLUME_AGGREGATES} FROM {_SELECTION_JOIN} GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY {ORDER_BY_AMOUNT_DUE}, county) <= 10
"""

SNAPSHOT_PREVIEW = f"""
SELECT selection_id,
       row_number() OVER (PARTITION BY selection_id
           ORDER BY issue_date DESC NULLS LAST, summons_number NULLS LAST, stored_snapshot
       )::INT AS position,
       {SNAPSHOT_COLUMNS}
FROM {_SELECTION_JOIN} QUALIFY position <= 500
"""

OVERVIEW_CARDS = f"""
SELECT selection_id, count(violation) AS total_records,
       coalesce(sum(amount_due), 0)::DOUBLE AS open_amount_due,
       count(*) FILTER (is_camera_violation) AS camera_violations
FROM facet_selections LEFT JOIN stored_snapshot ON {_SELECTION_PREDICATE} GROUP BY ALL
"""
