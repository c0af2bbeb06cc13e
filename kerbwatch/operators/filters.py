"""Filter a pull by open balance, camera violation and issue date, and limit it to the latest N."""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last, lit

from kerbwatch.functions.evaluation import evaluate_once
from kerbwatch.operators.cleaning import arrival_order, conform_schema, typed_field
from kerbwatch.operators.ordering import number_rows, top_rows
from kerbwatch.runtime import checkpoint
from kerbwatch.schemas import KEY
from kerbwatch.settings import CAMERA_VIOLATIONS, PullFilter

# Maximum candidate rows for a single top-k merge; larger inputs use a distributed sort.
TOP_K_MERGE_ROWS = 500_000


def filter_records(
    records: DataFrame,
    filters: PullFilter,
    camera_violations: Sequence[str] = CAMERA_VIOLATIONS,
) -> DataFrame:
    """Apply ``filters`` to a stored snapshot, pushing the predicates down to the scan."""
    columns = map(col, ("violation", "amount_due", "issue_date"))
    return records.filter(_build_filter_predicate(filters, camera_violations, *columns))


def select_pull(
    source: DataFrame,
    filters: PullFilter,
    camera_violations: Sequence[str] = CAMERA_VIOLATIONS,
) -> DataFrame:
    """Return the raw records that match ``filters``, without cleaning or deduplicating them.

    Filtering happens before deduplication to match the behavior of server-side filtering.
    """
    pull = conform_schema(source)
    if filters.start_date or filters.end_date:
        pull = pull.withColumn("_issued", evaluate_once(typed_field("issue_date")))
    columns = typed_field("violation"), typed_field("amount_due"), col("_issued")
    pull = pull.filter(
        _build_filter_predicate(filters, camera_violations, *columns)
    ).drop("_issued")
    if filters.limit is None:
        return pull
    return checkpoint(
        get_latest_issued_records(pull, filters.limit, "_place").drop("_place")
    )


def get_latest_issued_records(
    raw: DataFrame,
    limit: int,
    rank_col: str = "position",
    merge_rows: int = TOP_K_MERGE_ROWS,
) -> DataFrame:
    """Return the ``limit`` most recently issued raw records, numbered from 1 in ``rank_col``.

    Ties are broken by ascending key, then ingestion order; null dates sort last. A plain top-k
    would send ``limit`` rows from every task to a single task. Instead, daily record counts
    determine a cutoff date, and only records on or after that date are ranked.
    """
    candidates = raw.withColumns(
        {"_issued": typed_field("issue_date"), "_key": typed_field(KEY)}
    )
    day = col("_issued").cast("date")
    cutoff = (
        candidates.groupBy(day.alias("day"))
        .count()
        .withColumn(
            "reach", F.sum("count").over(Window.orderBy(desc_nulls_last("day")))
        )
        .filter(col("reach") - col("count") < limit)
        .orderBy(desc("reach"))
        .first()
    )
    if cutoff and cutoff.day:
        candidates = candidates.filter(
            col("_issued") >= _timestamp_literal(cutoff.day, "00:00:00")
        )
    order = [desc_nulls_last("_issued"), asc_nulls_last("_key"), *arrival_order(raw)]
    if cutoff and cutoff.reach > merge_rows:
        latest = number_rows(candidates, [], order, rank_col).filter(
            col(rank_col) <= limit
        )
    else:
        latest = top_rows(candidates, [], order, min(limit, merge_rows), rank_col)
    return latest.withColumn(rank_col, col(rank_col).cast("int")).drop(
        "_issued", "_key"
    )


def _build_filter_predicate(
    filters: PullFilter,
    camera_violations: Sequence[str],
    violation: Column,
    balance: Column,
    issued_at: Column,
) -> Column:
    conditions = []
    if filters.camera_only:
        conditions.append(violation.isin(*camera_violations))
    if filters.open_only:
        conditions.append(balance > 0)
    if filters.start_date:
        conditions.append(
            issued_at >= _timestamp_literal(filters.start_date, "00:00:00")
        )
    if filters.end_date:
        conditions.append(
            issued_at <= _timestamp_literal(filters.end_date, "23:59:59.999999")
        )
    return reduce(operator.and_, conditions, lit(True))


def _timestamp_literal(day: date, time_of_day: str) -> Column:
    return lit(f"{day.isoformat()} {time_of_day}").cast("timestamp_ntz")
