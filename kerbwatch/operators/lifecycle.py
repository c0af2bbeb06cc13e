"""Track changes to each summons across runs.

Keys are unique within a snapshot, so a window partitioned by key has at most one row per run.
"""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from kerbwatch.operators.cleaning import arrival_order
from kerbwatch.operators.ordering import first_row
from kerbwatch.operators.runs import report_date_in, with_calendar
from kerbwatch.operators.skew import broadcast_if_small
from kerbwatch.runtime import checkpoint
from kerbwatch.schemas import KEY, SNAPSHOT, TICKET_FIELDS


def with_previous_values(snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the calendar columns, ``carried`` and a ``previous_<field>`` per ticket field.

    ``carried`` is true if the summons was in the immediately preceding run; only then do the
    previous values come from that run. Rows with a null key are dropped.
    """
    in_previous_run = (
        lag("next_date").over(_summons_window()).eqNullSafe(col("report_date"))
    )
    lag_cols = {
        f"previous_{field}": lag(field).over(_summons_window())
        for field in TICKET_FIELDS
    }
    return _keyed_rows_with_calendar(snapshots, calendar).withColumns(
        {"carried": in_previous_run, **lag_cols}
    )


def with_next_balance(snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the calendar columns, ``seen_again`` and ``next_amount_due``.

    ``seen_again`` is the next report date that contains the summons. ``next_amount_due`` is null
    unless that date is the immediately following run. Rows with a null key are dropped.
    """
    next_seen_date = lead("report_date").over(_summons_window())
    next_balance = when(
        next_seen_date == col("next_date"), lead("amount_due").over(_summons_window())
    )
    lead_cols = {"seen_again": next_seen_date, "next_amount_due": next_balance}
    return _keyed_rows_with_calendar(snapshots, calendar).withColumns(lead_cols)


def find_changed_records(snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return summonses that changed between consecutive runs, with the changed field names."""
    changed_fields = [when(~_field_unchanged(field), field) for field in TICKET_FIELDS]
    return (
        with_previous_values(snapshots, calendar)
        .filter(col("carried") & ~_all_fields_unchanged())
        .select(
            "report_date",
            KEY,
            concat_ws(",", *changed_fields).alias("changed_fields"),
            _amount_delta("amount_due").alias("amount_due_change"),
            _amount_delta("payment_amount").alias("payment_change"),
        )
    )


def build_summons_versions(snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per summons and span of consecutive unchanged runs.

    ``valid_from`` is the version's first run. ``valid_to`` is the run after its last, or null for
    a current version. A version is also closed when the summons is missing from a run.
    """
    lagged_df = with_previous_values(snapshots, calendar)
    cumulative_window = _summons_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    versions_df = (
        lagged_df.withColumn("starts", ~(col("carried") & _all_fields_unchanged()))
        .withColumn(
            "version_no", count_if("starts").over(cumulative_window).cast("int")
        )
        .groupBy(KEY, "version_no", *TICKET_FIELDS)
        .agg(
            F.min("report_date").alias("valid_from"),
            max_by("next_date", "run_no").alias("valid_to"),
        )
    )
    return versions_df.select(
        KEY, "version_no", "valid_from", "valid_to", *TICKET_FIELDS
    )


def classify_missing_keys(snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate each run's "resolved or missing" summonses and their last balances by ``reason``.

    ``returns`` means the summons reappears in a later run, so the pull was incomplete. ``settled``
    means nothing was due when it was last seen. ``open`` means it disappeared with a balance
    outstanding, which lowers the amount due without any payment.
    """
    reason = (
        when(col("seen_again").isNotNull(), "returns")
        .when(col("amount_due") <= 0, "settled")
        .otherwise("open")
    )
    return (
        with_next_balance(snapshots, calendar)
        .filter(col("next_date").isNotNull() & col("next_amount_due").isNull())
        .groupBy(col("next_date").alias("report_date"), reason.alias("reason"))
        .agg(count("*").alias("summonses"), F.sum("amount_due").alias("amount_due"))
    )


def compute_reporting_lag(
    records: DataFrame, calendar: DataFrame, by: Sequence[str] = ("issuing_agency",)
) -> DataFrame:
    """Compute the distribution of days from issue date to first appearance in a pull.

    ``share_seen`` is the cumulative share seen within ``lag_days``, which shows how long the latest
    days of a trend stay undercounted. Summonses from the first run are excluded because they may be
    of any age. Those with a null or future issue date are also excluded.
    """
    keyed_df = records.filter(col(KEY).isNotNull())
    first_seen_df = first_row(keyed_df, [KEY], ["report_date", *arrival_order(records)])
    lag_days = datediff("report_date", col("issue_date").cast("date"))
    window = Window.partitionBy(*by)
    cumulative_share = F.sum("summonses").over(window.orderBy("lag_days")) / F.sum(
        "summonses"
    ).over(window)
    return (
        with_calendar(first_seen_df, calendar)
        .filter((col("run_no") > 1) & (lag_days >= 0))
        .groupBy(*by, lag_days.alias("lag_days"))
        .agg(count("*").alias("summonses"))
        .withColumn("share_seen", cumulative_share)
    )


def upsert_latest_records(
    target: DataFrame, records: DataFrame, latest_pull: date | None
) -> DataFrame:
    """Upsert typed ``records`` into ``target`` by key, dropping rows with a null key.

    Keys must be unique in ``target``. Incoming records are deduplicated to the first occurrence in
    each key's latest pull and replace the stored rows. The incoming keys are broadcast if they are
    small enough, which avoids shuffling the target.
    """
    has_key = col(KEY).isNotNull()
    dedup_order = [desc("report_date"), *arrival_order(records)]
    in_latest_pull = report_date_in([latest_pull] if latest_pull else [])
    updates_df = checkpoint(
        first_row(records.filter(has_key), [KEY], dedup_order).select(
            *SNAPSHOT.names, in_latest_pull.alias("in_latest_pull")
        )
    )
    unmatched_df = target.filter(has_key).join(
        broadcast_if_small(updates_df.select(KEY)), KEY, "left_anti"
    )
    return updates_df.union(unmatched_df.select(*SNAPSHOT.names, lit(False)))


def _keyed_rows_with_calendar(snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    return with_calendar(snapshots.filter(col(KEY).isNotNull()), calendar)


def _summons_window() -> WindowSpec:
    return Window.partitionBy(KEY).orderBy("report_date")


def _field_unchanged(field: str) -> Column:
    return col(field).eqNullSafe(col(f"previous_{field}"))


def _all_fields_unchanged() -> Column:
    return reduce(operator.and_, map(_field_unchanged, TICKET_FIELDS))


def _amount_delta(field: str) -> Column:
    return col(field) - col(f"previous_{field}")
