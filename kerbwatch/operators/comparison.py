"""Compare each run with the previous run.

Each row is emitted twice: as *current* in its own run and as *previous* in the next. A single
aggregation then compares all consecutive runs, avoiding a self-join or a loop over dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    min_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from kerbwatch.operators.cleaning import arrival_order
from kerbwatch.operators.ordering import top_rows
from kerbwatch.operators.runs import previous_run_value, with_calendar
from kerbwatch.operators.tallies import as_dated_aggregate, aggregate_tickets
from kerbwatch.schemas import COMPARISON, KEY, MONEY_TOTAL


def flag_key_presence(records: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return ``in_current`` and ``in_previous`` flags for each run and non-null key.

    Duplicate keys do not affect the result, so typed records need not be deduplicated first.
    """
    keys = records.select("report_date", KEY).filter(col(KEY).isNotNull())
    return (
        _explode_current_and_previous(keys, calendar)
        .groupBy("report_date", KEY)
        .agg(
            bool_or("is_current").alias("in_current"),
            bool_or(~col("is_current")).alias("in_previous"),
        )
    )


def find_new_keys(records: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the summons keys present in each run but absent from the previous run."""
    return (
        flag_key_presence(records, calendar)
        .filter(~col("in_previous"))
        .select("report_date", KEY)
    )


def find_missing_keys(records: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the summons keys missing since the previous run (resolved or lost by the source)."""
    return (
        flag_key_presence(records, calendar)
        .filter(~col("in_current"))
        .select("report_date", KEY)
    )


def compute_key_churn(records: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count ``new_keys`` and ``missing_keys`` per run."""
    return (
        flag_key_presence(records, calendar)
        .groupBy("report_date")
        .agg(
            count_if(~col("in_previous")).alias("new_keys"),
            count_if(~col("in_current")).alias("missing_keys"),
        )
    )


def pair_balances(records: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the snapshot balances ``due`` and ``previous_due`` per run and key; null if absent.

    Each balance comes from the earliest ingested row of the typed ``records``, so a single hash
    aggregation both deduplicates the records and pairs the runs.
    """
    order = arrival_order(records)
    sort_key = struct(*order) if len(order) > 1 else col(*order)

    def get_first_balance(condition: Column) -> Column:
        return min_by("amount_due", when(condition, sort_key))

    return (
        _explode_current_and_previous(
            records.select("report_date", KEY, "amount_due", *order), calendar
        )
        .groupBy("report_date", KEY)
        .agg(
            get_first_balance(col("is_current")).alias("due"),
            get_first_balance(~col("is_current")).alias("previous_due"),
        )
    )


def diff_snapshots(records: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each run's new and missing summons counts and changes in row count and amount due."""
    totals = (
        pair_balances(records, calendar)
        .groupBy("report_date")
        .agg(
            count("due").alias("total_records_pulled"),
            _sum_or_zero(col("due")).alias("total_open_amount_due"),
            count_if(_has_key_and_null_balance("previous_due")).alias("new_keys"),
            count_if(_has_key_and_null_balance("due")).alias("missing_keys"),
        )
    )
    return with_comparison(totals).select("report_date", *COMPARISON.names)


def with_comparison(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the six comparison columns to each run's totals and :func:`compute_key_churn` counts."""
    row_count = col("total_records_pulled")
    due = col("total_open_amount_due")
    previous_count = previous_run_value("total_records_pulled", by)
    previous_due = previous_run_value("total_open_amount_due", by)
    # If the previous snapshot is empty, every row is new, including the null-key row.
    new_count = when(previous_count == 0, row_count).otherwise(zeroifnull("new_keys"))
    return totals.withColumns(
        {
            "new_records_pulled": new_count,
            "resolved_or_missing_since_yesterday": zeroifnull("missing_keys").cast(
                "long"
            ),
            "net_record_change": row_count - previous_count,
            "previous_record_count": previous_count,
            "previous_open_amount_due": previous_due,
            "open_amount_due_change": (due - previous_due).cast(MONEY_TOTAL),
        }
    )


def compute_amount_due_bridge(records: DataFrame, calendar: DataFrame) -> DataFrame:
    """Break down each run's change in amount due.

    ``current_due`` equals ``previous_due + new_due - missing_due + increased_by - decreased_by +
    keyless_change``, to the cent.
    """
    due = col("due")
    previous_due = col("previous_due")
    has_key = col(KEY).isNotNull()
    change = zeroifnull(due) - zeroifnull(previous_due)
    return (
        pair_balances(records, calendar)
        .groupBy("report_date")
        .agg(
            _sum_or_zero(previous_due).alias("previous_due"),
            _sum_or_zero(when(_has_key_and_null_balance("previous_due"), due)).alias(
                "new_due"
            ),
            _sum_or_zero(when(_has_key_and_null_balance("due"), previous_due)).alias(
                "missing_due"
            ),
            _sum_or_zero(when(has_key & (due > previous_due), change)).alias(
                "increased_by"
            ),
            _sum_or_zero(when(has_key & (due < previous_due), -change)).alias(
                "decreased_by"
            ),
            _sum_or_zero(when(~has_key, change)).alias("keyless_change"),
            _sum_or_zero(due).alias("current_due"),
        )
    )


def compute_group_changes(
    tickets: DataFrame, calendar: DataFrame, dimension: str = "violation"
) -> DataFrame:
    """Compare ticket count and amount due with the previous run for each ``dimension`` value.

    A value missing from either run counts as 0 in that run.
    """

    def sum_if(condition: Column, measure: str) -> Column:
        return _sum_or_zero(when(condition, col(measure)))

    is_current = col("is_current")
    return (
        _explode_current_and_previous(
            aggregate_tickets(tickets, "report_date", dimension), calendar
        )
        .groupBy("report_date", dimension)
        .agg(
            sum_if(is_current, "violations_count").alias("current_count"),
            sum_if(is_current, "amount_due")
            .cast(MONEY_TOTAL)
            .alias("current_amount_due"),
            sum_if(~is_current, "violations_count").alias("previous_count"),
            sum_if(~is_current, "amount_due")
            .cast(MONEY_TOTAL)
            .alias("previous_amount_due"),
        )
        .withColumns(
            {
                "count_change": col("current_count") - col("previous_count"),
                "amount_due_change": col("current_amount_due")
                - col("previous_amount_due"),
            }
        )
    )


def rank_top_movers(
    tickets: DataFrame,
    calendar: DataFrame,
    dimension: str = "violation",
    limit: int = 10,
) -> DataFrame:
    """Return each run's top groups by absolute ticket count change. Increases win ties."""
    changes = compute_group_changes(tickets, calendar, dimension)
    order = [
        F.abs("count_change").desc(),
        desc("count_change"),
        desc("amount_due_change"),
    ]
    ranked = top_rows(changes, ["report_date"], [*order, dimension], limit)
    return ranked.select("report_date", "rank", *changes.columns[1:])


def find_trend_restatements(tickets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the issue days whose count or amount due changed in each run after the first."""
    changes = with_calendar(
        compute_group_changes(as_dated_aggregate(tickets), calendar, "issue_day"),
        calendar,
    )
    has_changed = (col("count_change") != 0) | (col("amount_due_change") != 0)
    return changes.filter(has_changed & (col("run_no") > 1)).select(
        "report_date",
        "issue_day",
        "previous_count",
        "current_count",
        "count_change",
        "amount_due_change",
    )


def _sum_or_zero(values: Column) -> Column:
    return zeroifnull(F.sum(values))


def _has_key_and_null_balance(balance_col: str) -> Column:
    return col(KEY).isNotNull() & col(balance_col).isNull()


def _explode_current_and_previous(df: DataFrame, calendar: DataFrame) -> DataFrame:
    exploded_dates = posexplode(array("report_date", "next_date")).alias(
        "side", "counted_on"
    )
    other_cols = [name for name in df.columns if name != "report_date"]
    return (
        with_calendar(df, calendar)
        .select(*other_cols, exploded_dates)
        .filter(col("counted_on").isNotNull())
        .select(
            *other_cols,
            col("counted_on").alias("report_date"),
            (col("side") == 0).alias("is_current"),
        )
    )
