"""Dashboard facet filters and the results shown for each user selection.

A *selection* holds a list of violations and a list of counties. A ticket must match both lists;
a null or empty list matches everything. Values are compared by exact equality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    asc_nulls_last,
    broadcast,
    col,
    create_map,
    desc_nulls_last,
    explode,
    explode_outer,
    inline,
    lit,
    struct,
    when,
)

from kerbwatch.operators import skew
from kerbwatch.operators.ordering import number_rows, top_rows_two_stage
from kerbwatch.operators.tallies import aggregate_tickets
from kerbwatch.schemas import KEY

FACETS = ("violation", "county")
PREVIEW_ROWS = 500

_MAX_PUSHDOWN_VALUES = 1000


def get_facet_values(tickets: DataFrame) -> DataFrame:
    """Return the distinct values of each facet, numbered in alphabetical order."""
    facet_values = (
        tickets.unpivot([], list(FACETS), "facet", "value").dropna().distinct()
    )
    numbered = number_rows(facet_values, ["facet"], ["value"])
    return numbered.select("facet", col("position").cast("int"), "value")


def filter_facets(
    tickets: DataFrame, violations: Sequence[str] = (), counties: Sequence[str] = ()
) -> DataFrame:
    """Filter ``tickets`` by one selection. Both predicates are pushed down to a Parquet scan."""
    for facet, values in zip(FACETS, (violations, counties)):
        if values:
            tickets = tickets.filter(col(facet).isin(*values))
    return tickets


def prefilter_by_selections(tickets: DataFrame, selections: DataFrame) -> DataFrame:
    """Push down a filter on ``tickets`` for each facet that all ``selections`` restrict.

    Rows matching any selection are retained. Filtering is skipped if there are too many values.
    """
    facet_map = create_map(lit("violation"), "violations", lit("county"), "counties")
    facet_values = (
        selections.select(explode(facet_map).alias("facet", "names"))
        .select("facet", explode_outer("names").alias("name"))
        .distinct()
        .take(_MAX_PUSHDOWN_VALUES + 1)
    )
    if len(facet_values) > _MAX_PUSHDOWN_VALUES:
        return tickets
    value_lists = (
        [value for key, value in facet_values if key == facet] for facet in FACETS
    )
    return filter_facets(
        tickets, *([] if None in values else values for values in value_lists)
    )


def match_selections(
    tickets: DataFrame,
    selections: DataFrame,
    broadcast_bytes: int = skew.BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return each row once per matching selection, with its ``selection_id``, in a single pass.

    To avoid a cross join, each selection is indexed by the values of its first restricted facet,
    or by "any" if unrestricted. Each row probes the index with its violation, its county and "any".
    The index is broadcast if its size is at most ``broadcast_bytes``. Otherwise the join is salted
    to handle skew, since all rows share the "any" join key and many share one violation.
    """
    index = _build_selection_index(selections)
    probes = [_facet_key(facet, col(facet)) for facet in FACETS] + [
        _facet_key("any", lit(""))
    ]
    exploded = tickets.select("*", inline(array(*probes)))
    join_keys = ["_facet", "_name"]
    if skew.fits_broadcast(index, broadcast_bytes):
        candidates = exploded.join(broadcast(index), join_keys)
    else:
        num_buckets = skew.get_shuffle_partitions(tickets)
        candidates = exploded.withColumn(
            "_salt", skew.salt(tickets.columns, num_buckets)
        ).join(
            index.withColumn("_salt", skew.explode_salts(num_buckets)).hint("merge"),
            [*join_keys, "_salt"],
        )
    county_matches = col("_counties").isNull() | array_contains(
        "_counties", col("county")
    )
    return candidates.filter(county_matches).select("selection_id", *tickets.columns)


def aggregate_by_selection(tickets: DataFrame, selections: DataFrame) -> DataFrame:
    """Aggregate by selection, violation and county for the overview cards and both top-N tables.

    Tickets are aggregated before the join, so additional selections need no extra ticket scans.
    """
    return match_selections(aggregate_tickets(tickets, *FACETS), selections)


def build_overview_cards(aggregates: DataFrame, selections: DataFrame) -> DataFrame:
    """Sum records, amount due and camera tickets from :func:`aggregate_by_selection`.

    Selections with no matching tickets are zero-filled.
    """
    cards = aggregate_tickets(aggregates, "selection_id").select(
        "selection_id",
        col("records").alias("total_records"),
        col("amount_due").alias("open_amount_due"),
        col("camera_records").alias("camera_violations"),
    )
    return (
        selections.select("selection_id").join(cards, "selection_id", "left").fillna(0)
    )


def build_snapshot_preview(
    snapshot: DataFrame, selections: DataFrame, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the ``rows`` most recently issued tickets per selection, numbered in ``position``."""
    # Null-key rows can still tie; sort by the remaining columns to keep refreshes deterministic.
    tiebreak_cols = [
        name for name in snapshot.columns if name not in ("issue_date", KEY)
    ]
    order = [desc_nulls_last("issue_date"), asc_nulls_last(KEY), *tiebreak_cols]
    matches = match_selections(snapshot, selections)
    latest = top_rows_two_stage(matches, ["selection_id"], order, rows, "position")
    return latest.select("selection_id", "position", *snapshot.columns)


def _facet_key(facet: str, value: Column) -> Column:
    return struct(lit(facet).alias("_facet"), value.alias("_name"))


def _build_selection_index(selections: DataFrame) -> DataFrame:
    """Build one row per selection and join key. ``_counties`` holds the post-join county filter."""
    has_violations = array_size("violations") > 0
    has_counties = array_size("counties") > 0
    facet = (
        when(has_violations, "violation").when(has_counties, "county").otherwise("any")
    )
    values = when(has_violations, col("violations")).when(has_counties, col("counties"))
    return selections.select(
        "selection_id",
        facet.alias("_facet"),
        explode(array_distinct(values.otherwise(lit([""])))).alias("_name"),
        when(has_violations & has_counties, col("counties")).alias("_counties"),
    )
