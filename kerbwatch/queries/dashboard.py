"""Dashboard queries over the stored snapshot, evaluated for each user filter selection."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import facets, rankings
from kerbwatch.plans.dashboard import TOP_TABLE_ROWS, refresh_dashboard
from kerbwatch.queries.inputs import (
    DataFolder,
    create_empty_store,
    cast_decimals_to_double,
)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation and county names available as dashboard filters."""
    return facets.get_facet_values(DataFolder(spark, data_dir).table("stored_snapshot"))


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets that match each selection."""
    return cast_decimals_to_double(
        facets.match_selections(*_load_snapshot_and_selections(spark, data_dir))
    )


def filtered_top_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 violation types by ticket count for each selection."""
    selection_totals = facets.aggregate_by_selection(
        *_load_snapshot_and_selections(spark, data_dir)
    )
    ranked_df = rankings.top_violations(
        selection_totals, TOP_TABLE_ROWS, ["selection_id"]
    )
    return cast_decimals_to_double(ranked_df.drop("rank"))


def filtered_top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 counties by amount due for each selection."""
    selection_totals = facets.aggregate_by_selection(
        *_load_snapshot_and_selections(spark, data_dir)
    )
    ranked_df = rankings.top_counties(
        selection_totals, TOP_TABLE_ROWS, ["selection_id"]
    )
    return cast_decimals_to_double(ranked_df.drop("rank"))


def snapshot_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most recently issued tickets for each selection."""
    return cast_decimals_to_double(
        facets.build_snapshot_preview(*_load_snapshot_and_selections(spark, data_dir))
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard panels and return the overview cards for each selection."""
    snapshot, selections = _load_snapshot_and_selections(spark, data_dir)
    panels = refresh_dashboard(
        create_empty_store(spark, "dashboard"), selections, snapshot
    )
    return cast_decimals_to_double(panels["overview"].read())


def _load_snapshot_and_selections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = DataFolder(spark, data_dir)
    return data.table("stored_snapshot"), data.table("facet_selections")
