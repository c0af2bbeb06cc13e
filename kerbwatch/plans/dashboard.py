"""Dashboard data, as tables small enough for a front end to load in full."""

from functools import partial

from pyspark.sql import DataFrame

from kerbwatch.operators import facets, rankings
from kerbwatch.operators.anomalies import get_recent_anomalies
from kerbwatch.operators.trends import pivot_series
from kerbwatch.runtime import checkpoint, run_concurrently
from kerbwatch.storage.store import ReportStore
from kerbwatch.storage.tables import Table

TOP_TABLE_ROWS = 10


def build_dashboard_panels(
    store: ReportStore, selections: DataFrame, snapshot: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the panels, keyed by name, for ``snapshot`` (default: the store's latest).

    Selections filter the overview cards, top-N tables and preview. The filter lists, trends and
    anomalies are never filtered. Missing tables are treated as empty.
    """
    if snapshot is None:
        snapshot = store.latest_snapshot.read()

    def apply_selections() -> list[DataFrame]:
        filtered_snapshot = facets.prefilter_by_selections(snapshot, selections)
        return run_concurrently(
            store.spark,
            lambda: checkpoint(
                facets.aggregate_by_selection(filtered_snapshot, selections)
            ),
            lambda: facets.build_snapshot_preview(filtered_snapshot, selections),
        )

    (selection_totals, preview), filter_lists = run_concurrently(
        store.spark, apply_selections, lambda: facets.get_facet_values(snapshot)
    )
    by = ["selection_id"]
    results = {name: table.read() for name, table in store.results.items()}
    violation_series = results["violation_time_series"]
    agency_series = results["agency_daily_trend"]
    return {
        "overview": facets.build_overview_cards(selection_totals, selections),
        "filter_lists": filter_lists,
        "top_violations": rankings.top_violations(selection_totals, TOP_TABLE_ROWS, by),
        "top_counties": rankings.top_counties(selection_totals, TOP_TABLE_ROWS, by),
        "preview": preview,
        "daily_trend": results["daily_issue_trend"],
        "weekday_trend": results["weekday_trend"],
        "hourly_trend": results["hourly_issue_trend"],
        "violation_matrix": pivot_series(violation_series, "violation", "violation"),
        "agency_matrix": pivot_series(agency_series, "issuing_agency", "agency"),
        "anomalies": get_recent_anomalies(results["daily_metric_anomalies"]),
    }


def refresh_dashboard(
    store: ReportStore, selections: DataFrame, snapshot: DataFrame | None = None
) -> dict[str, Table]:
    """Write :func:`build_dashboard_panels` to the store's ``dashboard/`` and return the tables."""
    panels = build_dashboard_panels(store, selections, snapshot)
    tables = {
        name: Table(store.spark, f"{store.root}/dashboard/{name}", panel.schema)
        for name, panel in panels.items()
    }
    run_concurrently(
        store.spark, *(partial(tables[name].overwrite, panels[name]) for name in panels)
    )
    return tables
