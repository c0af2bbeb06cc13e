"""Build the daily Markdown report, its status note and its chart data.

Every section is a top-N table or a series per weekday or month, so the report stays a few pages
long regardless of snapshot size. The text is rendered with Spark expressions, so the number of
Spark jobs does not depend on the number of report dates.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from kerbwatch.operators import markdown, rankings, trends
from kerbwatch.operators.alerts import alert_line, alert_rows
from kerbwatch.operators.anomalies import (
    get_anomalies_as_of,
    limit_anomalies_per_date,
    detect_metric_anomalies,
)
from kerbwatch.operators.comparison import rank_top_movers
from kerbwatch.operators.quality import format_failed_checks
from kerbwatch.operators.runs import (
    build_calendar_from_dates,
    report_date_in,
    collect_report_dates,
)
from kerbwatch.operators.tallies import aggregate_tickets
from kerbwatch.operators.totals import camera_split
from kerbwatch.plans.findings import RunFindings
from kerbwatch.runtime import checkpoint, run_concurrently
from kerbwatch.schemas import DIMENSION_FIELDS
from kerbwatch.settings import AnomalyRule
from kerbwatch.storage.reports import ReportBatch
from kerbwatch.storage.store import ReportStore

SECTION_TITLES = (
    "Summary",
    "Top violation types",
    "Top counties by amount due",
    "County breakdown",
    "Agency breakdown",
    "Recent issue days",
    "Weekday pattern",
    "Monthly trend",
    "Recent anomalies",
    "Biggest changes",
    "Quality checks",
    "Alerts",
    "Quality note",
)
_NO_DATA = "_No data._"
_PER_RUN = ("report_date",)

# Display labels for the summary metrics, in report order.
_METRIC_LABELS = {
    "total_records_pulled": "Records pulled",
    "new_records_pulled": "New since the previous run",
    "total_open_amount_due": "Open amount due",
    "total_fine_amount": "Fines",
    "total_penalty_amount": "Penalties",
    "total_interest_amount": "Interest",
    "total_payment_amount": "Payments",
    "total_camera_violations": "Camera tickets",
    "total_non_camera_parking_violations": "Other parking tickets",
    "previous_record_count": "Records in the previous run",
    "previous_open_amount_due": "Open amount due in the previous run",
    "resolved_or_missing_since_yesterday": "Resolved or missing since the previous run",
    "net_record_change": "Net change in records",
    "open_amount_due_change": "Change in open amount due",
    "checks_passed": "Quality checks passed",
    "checks_failed": "Quality checks failed",
}
_STATUS_METRICS = (
    "total_records_pulled",
    "total_open_amount_due",
    "new_records_pulled",
    "net_record_change",
    "checks_passed",
    "checks_failed",
)


def publish_pending_reports(
    store: ReportStore, rule: AnomalyRule = AnomalyRule()
) -> list[date]:
    """Publish missing or stale reports for finished runs and return their dates.

    Snapshots are read only for reports that are missing or whose run was reprocessed. A later
    report is republished only if its anomalies have changed, and keeps its other sections.
    """
    finished_dates = store.finished_dates()
    if not (pending_dates := store.reports.due(finished_dates)):
        return []
    later_dates = sorted(
        {day for day in finished_dates if day > pending_dates[0]} - set(pending_dates)
    )
    return publish_reports(
        store, RunFindings.from_store(store, pending_dates), rule, later_dates
    )


def publish_reports(
    store: ReportStore,
    findings: RunFindings,
    rule: AnomalyRule = AnomalyRule(),
    later_dates: Sequence[date] = (),
) -> list[date]:
    """Publish the report, status note and chart data for each run in ``findings``.

    Stored reports for ``later_dates`` are also revised if their anomalies have changed. Each
    section row holds its entry count, the entry names joined by ``|``, its ``body`` and, for a
    ranking or trend, the total ticket count and amount due of its entries. Returns the published
    dates.
    """
    dimension_totals, daily_totals, anomalies = run_concurrently(
        store.spark,
        lambda: checkpoint(
            aggregate_tickets(findings.snapshots, *_PER_RUN, *DIMENSION_FIELDS)
        ),
        lambda: checkpoint(
            aggregate_tickets(
                _filter_to_run_dates(findings.snapshots, findings),
                *_PER_RUN,
                "issue_day",
            )
        ),
        lambda: checkpoint(detect_metric_anomalies(findings.history, rule)),
    )
    summary = findings.summary
    current_totals = _filter_to_run_dates(dimension_totals, findings)
    sections_by_title = (
        _build_summary_sections(summary)
        | _build_table_sections(findings, dimension_totals, daily_totals)
        | _build_anomaly_section(summary, anomalies)
    )
    sections = markdown.number_sections(summary, sections_by_title, SECTION_TITLES)
    revised_dates = []
    if later_dates:
        revised_dates, revised_sections = _refresh_anomaly_sections(
            store, later_dates, anomalies
        )
        sections = sections.union(revised_sections)
        summary = summary.unionByName(
            store.finished_runs.read().filter(report_date_in(revised_dates))
        )
    sections = checkpoint(sections)
    title = concat(lit("Parking and camera tickets: report of "), "report_date")
    documents = {
        "report": markdown.render_documents(sections, title),
        "status": build_status_note(summary, anomalies),
    }
    charts = {
        "bar_charts": rankings.compute_chart_rankings(current_totals, _PER_RUN),
        "camera_split": camera_split(current_totals, _PER_RUN),
    }
    latest_run_date = max([*store.finished_dates(), *findings.dates])
    store.reports.publish(
        ReportBatch(findings.dates, revised_dates, sections, documents, charts),
        latest_run_date,
    )
    return sorted([*findings.dates, *revised_dates])


def build_status_note(summary: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Build a short status page note per run with key metrics, anomalies and failed checks."""
    anomaly_line = struct(
        "position", format_string("- [%s] %s", "severity", "reason").alias("line")
    )
    anomaly_lines = (
        limit_anomalies_per_date(anomalies)
        .groupBy("report_date", "anomaly_count")
        .agg(sort_array(collect_list(anomaly_line))["line"].alias("findings"))
    )
    note = concat_ws(
        "\n",
        *(
            markdown.format_metric_item(summary, metric, _METRIC_LABELS[metric])
            for metric in _STATUS_METRICS
        ),
        format_string("- Anomalies: %d", zeroifnull("anomaly_count")),
        "findings",
        format_failed_checks("- [FAIL] %s: %s"),
    )
    return summary.join(anomaly_lines, "report_date", "left").select(
        "report_date", note.alias("note")
    )


def _filter_to_run_dates(df: DataFrame, findings: RunFindings) -> DataFrame:
    return df.filter(report_date_in(findings.dates))


def _build_summary_sections(summary: DataFrame) -> dict[str, markdown.Section]:
    """Build the sections that depend only on the summary."""
    items = array(
        *(
            markdown.format_metric_item(summary, metric, label)
            for metric, label in _METRIC_LABELS.items()
        )
    )
    exploded_items = posexplode(map_from_arrays(lit(list(_METRIC_LABELS)), items))
    metrics = summary.select(
        "report_date", exploded_items.alias("position", "figure", "item")
    )
    all_passed = col("checks_failed") == 0
    quality_statuses = summary.withColumn(
        "verdict", when(all_passed, "PASS").otherwise("FAIL")
    )
    note = when(all_passed, "All quality checks passed.").otherwise(
        "At least one quality check failed. Read its details before passing these figures on."
    )
    checks = summary.select("report_date", inline("checks"))
    alerts = alert_rows(summary)
    return {
        "Summary": markdown.render_lines(
            metrics, col("item"), "position", "figure", _NO_DATA
        ),
        "Quality checks": markdown.table(checks, "check_name", _NO_DATA),
        "Alerts": markdown.render_lines(
            alerts, alert_line(), "rule_no", "alert_type", "_No alerts._"
        ),
        "Quality note": markdown.render_lines(
            quality_statuses, note, "verdict", "verdict", _NO_DATA
        ),
    }


def _build_table_sections(
    findings: RunFindings, dimension_totals: DataFrame, daily_totals: DataFrame
) -> dict[str, markdown.Section]:
    """Build the ranking and trend sections from the aggregates by dimension and by issue day."""
    current_totals = _filter_to_run_dates(dimension_totals, findings)
    table = partial(markdown.table, if_empty=_NO_DATA)
    top_movers = rank_top_movers(
        dimension_totals,
        build_calendar_from_dates(dimension_totals.sparkSession, findings.compared),
    )
    return {
        "Top violation types": table(
            rankings.top_violations(current_totals, by=_PER_RUN), "violation"
        ),
        "Top counties by amount due": table(
            rankings.top_counties(current_totals, by=_PER_RUN), "county"
        ),
        "County breakdown": table(
            rankings.top_counties(current_totals, 10, _PER_RUN), "county"
        ),
        "Agency breakdown": table(
            rankings.top_agencies(current_totals, by=_PER_RUN), "issuing_agency"
        ),
        "Recent issue days": table(
            trends.recent_daily_trend(daily_totals, by=_PER_RUN), "issue_day"
        ),
        "Weekday pattern": table(
            trends.weekday_trend(daily_totals, _PER_RUN), "weekday"
        ),
        "Monthly trend": table(
            trends.monthly_trend(daily_totals, _PER_RUN), "issue_month"
        ),
        "Biggest changes": table(
            _filter_to_run_dates(top_movers, findings), "violation"
        ),
    }


def _build_anomaly_section(
    runs: DataFrame, anomalies: DataFrame
) -> dict[str, markdown.Section]:
    recent_anomalies = get_anomalies_as_of(anomalies, runs)
    return {
        "Recent anomalies": markdown.table(
            recent_anomalies, "metric", "_No anomalies._"
        )
    }


def _refresh_anomaly_sections(
    store: ReportStore, dates: Sequence[date], anomalies: DataFrame
) -> tuple[list[date], DataFrame]:
    """Return the ``dates`` whose stored anomaly section is stale, and their updated sections."""
    runs = build_calendar_from_dates(store.spark, dates)
    stored_sections = store.reports.sections(dates)
    anomaly_sections = markdown.number_sections(
        runs, _build_anomaly_section(runs, anomalies), SECTION_TITLES
    )
    changed_sections = checkpoint(anomaly_sections.subtract(stored_sections))
    revised_dates = collect_report_dates(changed_sections)
    unchanged_sections = stored_sections.filter(report_date_in(revised_dates)).join(
        changed_sections, ["report_date", "section_no"], "left_anti"
    )
    return revised_dates, changed_sections.unionByName(unchanged_sections)
