"""Every ready-made query that has SQL beside it gives what DuckDB gives for that SQL."""

import pytest

from kerbwatch.queries import (
    alerts,
    alerts_sql,
    anomalies,
    anomalies_sql,
    cleaning,
    cleaning_sql,
    comparison,
    comparison_sql,
    dashboard,
    dashboard_sql,
    estimates,
    estimates_sql,
    jobs,
    jobs_sql,
    quality,
    quality_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
    totals,
    totals_sql,
    trends,
    trends_sql,
)
from kerbwatch.runtime import run_concurrently
from tests.support import assert_matches_sql, rows

REFERENCE_SQL = {
    jobs.daily_run: jobs_sql.FULL_RUN_OUTCOME,
    jobs.bounded_run: jobs_sql.BOUNDED_RUN_OUTCOME,
    jobs.filtered_run: jobs_sql.FILTERED_RUN_OUTCOME,
    jobs.offline_file_run: jobs_sql.FILE_RUN_SUMMARIES,
    jobs.paged_api_run: jobs_sql.PAGED_RUN_TOTALS,
    jobs.backfill: jobs_sql.BACKFILLED_HISTORY,
    jobs.replay_runs: comparison_sql.RUN_SUMMARY,
    jobs.status_note: jobs_sql.STATUS_NOTE,
    storage.write_raw_archive: storage_sql.ARCHIVED_RECORDS,
    storage.write_snapshot: storage_sql.SNAPSHOT_COPIES,
    storage.write_by_issue_day: storage_sql.ISSUE_DAY_HISTORY,
    storage.write_result_tables: storage_sql.RESULT_TABLE_SIZES,
    storage.upsert_run_metrics: storage_sql.UPSERTED_RUN_METRICS,
    storage.merge_current_state: storage_sql.CURRENT_STATE,
    cleaning.clean_snapshot: cleaning_sql.CLEAN_SNAPSHOT,
    cleaning.normalize_fields: cleaning_sql.NORMALIZED_FIELDS,
    cleaning.coerce_amounts: cleaning_sql.COERCED_AMOUNTS,
    cleaning.parse_issue_date: cleaning_sql.PARSED_ISSUE_DATES,
    cleaning.duplicate_audit: cleaning_sql.DROPPED_DUPLICATES,
    cleaning.filter_open: cleaning_sql.OPEN_RECORDS,
    cleaning.filter_camera: cleaning_sql.CAMERA_RECORDS,
    cleaning.filter_issue_range: cleaning_sql.RECORDS_IN_RANGE,
    cleaning.filter_combined: cleaning_sql.OPEN_CAMERA_RECORDS_IN_RANGE,
    quality.quality_checks: quality_sql.QUALITY_CHECKS,
    quality.failed_checks: quality_sql.FAILED_CHECKS,
    quality.quality_verdict: quality_sql.QUALITY_VERDICT,
    quality.raw_quality_profile: quality_sql.RAW_QUALITY_PROFILE,
    quality.payload_schema_drift: quality_sql.PAYLOAD_FIELD_COUNTS,
    quality.unreconciled_balances: quality_sql.UNRECONCILED_BALANCES,
    quality.name_variants: quality_sql.NAME_VARIANTS,
    totals.kpis: totals_sql.KPIS,
    totals.run_metrics: totals_sql.RUN_METRICS,
    totals.camera_split: totals_sql.CAMERA_SPLIT,
    totals.kpi_cube: totals_sql.KPI_CUBE,
    totals.open_balance_aging: totals_sql.OPEN_BALANCE_AGING,
    totals.top_violations: totals_sql.TOP_VIOLATIONS,
    totals.top_counties: totals_sql.TOP_COUNTIES,
    totals.county_breakdown: totals_sql.COUNTY_BREAKDOWN,
    totals.agency_breakdown: totals_sql.AGENCY_BREAKDOWN,
    totals.chart_rankings: totals_sql.CHART_RANKINGS,
    trends.daily_trend: trends_sql.DAILY_TREND,
    trends.weekday_trend: trends_sql.WEEKDAY_TREND,
    trends.monthly_trend: trends_sql.MONTHLY_TREND,
    trends.hourly_trend: trends_sql.HOURLY_TREND,
    trends.rolling_daily_metrics: trends_sql.ROLLING_DAILY_METRICS,
    trends.recent_daily_trend: trends_sql.RECENT_DAILY_TREND,
    trends.violation_time_series: trends_sql.VIOLATION_TIME_SERIES,
    trends.agency_daily_trend: trends_sql.AGENCY_DAILY_TREND,
    trends.violation_pivot: trends_sql.VIOLATION_MATRIX,
    trends.agency_pivot: trends_sql.AGENCY_MATRIX,
    dashboard.facet_values: dashboard_sql.FACET_VALUES,
    dashboard.filter_facets: dashboard_sql.SELECTED_TICKETS,
    dashboard.filtered_top_violations: dashboard_sql.SELECTED_TOP_VIOLATIONS,
    dashboard.filtered_top_counties: dashboard_sql.SELECTED_TOP_COUNTIES,
    dashboard.snapshot_preview: dashboard_sql.SNAPSHOT_PREVIEW,
    dashboard.dashboard_refresh: dashboard_sql.OVERVIEW_CARDS,
    comparison.new_keys: comparison_sql.NEW_KEYS,
    comparison.missing_keys: comparison_sql.MISSING_KEYS,
    comparison.snapshot_diff: comparison_sql.SNAPSHOT_DIFF,
    comparison.run_summary: comparison_sql.RUN_SUMMARY,
    comparison.group_changes: comparison_sql.GROUP_CHANGES,
    comparison.biggest_movers: comparison_sql.BIGGEST_MOVERS,
    comparison.trend_restatements: comparison_sql.TREND_RESTATEMENTS,
    comparison.changed_records: comparison_sql.CHANGED_RECORDS,
    comparison.amount_due_bridge: comparison_sql.AMOUNT_DUE_BRIDGE,
    comparison.summons_versions: comparison_sql.SUMMONS_VERSIONS,
    comparison.missing_key_reasons: comparison_sql.MISSING_KEY_REASONS,
    comparison.reporting_lag: comparison_sql.REPORTING_LAG,
    anomalies.metric_baselines: anomalies_sql.METRIC_BASELINES,
    anomalies.metric_anomalies: anomalies_sql.METRIC_ANOMALIES,
    anomalies.recent_anomalies: anomalies_sql.RECENT_ANOMALIES,
    anomalies.current_anomalies: anomalies_sql.CURRENT_ANOMALIES,
    anomalies.segment_anomalies: anomalies_sql.SEGMENT_ANOMALIES,
    anomalies.seasonal_anomalies: anomalies_sql.SEASONAL_ANOMALIES,
    alerts.change_alerts: alerts_sql.CHANGE_ALERTS,
    alerts.alert_digest: alerts_sql.ALERT_DIGEST,
    alerts.alert_backtest: alerts_sql.ALERT_BACKTEST,
    alerts.append_alert_log: alerts_sql.APPENDED_ALERT_LOG,
    streams.incremental_runs: comparison_sql.RUN_SUMMARY,
    streams.stream_payload_ingest: streams_sql.FILE_STATUS,
    streams.stream_clean_snapshots: streams_sql.ALL_DAILY_SNAPSHOTS,
    streams.stream_daily_trend: trends_sql.DAILY_TREND,
    streams.stream_change_alerts: alerts_sql.CHANGE_ALERTS,
    streams.stream_metric_anomalies: streams_sql.DAILY_PULL_ANOMALIES,
    estimates.daily_volume_forecast: estimates_sql.DAILY_VOLUME_FORECAST,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_on_sample_and_awkward_tables(spark, data_dir, awkward_dir, query):
    def check(folder):
        assert_matches_sql(query(spark, folder), REFERENCE_SQL[query], folder)

    run_concurrently(
        spark,
        lambda: check(data_dir),
        lambda: check(awkward_dir),
    )
