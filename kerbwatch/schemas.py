"""Column names and schemas for all input and output tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "summons_number"
DIMENSION_FIELDS = ("violation", "county", "issuing_agency")
AMOUNT_FIELDS = (
    "fine_amount",
    "penalty_amount",
    "interest_amount",
    "payment_amount",
    "amount_due",
)
TICKET_FIELDS = ("issue_date", "violation", *AMOUNT_FIELDS, "county", "issuing_agency")
REQUIRED_FIELDS = (KEY, *TICKET_FIELDS)
RUN_METRIC_NAMES = ("records", "total_amount_due", "camera_records")

# Monetary amounts are always decimals, so that sums do not depend on how rows are partitioned.
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
TEXT = StringType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas`` followed by ``columns``."""
    fields = [field for schema in schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Inputs

RAW_TICKET = build_schema(**dict.fromkeys(REQUIRED_FIELDS, TEXT))
RAW_RECORD = build_schema(
    RAW_TICKET,
    plate=TEXT,
    reduction_amount=TEXT,
    hearing_note=TEXT,
    summons_image=build_schema(url=TEXT, caption=TEXT),
)
PULL = build_schema(build_schema(ingest_seq=LONG), RAW_RECORD)
DATED_PULLS = build_schema(build_schema(ingest_seq=LONG, report_date=DATE), RAW_RECORD)
PAYLOAD_FILES = build_schema(
    file_id=LONG, report_date=DATE, file_name=TEXT, payload_text=TEXT
)
PAGE_LOG = build_schema(
    request_id=LONG,
    pull_id=LONG,
    report_date=DATE,
    page_offset=LONG,
    http_status=INT,
    response_body=TEXT,
)
SNAPSHOT_LINES = build_schema(line_id=LONG, file_name=TEXT, csv_line=TEXT)
RUN_HISTORY_TEXT = build_schema(
    line_no=LONG, report_date=TEXT, **dict.fromkeys(RUN_METRIC_NAMES, TEXT)
)
SELECTIONS = build_schema(
    selection_id=LONG, violations=ArrayType(TEXT), counties=ArrayType(TEXT)
)

# Input validation results

INVALID_FILES = build_schema(file_id=LONG, report_date=DATE, file_name=TEXT, error=TEXT)
REJECTED_LINES = build_schema(SNAPSHOT_LINES, error=TEXT)
PULL_OUTCOMES = build_schema(
    pull_id=LONG,
    report_date=DATE,
    status=TEXT,
    pages_read=LONG,
    raw_records=LONG,
    last_offset=LONG,
    error=TEXT,
)

# Tickets

SNAPSHOT = build_schema(
    summons_number=TEXT,
    issue_date=TimestampNTZType(),
    violation=TEXT,
    **dict.fromkeys(AMOUNT_FIELDS, MONEY),
    county=TEXT,
    issuing_agency=TEXT,
    is_camera_violation=BOOLEAN,
    report_date=DATE,
)
ISSUE_DAY_HISTORY = build_schema(build_schema(issue_day=DATE), SNAPSHOT)
CURRENT_STATE = build_schema(SNAPSHOT, in_latest_pull=BOOLEAN)

# Runs

KPIS = build_schema(
    total_records_pulled=LONG,
    total_open_amount_due=MONEY_TOTAL,
    total_fine_amount=MONEY_TOTAL,
    total_penalty_amount=MONEY_TOTAL,
    total_interest_amount=MONEY_TOTAL,
    total_payment_amount=MONEY_TOTAL,
    total_camera_violations=LONG,
    total_non_camera_parking_violations=LONG,
)
COMPARISON = build_schema(
    new_records_pulled=LONG,
    resolved_or_missing_since_yesterday=LONG,
    net_record_change=LONG,
    previous_record_count=LONG,
    previous_open_amount_due=MONEY_TOTAL,
    open_amount_due_change=MONEY_TOTAL,
)
SUMMARY = build_schema(
    build_schema(report_date=DATE),
    KPIS,
    COMPARISON,
    checks_passed=LONG,
    checks_failed=LONG,
)
CHECK = build_schema(check_no=INT, check_name=TEXT, result=TEXT, details=TEXT)
ALERT = build_schema(rule_no=INT, alert_type=TEXT, severity=TEXT, message=TEXT)
FINISHED_RUNS = build_schema(SUMMARY, checks=ArrayType(CHECK), alerts=ArrayType(ALERT))
RUN_METRICS = build_schema(
    report_date=DATE, records=LONG, total_amount_due=MONEY_TOTAL, camera_records=LONG
)
ANOMALY_SCORE = build_schema(
    value=DOUBLE,
    baseline_mean=DOUBLE,
    baseline_std=DOUBLE,
    z_score=DOUBLE,
    pct_change=DOUBLE,
)
ANOMALIES = build_schema(
    build_schema(report_date=DATE, metric=TEXT),
    ANOMALY_SCORE,
    severity=TEXT,
    reason=TEXT,
)
ALERTS = build_schema(build_schema(report_date=DATE), ALERT)
ALERT_LOG = build_schema(
    timestamp_utc=TEXT, report_date=DATE, alert_type=TEXT, severity=TEXT, message=TEXT
)

# Published result tables

_VOLUME_METRICS = build_schema(violations_count=LONG, amount_due=MONEY_TOTAL)
DAILY_TREND = build_schema(
    build_schema(issue_day=DATE), _VOLUME_METRICS, payments=MONEY_TOTAL
)
RESULT_TABLES = {
    "latest_summary": SUMMARY,
    "daily_issue_trend": DAILY_TREND,
    "weekday_trend": build_schema(
        build_schema(weekday_no=INT, weekday=TEXT), _VOLUME_METRICS
    ),
    "monthly_trend": build_schema(build_schema(issue_month=TEXT), _VOLUME_METRICS),
    "hourly_issue_trend": build_schema(build_schema(issue_hour=INT), _VOLUME_METRICS),
    "rolling_daily_metrics": build_schema(
        DAILY_TREND, rolling_7d_count=DOUBLE, rolling_7d_amount_due=DOUBLE
    ),
    "violation_time_series": build_schema(
        build_schema(issue_day=DATE, violation=TEXT), _VOLUME_METRICS
    ),
    "agency_daily_trend": build_schema(
        build_schema(issue_day=DATE, issuing_agency=TEXT), _VOLUME_METRICS
    ),
    "daily_run_metrics": RUN_METRICS,
    "daily_metric_anomalies": ANOMALIES,
}
REPORT_SECTIONS = build_schema(
    build_schema(
        report_date=DATE, section_no=INT, section=TEXT, entry_count=LONG, entries=TEXT
    ),
    _VOLUME_METRICS,
    body=TEXT,
)
