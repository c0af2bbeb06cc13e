"""Anomaly detection against a rolling baseline of preceding values.

Mean and variance are computed from integer sums of cents, and threshold comparisons also use
integer arithmetic. At any magnitude, a constant baseline therefore has a standard deviation of
exactly 0, and a value equal to a threshold meets it. All series are aggregates with one row per
run or per day.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    format_number,
    format_string,
    inline,
    last,
    lit,
    map_from_arrays,
    posexplode,
    rint,
    row_number,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from kerbwatch.functions import wide_numbers
from kerbwatch.functions.evaluation import built_once, evaluate_once
from kerbwatch.functions.ratios import Ratio, decimal_literal, format_signed
from kerbwatch.operators.ordering import top_rows
from kerbwatch.operators.runs import fill_missing_steps, with_calendar
from kerbwatch.operators.tallies import as_aggregate, aggregate_tickets
from kerbwatch.operators.volume import (
    date_from_day_number,
    count_daily_records,
    day_count,
)
from kerbwatch.schemas import (
    ANOMALIES,
    DIMENSION_FIELDS,
    RUN_METRIC_NAMES,
    ANOMALY_SCORE,
    MONEY_TOTAL,
)
from kerbwatch.settings import AnomalyRule

# Published anomaly message. Arguments: metric, value, baseline mean, z-score and percent change.
REASON_TEMPLATE = "%s moved to %s (baseline=%s, z=%s, pct_change=%s%%)."
# An anomaly is HIGH at or above this multiple of either threshold.
HIGH_SEVERITY_MULTIPLIER = Decimal("1.5")
Z_SCORE_ONLY = AnomalyRule(pct_threshold=None)


def score(
    series: DataFrame, keys: Sequence[str], order_col: str, rule: AnomalyRule
) -> DataFrame:
    """Score each ``value`` that has enough history within its ``keys`` partition.

    Adds ``baseline_mean``, the population ``baseline_std``, ``z_score`` and ``pct_change``. The
    last two are 0 when their denominator is 0. Earlier anomalies are included in the baseline.
    """
    baseline_window = (
        Window.partitionBy(*keys).orderBy(order_col).rowsBetween(-rule.window, -1)
    )
    cents = col("_cents")
    size = col("_size")
    total = col("_total")
    square_sums = (
        F.sum(col("_square")[index]) for index in range(wide_numbers.SQUARE_LENGTH)
    )
    # _gap is the deviation from the mean and _spread the standard deviation, both scaled by _size.
    moments = (
        series.withColumn(
            "_cents", (col("value").cast(MONEY_TOTAL) * 100).cast("decimal(28,0)")
        )
        .withColumn("_square", _square_of("_cents"))
        .withColumns(
            {
                "_size": F.count("*").over(baseline_window).cast("int"),
                "_total": F.sum(cents).over(baseline_window),
                "_squares": array(
                    *(part.over(baseline_window) for part in square_sums)
                ),
            }
        )
        .filter(size >= rule.min_history)
        .withColumns({"_gap": size * cents - total, "_variance": _scaled_variance()})
        .withColumn("_spread", _scaled_stddev())
    )
    percent = _percent_change()
    return moments.withColumns(
        {
            "value": col("value").cast("double"),
            "baseline_mean": total.cast("double") / (size * 100),
            "baseline_std": col("_spread") / (size * 100),
            "z_score": _z_score(),
            "pct_change": percent.numerator.cast("double")
            / percent.denominator.cast("double"),
        }
    )


def is_anomaly(rule: AnomalyRule, multiplier: Decimal = Decimal(1)) -> Column:
    """Check if a :func:`score` row reaches ``multiplier`` times either threshold of ``rule``."""
    is_z_outlier = _z_score_reaches(multiplier * Decimal(str(rule.z_threshold)))
    if rule.pct_threshold is None:
        return is_z_outlier
    return is_z_outlier | _percent_change().reaches(
        multiplier * Decimal(str(rule.pct_threshold))
    )


def flag_anomalies(scored: DataFrame, rule: AnomalyRule) -> DataFrame:
    """Filter the output of :func:`score` to anomalies and add their ``severity``."""
    severity = when(is_anomaly(rule, HIGH_SEVERITY_MULTIPLIER), "HIGH").otherwise(
        "MEDIUM"
    )
    return scored.filter(is_anomaly(rule)).withColumn("severity", severity)


def unpivot_metrics(
    run_metrics: DataFrame, keys: Sequence[str] = ("report_date",)
) -> DataFrame:
    """Unpivot to one row per run and metric, skipping missing metrics. Invalid values become 0."""
    metrics = [name for name in RUN_METRIC_NAMES if name in run_metrics.columns]
    values = array(*(zeroifnull(col(name).try_cast(MONEY_TOTAL)) for name in metrics))
    metric_map = map_from_arrays(lit(metrics).cast("array<string>"), values)
    return run_metrics.select(*keys, explode(metric_map).alias("metric", "value"))


def compute_metric_baselines(
    run_metrics: DataFrame, rule: AnomalyRule = AnomalyRule()
) -> DataFrame:
    """Score each run's record count, amount due and camera count against preceding runs."""
    return _score_run_metrics(run_metrics, rule, ()).select(
        "report_date", "metric", *ANOMALY_SCORE.names
    )


def detect_metric_anomalies(
    run_metrics: DataFrame, rule: AnomalyRule = AnomalyRule(), by: Sequence[str] = ()
) -> DataFrame:
    """Return the run metrics that reach a threshold, with a severity and a readable reason."""
    flagged = flag_anomalies(_score_run_metrics(run_metrics, rule, by), rule)
    return flagged.withColumn("reason", _format_reason()).select(*by, *ANOMALIES.names)


def anomaly_sort_order() -> list[Column]:
    """Return the published sort order: by date, MEDIUM before HIGH, then by metric."""
    return [asc("report_date"), desc("severity"), asc("metric")]


def get_recent_anomalies(
    anomalies: DataFrame, shown: int = 20, report_limit: int = 10
) -> DataFrame:
    """Return the last ``shown`` anomalies for the dashboard.

    ``in_report`` flags the last ``report_limit`` of them.
    """
    reverse_order = [desc("report_date"), asc("severity"), desc("metric")]
    return top_rows(anomalies, [], reverse_order, shown).select(
        row_number().over(Window.orderBy(*anomaly_sort_order())).alias("position"),
        (col("rank") <= report_limit).alias("in_report"),
        *anomalies.columns,
    )


def get_anomalies_as_of(
    anomalies: DataFrame, runs: DataFrame, shown: int = 10
) -> DataFrame:
    """Return the last ``shown`` anomalies with ``found_on`` on or before each date in ``runs``.

    Forward-fills the latest anomaly list onto each run to avoid joining runs to anomalies.
    """
    anomaly = struct(col("report_date").alias("found_on"), *ANOMALIES.names[1:])
    rolling_window = Window.orderBy(*anomaly_sort_order()).rowsBetween(1 - shown, 0)
    recent_anomalies = anomalies.withColumn(
        "recent", collect_list(anomaly).over(rolling_window)
    )
    # Run rows have a null severity, so they sort after anomalies with the same date.
    fill_window = Window.orderBy(*anomaly_sort_order()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        recent_anomalies.unionByName(
            runs.select("report_date"), allowMissingColumns=True
        )
        .withColumn("recent", last("recent", ignorenulls=True).over(fill_window))
        .filter(col("severity").isNull())
        .select("report_date", posexplode("recent").alias("index", "finding"))
        .select("report_date", (col("index") + 1).alias("position"), "finding.*")
    )


def get_latest_run_anomalies(
    anomalies: DataFrame, runs: DataFrame, shown: int = 3
) -> DataFrame:
    """The :func:`first_anomalies` of the latest date of ``runs``."""
    latest_run = runs.agg(F.max("report_date").alias("report_date"))
    return limit_anomalies_per_date(
        anomalies.join(broadcast(latest_run), "report_date"), shown
    )


def limit_anomalies_per_date(anomalies: DataFrame, shown: int = 3) -> DataFrame:
    """Return the first ``shown`` anomalies per date, with that date's total anomaly count."""
    count = F.count("*").over(Window.partitionBy("report_date"))
    counted = anomalies.withColumn("anomaly_count", count)
    return top_rows(
        counted, ["report_date"], anomaly_sort_order(), shown, "position"
    ).select("report_date", "position", "anomaly_count", "metric", "severity", "reason")


def detect_segment_anomalies(
    snapshots: DataFrame, calendar: DataFrame, rule: AnomalyRule = AnomalyRule()
) -> DataFrame:
    """Detect run anomalies per violation, county and agency to locate the source of a change.

    A segment is zero-filled in runs where it is missing, so its disappearance is also flagged.
    """
    segment_cols = ["dimension", "segment"]
    segments = [
        struct(lit(n).alias("dimension"), col(n).alias("segment"))
        for n in DIMENSION_FIELDS
    ]
    exploded = as_aggregate(snapshots).select("*", inline(array(*segments)))
    observed = with_calendar(
        aggregate_tickets(exploded, "report_date", *segment_cols), calendar
    )
    filled = fill_missing_steps(
        observed.withColumnRenamed("amount_due", "total_amount_due"),
        segment_cols,
        "run_no",
        col("run_count"),
        RUN_METRIC_NAMES,
    )
    series = unpivot_metrics(filled, [*segment_cols, "run_no"])
    flagged = flag_anomalies(
        score(series, [*segment_cols, "metric"], "run_no", rule), rule
    )
    return flagged.join(broadcast(calendar), "run_no").select(
        *segment_cols, "report_date", "metric", *ANOMALY_SCORE.names, "severity"
    )


def detect_seasonal_anomalies(
    tickets: DataFrame,
    start_date: date,
    end_date: date,
    dimension: str = "county",
    rule: AnomalyRule = Z_SCORE_ONLY,
) -> DataFrame:
    """Detect issue days with anomalous ticket counts relative to the same weekday in prior weeks.

    For example, a Sunday is compared only with earlier Sundays. Days without tickets count as 0.
    """
    counts = count_daily_records(tickets, dimension, start_date, end_date)
    filled = fill_missing_steps(
        counts, [dimension], "day_no", lit(day_count(start_date, end_date)), ["records"]
    )
    series = filled.withColumns({"value": col("records"), "weekday": col("day_no") % 7})
    return flag_anomalies(
        score(series, [dimension, "weekday"], "day_no", rule), rule
    ).select(
        dimension,
        date_from_day_number(start_date, col("day_no")).alias("issue_day"),
        *ANOMALY_SCORE.names,
        "severity",
    )


def _score_run_metrics(
    run_metrics: DataFrame, rule: AnomalyRule, by: Sequence[str]
) -> DataFrame:
    dated = run_metrics.filter(col("report_date").isNotNull())
    return score(
        unpivot_metrics(dated, [*by, "report_date"]),
        [*by, "metric"],
        "report_date",
        rule,
    )


@built_once
def _square_of(col_name: str) -> Column:
    return wide_numbers.square(col(col_name))


@built_once
def _scaled_variance() -> Column:
    operands = col("_size"), col("_squares"), lit(1), _square_of("_total")
    return evaluate_once(wide_numbers.scaled_difference(*operands))


@built_once
def _scaled_stddev() -> Column:
    return sqrt(wide_numbers.to_double(col("_variance")))


@built_once
def _z_score_reaches(threshold: Decimal) -> Column:
    """Compare the squared deviation with the variance to avoid rounding a square root."""
    if threshold <= 0:
        return lit(True)
    num_sq, den_sq = (decimal_literal(part**2) for part in threshold.as_integer_ratio())
    margin = wide_numbers.scaled_difference(
        den_sq, _square_of("_gap"), num_sq, col("_variance")
    )
    return (col("_spread") > 0) & ~wide_numbers.is_negative(margin)


def _z_score(scale: int = 1) -> Column:
    deviation = (col("_gap") * scale).cast("double")
    return when(col("_spread") > 0, deviation / col("_spread")).otherwise(0.0)


@built_once
def _percent_change() -> Ratio:
    has_nonzero_baseline = col("_total") != 0
    return Ratio(
        when(has_nonzero_baseline, col("_gap") * 100).otherwise(0),
        when(has_nonzero_baseline, col("_total")).otherwise(1),
    )


@built_once
def _format_reason() -> Column:
    # Scale before dividing to preserve exact ties when rounding the z-score to two decimals.
    abs_z_score = F.abs(rint(_z_score(100))).cast("decimal(34,0)") * lit(
        Decimal("0.01")
    )
    return format_string(
        REASON_TEMPLATE,
        "metric",
        format_number(col("_cents") / 100, 2),
        Ratio(col("_total"), col("_size") * 100).text(grouped=True),
        format_signed(abs_z_score, col("z_score") < 0),
        _percent_change().text(),
    )
