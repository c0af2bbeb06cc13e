"""Rank anomalous runs using an ensemble of three detectors with different failure modes."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asinh,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    max_by,
    percent_rank,
    percentile,
    row_number,
    size,
    struct,
    weekday,
    when,
)

from kerbwatch.models.isolation import (
    OUTLIER_THRESHOLD,
    ForestSettings,
    isolation_scores,
)
from kerbwatch.operators.anomalies import is_anomaly, unpivot_metrics, score
from kerbwatch.runtime import checkpoint
from kerbwatch.schemas import RUN_METRIC_NAMES
from kerbwatch.settings import AnomalyRule

DETECTORS = ("threshold", "seasonal", "isolation")


def anomaly_ensemble(
    run_metrics: DataFrame,
    rule: AnomalyRule = AnomalyRule(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the runs flagged by at least one detector, most anomalous first.

    ``threshold``  the run anomaly rule, against the immediately preceding runs
    ``seasonal``   the z-score against earlier runs on the same weekday
    ``isolation``  an isolation forest over the changes in all three metrics, each relative to a
                   centred rolling median, so that even the first run is scored

    The first two scores are multiples of the threshold for the run's most anomalous metric, or 0 if
    the run has too little history. The scores use different scales, so ``ensemble_score`` averages
    their percentile ranks across all runs. ``rank`` orders by ``votes`` and then by that score.
    ``leading_metric`` is the metric with the largest deviation.
    """
    series = unpivot_metrics(
        checkpoint(run_metrics.filter(col("report_date").isNotNull()))
    )
    by_weekday = series.withColumn("weekday", weekday("report_date"))
    rolling = _score_against_baseline(series, ["metric"], rule, "threshold")
    z_score_rule = replace(rule, pct_threshold=None)
    seasonal = _score_against_baseline(
        by_weekday, ["metric", "weekday"], z_score_rule, "seasonal"
    )
    runs = _per_run(
        rolling.unionByName(seasonal).unionByName(
            _score_against_neighbours(series, rule)
        )
    )
    # Apply asinh so that a single extreme change does not dominate the feature range.
    features = [asinh(col(f"{metric}_change") / 100) for metric in RUN_METRIC_NAMES]
    scored = isolation_scores(runs, features, forest)
    return _rank_anomalies(
        scored.withColumn("isolation_flag", col("isolation_score") >= OUTLIER_THRESHOLD)
    )


def _score_against_baseline(
    series: DataFrame, keys: list[str], rule: AnomalyRule, detector: str
) -> DataFrame:
    severity = F.abs("z_score") / rule.z_threshold
    if rule.pct_threshold is not None:
        severity = greatest(severity, F.abs("pct_change") / rule.pct_threshold)
    return score(series, keys, "report_date", rule).select(
        "report_date",
        "metric",
        "pct_change",
        lit(detector).alias("detector"),
        severity.alias("strength"),
        is_anomaly(rule).alias("flagged"),
    )


def _score_against_neighbours(series: DataFrame, rule: AnomalyRule) -> DataFrame:
    metric_window = Window.partitionBy("metric").orderBy("report_date")
    median = percentile("value", 0.5).over(
        metric_window.rowsBetween(-rule.window, rule.window)
    )
    relative_change = (col("value") - median) / greatest(F.abs(median), lit(1))
    return series.withColumn("change", relative_change).select(
        "report_date",
        "metric",
        (col("change") * 100).alias("pct_change"),
        lit("isolation").alias("detector"),
        F.abs("change").alias("strength"),
        lit(False).alias("flagged"),
    )


def _per_run(detector_scores: DataFrame) -> DataFrame:
    def max_for_detector(detector: str, value: Column, default: float | bool) -> Column:
        return coalesce(F.max(when(col("detector") == detector, value)), lit(default))

    aggs = [max_by("metric", struct("strength", "metric")).alias("leading_metric")]
    for detector in ("threshold", "seasonal"):
        aggs.append(
            max_for_detector(detector, col("strength"), 0.0).alias(f"{detector}_score")
        )
        aggs.append(
            max_for_detector(detector, col("flagged"), False).alias(f"{detector}_flag")
        )
    for metric in RUN_METRIC_NAMES:
        change = when(col("metric") == metric, col("pct_change"))
        aggs.append(
            max_for_detector("isolation", change, 0.0).alias(f"{metric}_change")
        )
    return detector_scores.groupBy("report_date").agg(*aggs)


def _rank_anomalies(runs: DataFrame) -> DataFrame:
    score_cols = [f"{detector}_score" for detector in DETECTORS]
    percentiles = [percent_rank().over(Window.orderBy(name)) for name in score_cols]
    flagged_by = array_compact(array(*(when(col(f"{d}_flag"), d) for d in DETECTORS)))
    flagged_runs = runs.withColumns(
        {
            "votes": size(flagged_by),
            "detectors": array_join(flagged_by, ","),
            "ensemble_score": sum(percentiles) / len(percentiles),
        }
    ).filter(col("votes") > 0)
    rank_window = Window.orderBy(desc("votes"), desc("ensemble_score"), "report_date")
    return flagged_runs.select(
        row_number().over(rank_window).alias("rank"),
        "report_date",
        "votes",
        "detectors",
        "ensemble_score",
        *score_cols,
        "leading_metric",
    )
