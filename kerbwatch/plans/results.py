"""Publish the summary and the nine analytics tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc, explode, lit

from kerbwatch.operators import trends
from kerbwatch.operators.anomalies import anomaly_sort_order, detect_metric_anomalies
from kerbwatch.operators.ordering import Order
from kerbwatch.operators.skew import get_shuffle_partitions
from kerbwatch.operators.tallies import as_dated_aggregate, aggregate_by_dimensions
from kerbwatch.runtime import checkpoint, run_concurrently
from kerbwatch.settings import AnomalyRule
from kerbwatch.storage.store import RunOutputs
from kerbwatch.storage.tables import FILE_FORMATS

# Rollups of the hourly aggregate: table name -> (operator, sort column).
_TIME_TRENDS = {
    "daily_issue_trend": (trends.daily_trend, "issue_day"),
    "weekday_trend": (trends.weekday_trend, "weekday_no"),
    "monthly_trend": (trends.monthly_trend, "issue_month"),
    "hourly_issue_trend": (trends.hourly_trend, "issue_hour"),
    "rolling_daily_metrics": (trends.rolling_daily_metrics, "issue_day"),
}
_TOP_SERIES = {
    "violation_time_series": "violation",
    "agency_daily_trend": "issuing_agency",
}


class ResultWriter:
    """Overwrites result tables as CSV and Parquet. Empty tables are written too."""

    def __init__(self, outputs: RunOutputs) -> None:
        self._outputs = outputs

    def day_tallies(self, snapshot: DataFrame) -> dict[str, DataFrame]:
        """Materialise the trend inputs: daily aggregates by hour, by violation and by agency."""
        group_keys = [*self._outputs.by, "issue_day"]
        return aggregate_by_dimensions(
            snapshot, group_keys, ["issue_hour", *_TOP_SERIES.values()]
        )

    def trends(
        self, snapshot: DataFrame, daily_aggregates: dict[str, DataFrame] | None = None
    ) -> None:
        """Write the seven trend tables from a single scan of a stored snapshot.

        ``daily_aggregates`` defaults to the snapshot's :meth:`day_tallies`. Pass it to reuse
        aggregates that are already computed.
        """
        by = self._outputs.by
        if daily_aggregates is None:
            daily_aggregates = self.day_tallies(snapshot)

        def write_time_trends() -> None:
            hourly_totals = self._per_run(
                as_dated_aggregate(daily_aggregates["issue_hour"])
            )
            writes = [
                partial(
                    self._write, table_name, trend_fn(hourly_totals, by), [sort_column]
                )
                for table_name, (trend_fn, sort_column) in _TIME_TRENDS.items()
            ]
            run_concurrently(self._outputs.spark, *writes)

        def write_top_series(table_name: str, dimension: str) -> None:
            sort_order = [
                asc_nulls_last("issue_day"),
                desc("violations_count"),
                dimension,
            ]
            self._write(
                table_name,
                self._gathered(
                    trends.top_series(daily_aggregates[dimension], dimension, by=by)
                ),
                sort_order,
            )

        series_writes = [
            partial(write_top_series, table_name, dimension)
            for table_name, dimension in _TOP_SERIES.items()
        ]
        run_concurrently(self._outputs.spark, write_time_trends, *series_writes)

    def history(
        self, run_metrics: DataFrame, rule: AnomalyRule = AnomalyRule()
    ) -> None:
        """Write the run metrics and their anomalies, rescoring the full history."""
        metrics = self._per_run(run_metrics)

        def write_anomalies() -> None:
            anomalies = self._gathered(
                detect_metric_anomalies(metrics, rule, self._outputs.by)
            )
            self._write("daily_metric_anomalies", anomalies, anomaly_sort_order())

        write_metrics = partial(
            self._write, "daily_run_metrics", metrics, ["report_date"]
        )
        run_concurrently(self._outputs.spark, write_anomalies, write_metrics)

    def summary(self, latest_summary: DataFrame) -> None:
        """Write the precomputed summary of the latest run."""
        self._write("latest_summary", self._per_run(latest_summary), ["report_date"])

    def _gathered(self, aggregate: DataFrame) -> DataFrame:
        return self._per_run(checkpoint(aggregate))

    def _per_run(self, df: DataFrame) -> DataFrame:
        """Partition a small DataFrame by run, for shuffle-free rollups and one file per run."""
        by = self._outputs.by
        return df.repartition(get_shuffle_partitions(df), *by) if by else df.coalesce(1)

    def _write(self, table_name: str, df: DataFrame, sort_order: Order) -> None:
        sorted_df = df.sortWithinPartitions(*self._outputs.by, *sort_order)
        self._outputs.results[table_name].overwrite(sorted_df)


def build_result_inventory(outputs: RunOutputs) -> DataFrame:
    """Read back each result table and return its row count and total ``amount_due`` per format."""
    table_dfs = []
    for table_name, export in outputs.results.items():
        amount_expr = (
            "amount_due" if "amount_due" in export.parquet.schema.names else "NULL"
        )
        for file_format in FILE_FORMATS:
            key_exprs = [
                f"'{table_name}' AS table_name",
                f"'{file_format}' AS file_format",
            ]
            table_dfs.append(
                export.read(file_format).selectExpr(
                    *key_exprs, f"{amount_expr} AS amount_due"
                )
            )
    key_columns = ["table_name", "file_format"]
    table_stats = (
        reduce(DataFrame.union, table_dfs)
        .groupBy(*key_columns)
        .agg(count("*").alias("row_count"), F.sum("amount_due").alias("amount_due"))
    )
    expected_outputs = (
        outputs.spark.range(1, numPartitions=1)
        .select(explode(lit(list(outputs.results))).alias("table_name"))
        .withColumn("file_format", explode(lit(list(FILE_FORMATS))))
    )
    return expected_outputs.join(table_stats, key_columns, "left").fillna(
        0, subset="row_count"
    )
