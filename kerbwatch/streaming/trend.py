"""Streaming aggregation of a single long-running pull into a trend by issue day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kerbwatch.operators.cleaning import normalize_records
from kerbwatch.schemas import DAILY_TREND, KEY
from kerbwatch.streaming.changes import SummonsDeduplicator, RunningTotals
from kerbwatch.streaming.landing import StreamingJob

_TREND_FIELDS = (KEY, "issue_date", "amount_due", "payment_amount")


class DailyTrendStream(StreamingJob):
    """Maintains the daily ``trend`` over all records received, deduplicated by summons.

    An inserted record is added to the totals for its issue day, and the record it supersedes is
    subtracted from the totals for that record's own issue day.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(f"{root}/checkpoint", ("ingest_seq", *_TREND_FIELDS))
        self._counted = SummonsDeduplicator(
            spark, f"{root}/first_copies", _TREND_FIELDS
        )
        self.trend = RunningTotals(spark, f"{root}/trend", DAILY_TREND)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = self._counted.add(normalize_records(batch_df), batch_id, None)
        sign = col("sign")
        deltas_df = changes_df.filter(col("issue_date").isNotNull()).select(
            col("issue_date").cast("date").alias("issue_day"),
            sign.alias("records"),
            when(col(KEY).isNotNull(), sign).otherwise(0).alias("violations_count"),
            (sign * col("amount_due")).alias("amount_due"),
            (sign * col("payment_amount")).alias("payments"),
        )
        self.trend.add(deltas_df, batch_id)
