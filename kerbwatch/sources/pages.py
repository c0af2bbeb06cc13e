"""Reconstruct complete pulls from a log of page requests.

A pull paginates from offset 0 in steps of the page size and ends after the first partial page.
Pages are fetched in parallel and some are retried, so a log also holds superseded responses and
pages beyond the end. The page sequence is rebuilt by aggregating record counts alone, so no single
task has to hold all the response bodies or pages of a pull.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    lit,
    max_by,
    min_by,
    when,
)

from kerbwatch.functions.json_arrays import count_objects
from kerbwatch.operators.skew import broadcast_if_small
from kerbwatch.runtime import checkpoint
from kerbwatch.schemas import PULL_OUTCOMES
from kerbwatch.settings import DEFAULT_PAGE_SIZE
from kerbwatch.sources.payloads import explode_json_arrays


class PageLogReader:
    """Reads pulls from a page log. Construction scans every body once to count its records."""

    def __init__(self, page_log: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> None:
        if page_size < 1:
            raise ValueError(f"page size must be positive, got {page_size}")
        self._log = page_log
        self._page_size = page_size
        self._answers = checkpoint(get_latest_responses(page_log))
        self._ends = checkpoint(_find_last_pages(self._answers, page_size))

    def complete(self) -> DataFrame:
        """Return each complete pull with its earliest report date and last page offset."""
        return self._ends.filter(col("error").isNull()).drop("error")

    def failures(self) -> DataFrame:
        """Return each failed pull with the offset of the failing page and its ``error``."""
        failed_pulls = self._ends.filter(col("error").isNotNull())
        return failed_pulls.select(
            "pull_id", col("last_offset").alias("page_offset"), "error"
        )

    def outcomes(self) -> DataFrame:
        """Return each pull's ``status``, plus ``pages_read`` and ``raw_records`` if ``ok``."""
        aggregations = [
            F.count("*").alias("pages_read"),
            F.sum("record_count").alias("raw_records"),
        ]
        return (
            self._ends.join(
                self._walked().groupBy("pull_id").agg(*aggregations), "pull_id", "left"
            )
            .withColumn("status", when(col("error").isNull(), "ok").otherwise("failed"))
            .select(*PULL_OUTCOMES.names)
        )

    def records(self, include_record_json: bool = True) -> DataFrame:
        """Return the raw records of complete pulls only, using the page offset as ``ingest_seq``.

        All records of a pull get its earliest report date, even if it ran past midnight. If
        ``include_record_json`` is false, only the required fields are extracted.
        """
        valid_requests = broadcast_if_small(
            self._walked().select("request_id", "report_date")
        )
        pages = self._log.drop("report_date").join(valid_requests, "request_id")
        sequenced_pages = pages.withColumn("ingest_seq", col("page_offset"))
        return explode_json_arrays(
            sequenced_pages, "response_body", include_record_json
        )

    def _walked(self) -> DataFrame:
        offset = col("page_offset")
        in_page_sequence = offset.between(0, col("last_offset")) & (
            offset % self._page_size == 0
        )
        return (
            self._answers.drop("report_date")
            .join(self.complete(), "pull_id")
            .filter(in_page_sequence)
        )


def get_latest_responses(page_log: DataFrame) -> DataFrame:
    """Return the latest response per pull and offset. ``record_count`` is null if it failed."""
    succeeded = col("http_status") < 400
    record_count = when(succeeded, count_objects(col("response_body")))
    return page_log.groupBy("pull_id", "page_offset").agg(
        F.min("report_date").alias("report_date"),
        max_by("http_status", "request_id").alias("http_status"),
        max_by(record_count, "request_id").alias("record_count"),
        F.max("request_id").alias("request_id"),
    )


def _find_last_pages(responses: DataFrame, page_size: int) -> DataFrame:
    """Return one row per pull with its ``last_offset`` and the ``error`` at that offset, if any.

    The page at offset 0 is required, and so is the one after each full page. Pagination stops at
    the lowest required offset that has no full page.
    """
    offset, count, status = map(col, ("page_offset", "record_count", "http_status"))
    is_full = count >= page_size
    has_next_page = is_full & (offset >= 0) & (offset % page_size == 0)
    required_offsets = responses.select(
        "pull_id",
        explode(array(lit(0), when(has_next_page, offset + page_size))).alias(
            "page_offset"
        ),
        lit(True).alias("needed"),
    ).dropna()
    # An offset has at most one response, so max only merges it with its required-offset rows.
    merged_columns = (
        "needed",
        "report_date",
        "request_id",
        "http_status",
        "record_count",
    )
    stop_offset = when(col("needed") & (count.isNull() | ~is_full), offset)
    error = (
        when(col("request_id").isNull(), "the page is missing")
        .when(status.isNull(), "the request got no answer")
        .when(status >= 400, format_string("HTTP status %d", status))
        .when(count.isNull(), "the body is not a JSON array of objects")
    )
    return (
        responses.unionByName(required_offsets, allowMissingColumns=True)
        .groupBy("pull_id", "page_offset")
        .agg(*(F.max(name).alias(name) for name in merged_columns))
        .groupBy("pull_id")
        .agg(
            F.min("report_date").alias("report_date"),
            F.min(stop_offset).alias("last_offset"),
            min_by(error, stop_offset).alias("error"),
        )
    )
