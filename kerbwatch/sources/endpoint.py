"""Fetch pages from a SODA-style endpoint (``$where``, ``$order``, ``$limit``, ``$offset``).

Executors fetch the pages and write them to a page log. All downstream steps read that log, so a
retried task cannot see the remote table in a different state than the rest of the run did.
"""

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from kerbwatch.operators.cleaning import with_report_date
from kerbwatch.runtime import checkpoint, new_temp_path, register_pickle_by_value
from kerbwatch.schemas import INT, PAGE_LOG, build_schema
from kerbwatch.settings import CAMERA_VIOLATIONS, DEFAULT_PAGE_SIZE, PullFilter
from kerbwatch.sources.errors import raise_on_errors
from kerbwatch.sources.pages import PageLogReader, get_latest_responses
from kerbwatch.storage.tables import Table

register_pickle_by_value(__name__)

# The HTTP status and body. Both are None if no response was received.
HttpResponse = tuple[int | None, str | None]

_RESPONSE_SCHEMA = "page_offset long, http_status int, response_body string"


def http_get(url: str, headers: dict[str, str], timeout: float) -> HttpResponse:
    """Send one GET request. Failures are returned rather than raised so they can be logged."""
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class Endpoint:
    """API connection and retry settings. ``parallel_requests`` limits the load on the server."""

    url: str
    app_token: str | None = field(default=None, repr=False)
    page_size: int = DEFAULT_PAGE_SIZE
    timeout: float = 60
    attempts: int = 3
    retry_wait: float = 2
    parallel_requests: int = 8
    transport: Callable[[str, dict[str, str], float], HttpResponse] = http_get

    def get(self, query_params: dict[str, str | int]) -> HttpResponse:
        """Request one page, retrying transient failures with exponential backoff."""
        url = f"{self.url}?{urllib.parse.urlencode(query_params)}"
        headers = {"X-App-Token": self.app_token} if self.app_token else {}
        status, body = self.transport(url, headers, self.timeout)
        for retry in range(self.attempts - 1):
            if status is not None and status != 429 and status < 500:
                break
            time.sleep(self.retry_wait * 2**retry)
            status, body = self.transport(url, headers, self.timeout)
        return status, body


def build_query_parameters(
    pull_filter: PullFilter, camera_violations: Sequence[str] = CAMERA_VIOLATIONS
) -> dict[str, str]:
    """Build the server-side filter and sort parameters for ``pull_filter``.

    The key is the sort tiebreaker. Without it, pages could overlap and skip records.
    """
    quoted_violations = ",".join(
        "'" + name.replace("'", "''") + "'" for name in sorted(camera_violations)
    )
    exclusive_end_date = pull_filter.end_date and pull_filter.end_date + timedelta(
        days=1
    )
    predicates = {
        "amount_due > 0": pull_filter.open_only,
        f"violation in({quoted_violations})": pull_filter.camera_only,
        f"issue_date >= '{pull_filter.start_date}T00:00:00'": pull_filter.start_date,
        f"issue_date < '{exclusive_end_date}T00:00:00'": exclusive_end_date,
    }
    where = " AND ".join(
        predicate for predicate, enabled in predicates.items() if enabled
    )
    return {"$order": "issue_date DESC, summons_number"} | (
        {"$where": where} if where else {}
    )


def read_endpoint(
    spark: SparkSession,
    endpoint: Endpoint,
    report_date: date,
    pull_filter: PullFilter = PullFilter(),
    camera_violations: Sequence[str] = CAMERA_VIOLATIONS,
) -> DataFrame:
    """Read the raw records of one pull. Raises ``SourceReadError`` if a page fails permanently."""
    page_log = fetch_pages(spark, endpoint, report_date, pull_filter, camera_violations)
    reader = PageLogReader(page_log, endpoint.page_size)
    raise_on_errors(reader.failures(), "failed-pulls")
    return checkpoint(reader.records())


def fetch_pages(
    spark: SparkSession,
    endpoint: Endpoint,
    report_date: date,
    pull_filter: PullFilter = PullFilter(),
    camera_violations: Sequence[str] = CAMERA_VIOLATIONS,
) -> DataFrame:
    """Fetch one pull into the shared temp directory and return its page log.

    The page count is unknown, so pages are fetched in batches that double in size until one
    contains a partial or failed page. With a limit, the last page requests only the remaining rows.
    """
    schema = build_schema(PAGE_LOG, wave=INT)
    log_table = Table(
        spark, new_temp_path(spark, "pages"), schema, partition_by=("wave",)
    )
    fetch_partition = _make_page_fetcher(
        endpoint,
        build_query_parameters(pull_filter, camera_violations),
        pull_filter.limit,
    )
    parallelism = endpoint.parallel_requests
    first_page, batch_id = 0, 0
    while True:
        pages = spark.range(
            first_page, 2 * first_page + parallelism, numPartitions=parallelism
        )
        responses = pages.mapInPandas(fetch_partition, _RESPONSE_SCHEMA)
        id_columns = {
            "request_id": col("page_offset"),
            "pull_id": lit(1),
            "wave": lit(batch_id),
        }
        log_table.overwrite(
            with_report_date(responses, report_date).withColumns(id_columns)
        )
        is_last_page = zeroifnull("record_count") < endpoint.page_size
        if (
            not get_latest_responses(log_table.read([batch_id]))
            .where(is_last_page)
            .isEmpty()
        ):
            return log_table.read().drop("wave")
        first_page = 2 * first_page + parallelism
        batch_id = batch_id + 1


def _make_page_fetcher(
    endpoint: Endpoint, query_params: dict[str, str], limit: int | None
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for page in (int(page) for batch in batches for page in batch["id"]):
            offset = page * endpoint.page_size
            page_limit = (
                endpoint.page_size
                if limit is None
                else min(endpoint.page_size, limit - offset)
            )
            status, body = 200, "[]"
            if page_limit > 0:
                status, body = endpoint.get(
                    query_params | {"$limit": page_limit, "$offset": offset}
                )
            yield pd.DataFrame(
                {
                    "page_offset": [offset],
                    "http_status": [status],
                    "response_body": [body],
                }
            )
            # Offsets ascend within a partition, so pages after an empty or failed one are unused.
            if body is None or body.strip() == "[]":
                return

    return fetch_partition
