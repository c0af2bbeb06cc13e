"""Post alert digests to a chat webhook."""

import json
import logging
import urllib.request

from pyspark.sql import DataFrame

_LOG = logging.getLogger(__name__)


def post_digests(url: str, digests: DataFrame, timeout: float = 15) -> int:
    """Post each run's digest as ``{"text": ...}``, oldest first, and return the number delivered.

    Webhook failures are logged without failing the run, as the alerts are already in the alert log.
    """
    delivered_count = 0
    for row in digests.orderBy("report_date").toLocalIterator():
        body = json.dumps({"text": row.digest}).encode()
        request = urllib.request.Request(
            url, body, {"Content-Type": "application/json"}
        )
        try:
            urllib.request.urlopen(request, timeout=timeout).close()
            delivered_count += 1
        except OSError as error:
            _LOG.warning(
                "the alerts of %s were not delivered: %s", row.report_date, error
            )
    return delivered_count
