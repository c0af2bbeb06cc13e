"""Error reporting for unreadable source data."""

import logging

from pyspark.sql import DataFrame

from kerbwatch.runtime import new_temp_path
from kerbwatch.storage.tables import Table

_LOG = logging.getLogger(__name__)
_MAX_ERRORS_IN_MESSAGE = 3


class SourceReadError(ValueError):
    """A file or page that a run depends on cannot be read."""


def log_errors(errors: DataFrame, label: str) -> None:
    """Log an error if ``errors`` has rows, without raising."""
    if message := _save_and_summarize_errors(errors, label):
        _LOG.error(message)


def raise_on_errors(errors: DataFrame, label: str) -> None:
    """Raise :class:`SourceReadError` if ``errors`` has rows."""
    if message := _save_and_summarize_errors(errors, label):
        raise SourceReadError(message)


def _save_and_summarize_errors(errors: DataFrame, label: str) -> str | None:
    """Write all errors to a table and return a summary, or None if there are no errors.

    There can be an error for every file, so the summary includes only a few examples.
    """
    spark = errors.sparkSession
    table = Table(spark, new_temp_path(spark, label), errors.schema, "json")
    table.overwrite(errors)
    examples = [
        row.value for row in spark.read.text(table.path).take(_MAX_ERRORS_IN_MESSAGE)
    ]
    return (
        f"{label}: {', '.join(examples)}; the full list is in {table.path}"
        if examples
        else None
    )
