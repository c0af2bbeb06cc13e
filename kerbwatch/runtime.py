"""Spark session configuration and runtime utilities shared by the jobs."""

import sys
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Arrow buffers grow by doubling. Stay below 4 MiB to leave room for the last row of a batch.
_BATCH_BYTES = 4_000_000


def session_builder(app_name: str = "kerbwatch") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, which do not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless a size is already configured.

    By default a batch of large strings can reach 64 MB, and each task holds several copies of it
    off-heap, where they cannot be spilled. Spark reads the setting at execution time, so it is
    left in place for the rest of the session. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives their loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session falls back to a
    temporary directory when none is configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbwatch-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/kerbwatch/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small writes use the cores that a large one leaves idle. Exceptions are raised only
    after every action has finished, so no write is still running when the caller sees the error.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
