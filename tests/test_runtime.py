import time
from unittest.mock import Mock

import pytest

from kerbwatch.runtime import (
    checkpoint,
    new_temp_path,
    run_concurrently,
    get_checkpoint_dir,
)


def make_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    context = session.sparkContext
    context.master = master
    context.getCheckpointDir.return_value = None
    return session


def test_temp_paths_use_configured_checkpoint_dir():
    session = make_session("yarn", "hdfs:///shared/")
    first, second = (new_temp_path(session, "pages") for _ in range(2))
    assert first.startswith("hdfs:///shared/kerbwatch/pages-") and first != second
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session("yarn"))
    local_session = make_session("local[2]")
    get_checkpoint_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()


def test_checkpoint_materializes_nondeterministic_rows(spark):
    df = checkpoint(
        spark.range(3).selectExpr("reflect('java.util.UUID', 'randomUUID')")
    )
    assert df.collect() == df.collect()


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed = []

    def slow_step():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert completed == ["slow"]
