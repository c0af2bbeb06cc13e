import os

import pytest

from kerbwatch.runtime import session_builder
from kerbwatch.storage.store import ReportStore
from tests.awkward_data import write_edge_case_folder

_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession with cross joins disabled and one retry per task."""
    session = (
        session_builder("kerbwatch-tests")
        .master("local[*,2]")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.driver.memory", "4g")
        # The tests are too short to amortize the cost of the optimizing JIT compiler.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_folder(output_dir)
    return output_dir


@pytest.fixture
def store(spark, tmp_path):
    return ReportStore(spark, str(tmp_path / "store"))
