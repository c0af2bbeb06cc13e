import os

import pytest

from kerbwatch.llm.queries import TOKENIZER_FILE
from tests.support import settings


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    """Use two shuffle partitions, since more only add overhead on tiny test tables."""
    conf_overrides = {"spark.sql.shuffle.partitions": "2"}
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
