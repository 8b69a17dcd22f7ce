import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from lineworks.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("lineworks-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="lineworks-test-ckpt-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    # The small copy of the tables with nulls, repeated rows and repeated keys sits beside the scales.
    return os.path.join(data_root, "odd")


@pytest.fixture
def tmp_base(tmp_path):
    return str(tmp_path)
