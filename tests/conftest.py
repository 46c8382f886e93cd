import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cerrado-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cerrado-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return str(data_dir / "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cerrado-test-", dir="/tmp")
