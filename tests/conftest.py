import os
import tempfile
import time
import zipfile

import pytest
from pyspark.sql import SparkSession

# Collected timestamps are converted with the process time zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tablewright-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (SparkSession.builder.master("local[*]")
               .appName("tablewright-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    # Ship the library to the Python workers, whatever their working directory.
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(scratch, "tablewright.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(os.path.join(root, "tablewright")):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    session.sparkContext.addPyFile(archive)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
