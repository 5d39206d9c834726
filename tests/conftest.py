import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return d


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="shoppulse-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("shoppulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        # A zone far from UTC shows that no result depends on the session zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="shoppulse-run-")


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)
