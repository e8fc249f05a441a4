import os

import pytest
from pyspark.sql import SparkSession

from touchline.operators.skew import TASK_ROWS_SETTING
from touchline.session import settings
from touchline.storage.files import Folder
from tests.support.awkward import EdgeCaseData, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session with a deliberately unusual time zone, since no result may depend on it."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def stored_tables_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tables() -> str:
    return stored_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    return stored_tables_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return EdgeCaseData(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def tiny_tasks(spark):
    """Treat a few dozen rows as a hot key so that small inputs exercise the skew-handling code paths."""
    with settings(spark, {TASK_ROWS_SETTING: "20"}):
        yield
