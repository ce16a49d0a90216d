import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

import remitmill
from remitmill.sinks.run_folder import RunFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries failed tasks, as a cluster would."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config(
            "spark.executorEnv.PYTHONPATH", str(Path(remitmill.__file__).parents[1])
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield remitmill.configure(session)
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def folder(spark, tmp_path):
    return RunFolder(spark, str(tmp_path / "output"))
