"""Shared fixtures: a local Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from barolake.operators.slices import MIN_SLICE_ROWS_SETTING
from barolake.session import get_session
from barolake.sources.tables import Lake
from tests import odd_fleet
from tests.builders import write_snapshot

# On tiny inputs, runtime is dominated by compilation and by the subprocesses Hadoop spawns for each
# local checkpoint file. These settings reduce that overhead without changing any query plan.
_CHECKPOINTING_PACKAGE = "org.apache.spark.sql.execution.streaming.checkpointing"
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xms3g"
    ),
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_CHECKPOINTING_PACKAGE}.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = FAST_STARTUP_CONF | {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_spark(spark):
    """Return a session that slices even short series and uses a fractional-hour UTC offset."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "4")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    tables = odd_fleet.tables()
    snapshot_dir = tmp_path_factory.mktemp("odd")
    return write_snapshot(
        snapshot_dir, topic_archive=tables["topic_messages"], **tables
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))
