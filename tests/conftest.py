from __future__ import annotations

import os

import pytest

from strongroom.operators.skew import HOT_KEY_ROWS_SETTING
from strongroom.session import build_session
from tests import messy_shop

pytest.register_assert_rewrite("tests.compare")

# Compilation and file creation dominate runtime on tiny inputs, so these settings reduce both.
SMALL_DATA_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.default.parallelism": "3",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            **SMALL_DATA_SPARK_CONF,
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """A session that forces large-scale query plans on tiny inputs and uses a time zone with DST."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


def _data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def shop() -> str:
    """Path to a small, realistic shop dataset."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    """Path to a shop dataset large enough to evaluate estimates and predictions."""
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Path to a dataset with frequent data quality issues and edge cases."""
    return messy_shop.write(tmp_path_factory.mktemp("messy"), seed=2)
