"""Shared fixtures. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from rxsieve.scaling.hot_keys import HOT_KEY_ROWS_SETTING
from rxsieve.scaling.joins import BROADCAST_BYTES_SETTING
from rxsieve.session import build_session, session_settings
from rxsieve.sources.batch_tables import PART_ROWS_SETTING
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Retry failed tasks, as a cluster would.
    return build_session("local[*,2]", settings)


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def huge_table_settings():
    """Return settings that force small tables through the hot-key and non-broadcast code paths."""
    return {
        HOT_KEY_ROWS_SETTING: "12",
        BROADCAST_BYTES_SETTING: "0",
        PART_ROWS_SETTING: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }


@pytest.fixture
def as_if_huge(spark, huge_table_settings):
    with session_settings(spark, huge_table_settings):
        yield
