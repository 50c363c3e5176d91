import os
from pathlib import Path

import pytest

from starmart import settings
from starmart.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with daylight saving time to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def session_conf(spark):
    """Yield a function that sets a Spark config value for the duration of the test."""
    overridden_keys = set()

    def set_conf(key: str, value: str) -> None:
        overridden_keys.add(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def cluster_plans(session_conf):
    """Force large-scale plans on small data by disabling auto-broadcast joins and lowering the slicing threshold."""
    session_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_conf(settings.MIN_SLICE_ROWS, "5")


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_dirty_tables()
    )
