import os
from pathlib import Path

import pytest

from gatewatch.session import build_session
from tests import awkward
from tests.tables import MANY_TASKS_CONF, settings


@pytest.fixture(scope="session")
def spark():
    # Use a zone with daylight saving to expose any dependency on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_tasks(spark):
    with settings(spark, MANY_TASKS_CONF):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> Path:
    """Directory of standard tables with about a hundred flights."""
    return data_root / "sf0.001"


@pytest.fixture(scope="session")
def small_dir(data_root) -> Path:
    """Directory of standard tables with about a thousand flights."""
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    """Directory of standard tables populated with edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return data_dir
