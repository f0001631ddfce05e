import os
from pathlib import Path

import pytest

from kerbline.session import SINGLE_MACHINE, start_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    # Use an unusual session time zone so that any test that depends on it fails.
    config = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
    }
    session = start_session("local[*]", SINGLE_MACHINE | config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_city(data_root) -> str:
    """Return the path to a sample dataset of about 22,000 records."""
    return str(data_root / "sf0.01")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate a large dataset."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
