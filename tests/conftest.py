import os
from pathlib import Path

import pytest

from tests.awkward_shop import write_edge_case_shop
from tillhouse.session import create_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with DST, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def source(tmp_path):
    return tmp_path / "source"


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark SQL settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small tables span multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
