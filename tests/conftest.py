import logging
import os

import pytest
from larder.plans.training import package_champion
from larder.session import LOG, build_session
from tests.helpers import add_file


@pytest.fixture(scope="session")
def spark():
    LOG.setLevel(logging.INFO)
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        # Use a large UTC offset so tests catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def tables(spark, tmp_path):
    """Provide a function that adds a file to each named input table and returns the data folder."""

    def write_tables(folder="input", /, **rows_by_table):
        for table, rows in rows_by_table.items():
            add_file(tmp_path / folder, table, rows)
        return str(tmp_path / folder)

    return write_tables


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that test groups span multiple partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
