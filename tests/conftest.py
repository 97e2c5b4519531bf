import os
import uuid
from pathlib import Path

import pytest

from tests.hostile import write_adversarial_tables
from tillhouse.session import build_session

# The tests run thousands of tiny plans once each, which is fastest with the C1 compiler and a small young generation.
_TEST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn800m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{_TEST_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("tillhouse-tests", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory) -> Path:
    return write_adversarial_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def embedded_database() -> str:
    """Return the JDBC URL of a new in-memory Derby database. No server or port is required."""
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles span many partitions, as large ones would."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
