import os
from pathlib import Path

import pytest

from housebook.session import build_session
from housebook.sources.datasets import SCHEMAS
from housebook.sources.jdbc import embedded_database
from tests import awkward
from tests.support import add_parquet_file


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_dir, tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(shared_dir),
        # Tests run many code paths only briefly, so the optimizing JIT compiler would not pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    previous = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            previous.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in previous.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small tables still exercise partition boundaries."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="module")
def database(spark):
    with embedded_database(spark) as db:
        yield db


@pytest.fixture(scope="session")
def register_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in awkward.tables().items():
        for offset in range(3):
            add_parquet_file(data_dir, table, rows[offset::3])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        add_parquet_file(data_dir, table, [])
    return str(data_dir)
