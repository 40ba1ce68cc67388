import os
from pathlib import Path

import pytest

from chartloom.session import build_session, overridden
from tests.odd_records import EdgeCaseGenerator
from tests.support import NON_UTC_CONF, NO_BROADCAST_CONF

# With tiny inputs, compilation and memory allocation dominate the runtime, not row processing.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
)
SMALL_DATA_CONF = {
    "spark.broadcast.compress": "false",
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.driver.memory": "3g",
    "spark.log.level": "ERROR",
    "spark.shuffle.compress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    storage_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))}
    storage_conf["spark.sql.warehouse.dir"] = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session(
        "chartloom-tests", "local[*]", SMALL_DATA_CONF | storage_conf
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    EdgeCaseGenerator().write(data_dir)
    return str(data_dir)


@pytest.fixture
def nothing_is_small(spark):
    with overridden(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def far_from_utc(spark):
    with overridden(spark, NON_UTC_CONF):
        yield
