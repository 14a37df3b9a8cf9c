import os
from pathlib import Path

import pytest

from tests import odd_tables
from tests.builders import append_parquet_file
from tests.sessions import LARGE_SCALE_CONF, NON_UTC_CONF
from tillwatch import settings
from tillwatch.session import build_session
from tillwatch.sources.tables import ALL_TABLES

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        settings.CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[4,2]",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "3g",
        # Test queries finish too quickly to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("tillwatch-tests", cores=4, conf=conf)
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    with settings.overridden(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def in_another_zone(spark):
    with settings.overridden(spark, NON_UTC_CONF):
        yield


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    return odd_tables.build_tables()


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory):
    """Write each edge-case table round-robin across three files, in reverse row order."""
    output_dir = tmp_path_factory.mktemp("odd")
    for table, rows in odd_rows.items():
        for part in range(3):
            append_parquet_file(output_dir, table, reversed(rows[part::3]))
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for table in ALL_TABLES:
        append_parquet_file(output_dir, table, [])
    return str(output_dir)
