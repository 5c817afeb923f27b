import os
from pathlib import Path

import pytest

from tests.odd_market import write_edge_case_market
from tickloom.operators.slices import SLICE_ROWS_CONF
from tickloom.runtime import build_session

# Tests run many short jobs, so fast JIT warm-up matters more than peak performance.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            # Non-UTC, with a DST gap on 2025-03-09: results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def market() -> str:
    """Return the directory containing realistic test data for all market tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with ties, nulls and unusual strings."""
    data_dir = tmp_path_factory.mktemp("odd_market")
    write_edge_case_market(data_dir)
    return str(data_dir)


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that small groups are split the way very large ones are."""
    spark.conf.set(SLICE_ROWS_CONF, 4)
    yield
    spark.conf.unset(SLICE_ROWS_CONF)
