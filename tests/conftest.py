"""Shared fixtures for the Spark session and input table directories."""

import os
from pathlib import Path

import pytest

from snapledger.session import build_session
from snapledger.sources.tables import INPUT_TABLES
from tests import awkward
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "snapledger tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_rows(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd_rows"), **awkward.tables())


@pytest.fixture(scope="session")
def odd_rows_partitioned(spark, odd_rows, tmp_path_factory) -> str:
    """Write the edge-case rows partitioned by snapshot, day or source, as in a large deployment."""
    partitioned_dir = str(tmp_path_factory.mktemp("partitioned"))
    for table in INPUT_TABLES:
        df = table.read(spark, odd_rows)
        candidate_cols = ("snapshot_id", "transaction_date", "source_id", "pos")
        partition_col = next(name for name in candidate_cols if name in df.columns)
        df.write.partitionBy(partition_col).parquet(table.path(partitioned_dir))
    return partitioned_dir


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("no_rows"))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def inputs(tmp_path):
    """Return a function that appends files to the input tables and returns their directory."""
    return lambda **tables: write_inputs(tmp_path / "input", **tables)
