"""Shared fixtures: a session-scoped SparkSession and raw table directories."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.rows import write_landing_file
from tickwarden.session import local_session
from tickwarden.sources.schemas import RAW_TABLE_SCHEMAS

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone has a half-hour offset and DST; neither may affect results."""
    session = local_session(cores=4)
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark configuration until the end of the test."""
    original_conf = {}

    def override_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of raw tables with about 30,000 ticks."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return a directory of raw tables with enough labels and days to evaluate trained models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small raw tables with data quality issues and skew.

    A single (symbol, second) hot key accounts for a third of the rows.
    """
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory of empty raw tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in RAW_TABLE_SCHEMAS.items():
        write_landing_file(data_dir / f"{name}.parquet", schema, [])
    return str(data_dir)
