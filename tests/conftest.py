"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flowfence.plans.cuts import MIN_SLICE_ROWS_SETTING
from flowfence.queries.inputs import TABLE_SCHEMAS
from tests.awkward import write_edge_case_tables
from tests.support import write_rows


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The tests run thousands of tiny jobs, so planning and codegen dominate the runtime.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Use a time zone with DST to expose unintended shifts of wall-clock timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        # Use tiny slices so that even short test series are split.
        .config(MIN_SLICE_ROWS_SETTING, "64")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table, schema in TABLE_SCHEMAS.items():
        write_rows(data_dir / f"{table}.parquet", [], schema)
    return str(data_dir)
