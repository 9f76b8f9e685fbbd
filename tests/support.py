"""Shared test helpers for building small tables and comparing results with reference SQL."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from flowfence.queries.inputs import TABLE_SCHEMAS
from flowfence.schemas import READINGS_SCHEMA

# The session time zone has a DST gap (02:00-03:00) on this date. Wall-clock times must not shift.
START_TIME = datetime(2025, 3, 9, 1, 45)


def at(step: float) -> datetime:
    """Return the timestamp `step` 90-second intervals after START_TIME."""
    return START_TIME + timedelta(seconds=90 * step)


def make_series_rows(
    detector_id: int | None, counts: Iterable[int | None]
) -> list[tuple]:
    """Build readings for one detector at the regular 90-second interval."""
    return [(detector_id, at(step), count) for step, count in enumerate(counts)]


def make_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from row tuples."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_dataframe(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: StructType | str = READINGS_SCHEMA,
) -> DataFrame:
    """Build a DataFrame from row tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_rows(
    path: Path, rows: Sequence[tuple], schema: StructType = READINGS_SCHEMA
) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def bag(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.selectExpr(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


@contextmanager
def configured(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Set a config option on the shared session and unset it on exit."""
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


@dataclass
class IOMetrics:
    """Total rows read, written and shuffled, plus the maximum shuffle read and write per task."""

    read: int = 0
    written: int = 0
    shuffled: int = 0
    largest_task: int = 0
    largest_sender: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[IOMetrics]:
    """Yield I/O metrics for all jobs in the block, populated from Spark's event log on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = IOMetrics()
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_text().splitlines())

    for task in filter(None, (event.get("Task Metrics") for event in events)):
        metrics.read += task["Input Metrics"]["Records Read"]
        metrics.written += task["Output Metrics"]["Records Written"]
        shuffle_written = task["Shuffle Write Metrics"]["Shuffle Records Written"]
        metrics.shuffled += shuffle_written
        metrics.largest_sender = max(metrics.largest_sender, shuffle_written)
        shuffle_read = task["Shuffle Read Metrics"]["Total Records Read"]
        metrics.largest_task = max(metrics.largest_task, shuffle_read)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(conn.sql(sql))


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = [
        (
            pa.array(map(str, column.to_pylist()), pa.string())
            if pa.types.is_list(column.type)
            else column
        )
        for column in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and rounding in doubles."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_float64(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"
