"""Data skipping for streaming tables, so each batch reads only the data it affects.

Rows are sorted by *cell*, a combination of hour and detector hash bucket. A batch affects all
buckets of the latest hours, plus a few older cells for late messages. These become range predicates
on the scan, and Parquet skips every page outside them.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowfence.sources.tables import Table

CELL_COL = "cell"
EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01'"
BUCKETS = 256
# Caps the predicate size. Above this, the closest ranges are merged and their gaps are read too.
MAX_RANGES = 128


def hour_number_sql(time_expr: str) -> str:
    """Return SQL for a wall-clock timestamp's hours since the epoch, floored from whole seconds."""
    return f"floor(CAST({time_expr} - {EPOCH_SQL} AS BIGINT) / 3600)"


def with_cell(df: DataFrame, time_expr: str) -> DataFrame:
    """Add the cell column, derived from each row's detector id and timestamp."""
    bucket = f"pmod(xxhash64(detector_id), {BUCKETS})"
    return df.withColumn(
        CELL_COL, expr(f"{hour_number_sql(time_expr)} * {BUCKETS} + {bucket}")
    )


def open_cell_table(spark: SparkSession, path: str, columns_ddl: str) -> Table:
    """Open a table with the given columns plus the cell column, which upsert keys must include."""
    return Table(spark, path, f"{columns_ddl}, {CELL_COL} BIGINT", sort_by=CELL_COL)


def build_cell_predicate(df: DataFrame) -> str:
    """Build a ``Table.read`` predicate matching every cell in ``df``, and possibly a few others."""
    predicates = [
        f"{CELL_COL} BETWEEN {low} AND {high}"
        for low, high in collect_covering_ranges(df, CELL_COL)
    ]
    return " OR ".join(predicates) or "false"


def collect_covering_ranges(df: DataFrame, value_expr: str) -> list[tuple[int, int]]:
    """Return inclusive ranges, largest first, covering every value of a cell or hour expression.

    Distinct values are collected to the driver. Their count is bounded by the time span of the
    data, regardless of the number of rows.
    """
    values = np.sort(df.selectExpr(value_expr).distinct().toArrow()[0].to_numpy())
    if not len(values):
        return []
    gaps = np.diff(values)
    top_gap_indices = np.argsort(-gaps)[: MAX_RANGES - 1]
    runs = np.split(values, np.sort(top_gap_indices[gaps[top_gap_indices] > 1]) + 1)
    return [(int(run[0]), int(run[-1])) for run in sorted(runs, key=len, reverse=True)]
