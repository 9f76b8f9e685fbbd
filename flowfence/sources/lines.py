"""Strict parsing and validation of delimited text.

Spark's CSV reader trims, unquotes and coerces values. This module validates the raw text instead
and keeps invalid lines with their source location, so they can be returned to the data provider.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lit, rlike, row_number, split, when
from pyspark.sql.types import StructType

from flowfence.schemas import LINES_SCHEMA
from flowfence.sources.tables import read_table

ID_PATTERN = "[0-9]{1,18}"
SECONDS_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


@dataclass(frozen=True)
class Field:
    """A regex that a field must fully match, and an optional SQL conversion before the cast."""

    pattern: str
    convert_sql: Callable[[str], str] | None = None


@dataclass(frozen=True)
class LineFormat:
    """A delimited format with one field per ``schema`` column; ``null_text`` represents null."""

    schema: StructType
    fields: tuple[Field, ...]
    separator: str
    null_text: str

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add ``is_valid`` and the typed columns, which are all null for an invalid line."""
        null_pattern = re.escape(self.null_text)
        separator = re.escape(self.separator)
        line_pattern = separator.join(
            f"(?:{field.pattern}|{null_pattern})" for field in self.fields
        )
        is_well_formed = rlike("line_text", lit(rf"\A{line_pattern}\z"))
        tokenized = lines.withColumns(
            {
                "_texts": when(is_well_formed, split("line_text", separator)),
                "_null": lit(self.null_text),
            }
        )
        typed_columns, checks = {}, ["_texts IS NOT NULL"]
        for index, (column, field) in enumerate(
            zip(self.schema, self.fields, strict=True)
        ):
            raw_sql = f"nullif(_texts[{index}], _null)"
            value_sql = field.convert_sql(raw_sql) if field.convert_sql else raw_sql
            typed_columns[column.name] = expr(
                f"try_cast({value_sql} AS {column.dataType.simpleString()})"
            )
            # A well-formed field can still be an invalid date or overflow its type.
            checks.append(f"({raw_sql} IS NULL OR {column.name} IS NOT NULL)")
        validated = tokenized.withColumns(typed_columns).withColumn(
            "is_valid", expr(" AND ".join(checks))
        )
        return validated.selectExpr(
            *lines.columns,
            "is_valid",
            *[f"IF(is_valid, {name}, NULL) AS {name}" for name in typed_columns],
        )


def read_lines(
    spark: SparkSession, path: str, plain_text: bool = False, prefix: str = ""
) -> DataFrame:
    """Read lines from a lines table or text files, keeping file names that start with ``prefix``.

    With ``plain_text``, ``file_name`` is the full path and ``line_id`` increases within each file.
    IDs are derived from the input split's byte offset, so large files are numbered in parallel.
    """
    if not plain_text:
        return read_table(spark, path, LINES_SCHEMA).where(
            col("file_name").startswith(prefix)
        )
    raw_lines = spark.read.text(path).where(
        col("_metadata.file_name").startswith(prefix)
    )
    lines = raw_lines.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
        "value AS line_text",
    )
    split_window = Window.partitionBy("file_name", "split_start").orderBy("read_order")
    # At most n + 1 lines start in a split of n bytes, so doubling the offset avoids ID collisions.
    line_id = 2 * col("split_start") + row_number().over(split_window)
    return lines.withColumn("line_id", line_id).select(*LINES_SCHEMA.names)
