"""Read and write findings and ledger rows as headerless CSV for exchange between installations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StructField,
    StructType,
    TimestampNTZType,
)

from flowfence.functions.text import (
    GAP_PATTERN,
    format_decimal_sql,
    gap_micros_sql,
    format_gap_sql,
    format_timestamp_micros_sql,
)
from flowfence.schemas import FINDINGS_SCHEMA, LEDGER_SCHEMA
from flowfence.sources.exports import export
from flowfence.sources.lines import ID_PATTERN, SECONDS_PATTERN, Field, LineFormat

_ID_FIELD = Field(ID_PATTERN)
_TIMESTAMP_FIELD = Field(SECONDS_PATTERN + "[.][0-9]{6}")
_INTEGER_FIELD = Field("[0-9]{1,9}")
_DECIMAL_FIELD = Field("[0-9]{1,9}(?:[.][0-9]+)?")
_BOOLEAN_FIELD = Field("true|false")
_GAP_FIELD = Field(GAP_PATTERN, gap_micros_sql)

FINDINGS_LINE = LineFormat(
    FINDINGS_SCHEMA,
    (
        _ID_FIELD,
        _TIMESTAMP_FIELD,
        _INTEGER_FIELD,
        _DECIMAL_FIELD,
        _BOOLEAN_FIELD,
        _GAP_FIELD,
        _TIMESTAMP_FIELD,
    ),
    separator=",",
    null_text="",
)
LEDGER_LINE = LineFormat(
    LEDGER_SCHEMA,
    (_ID_FIELD, _DECIMAL_FIELD, _TIMESTAMP_FIELD, _BOOLEAN_FIELD),
    separator=",",
    null_text="",
)


def _format_field_sql(column: StructField) -> str:
    if column.name == "gap_micros":
        return format_gap_sql(column.name)
    if isinstance(column.dataType, TimestampNTZType):
        return format_timestamp_micros_sql(column.name)
    if isinstance(column.dataType, FloatType | DoubleType):
        return format_decimal_sql(column.name)
    return column.name


def write_result_files(df: DataFrame, path: str) -> None:
    """Export findings or ledger rows to a directory, overwriting any previous export."""
    formatted_df = df.selectExpr(
        *[f"{_format_field_sql(column)} AS {column.name}" for column in df.schema]
    )
    export(
        df.sparkSession,
        path,
        lambda folder: formatted_df.write.csv(folder, nullValue=""),
    )


def read_result_files(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the export at ``path``, failing on any record that does not match ``schema``."""
    return spark.read.csv(path, schema, mode="FAILFAST")
