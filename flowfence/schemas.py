"""Schemas of the tables that the library reads and writes."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def _layout(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


READINGS_SCHEMA = _layout(
    detector_id=_LONG, starttime=_TIMESTAMP, vehicle_count=ShortType()
)

UNKEYED_READINGS_SCHEMA = _layout(starttime=_TIMESTAMP, vehicle_count=ShortType())

MESSAGES_SCHEMA = _layout(
    message_id=_LONG,
    detector_id=_LONG,
    starttime=_TIMESTAMP,
    vehicle_count=ShortType(),
    received_at=_TIMESTAMP,
)

LINES_SCHEMA = _layout(line_id=_LONG, file_name=_STRING, line_text=_STRING)

POINTS_SCHEMA = _layout(
    write_seq=_LONG,
    measurement=_STRING,
    tag_set=MapType(_STRING, _STRING),
    point_time=_TIMESTAMP,
    field_set=MapType(_STRING, _LONG),
)

CATALOG_SCHEMA = _layout(detector_id=_LONG)

FINDINGS_SCHEMA = _layout(
    checked_detector_id=_LONG,
    measurement_start_time=_TIMESTAMP,
    traffic_difference=IntegerType(),
    r2_fit=FloatType(),
    is_potential=BooleanType(),
    gap_micros=_LONG,
    insert_dt=_TIMESTAMP,
)

LEDGER_SCHEMA = _layout(
    checked_detector_id=_LONG,
    duration_in_seconds=FloatType(),
    insert_dt=_TIMESTAMP,
    is_total_duration=BooleanType(),
)

SETTINGS_SCHEMA = _layout(
    detector_id=_LONG,
    multiplier=DoubleType(),
    jump_threshold=IntegerType(),
    fraction=DoubleType(),
    wanted_diffs=ArrayType(_LONG),
)

VERDICTS_SCHEMA = _layout(
    review_id=_LONG, detector_id=_LONG, starttime=_TIMESTAMP, is_incident=BooleanType()
)


class SchemaError(ValueError):
    """Raised when a required column is missing or cannot be safely cast to the expected type."""


def require_columns(df: DataFrame, names: list[str]) -> None:
    """Raise ``SchemaError`` unless ``df`` has all the named columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(f"missing columns {missing}; found {df.columns}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema``, widening integers and rejecting other type mismatches."""
    require_columns(df, schema.names)
    dtypes = dict(df.dtypes)
    columns = []
    for field in schema:
        actual = dtypes[field.name]
        expected = field.dataType.simpleString()
        if actual == expected:
            columns.append(field.name)
        elif (
            expected in _INTEGER_TYPES
            and actual in _INTEGER_TYPES[: _INTEGER_TYPES.index(expected)]
        ):
            columns.append(f"CAST({field.name} AS {expected}) AS {field.name}")
        else:
            raise SchemaError(f"column {field.name} is {actual}, expected {expected}")
    return df if columns == df.columns else df.selectExpr(*columns)
