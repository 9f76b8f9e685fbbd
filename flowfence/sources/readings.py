"""Load readings from tables with configurable column names."""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from flowfence.schemas import READINGS_SCHEMA, conform_to_schema, require_columns
from flowfence.series import IdRange
from flowfence.sources.tables import read_table

_WIDENED_READINGS_SCHEMA = StructType(
    [*READINGS_SCHEMA[:2], StructField("vehicle_count", LongType())]
)


@dataclass(frozen=True)
class Columns:
    """Source column names for the detector id, timestamp and integer count."""

    key_column: str = "detector_id"
    time_column: str = "starttime"
    value_column: str = "vehicle_count"


def read_readings(
    spark: SparkSession,
    path: str,
    columns: Columns = Columns(),
    ids: IdRange = IdRange(),
) -> DataFrame:
    """Load readings for a range of detector ids, renaming columns to the canonical names."""
    source_df = read_table(spark, path)
    source_cols = list(astuple(columns))
    require_columns(source_df, source_cols)
    readings = source_df.select(*source_cols).toDF(*READINGS_SCHEMA.names)
    has_wide_count = dict(readings.dtypes)["vehicle_count"] in ("int", "bigint")
    schema = _WIDENED_READINGS_SCHEMA if has_wide_count else READINGS_SCHEMA
    return conform_to_schema(readings, schema).where(ids.condition("detector_id"))
