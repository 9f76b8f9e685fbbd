"""Schemas and loaders for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flowfence import schemas
from flowfence.plans.scratch import create_scratch_path
from flowfence.sources.tables import Table, read_table

TABLE_SCHEMAS = {
    "traffic": schemas.READINGS_SCHEMA,
    "traffic_extract": schemas.UNKEYED_READINGS_SCHEMA,
    "traffic_feed": schemas.MESSAGES_SCHEMA,
    "dump_lines": schemas.LINES_SCHEMA,
    "sensor_points": schemas.POINTS_SCHEMA,
    "past_findings": schemas.FINDINGS_SCHEMA,
    "run_ledger": schemas.LEDGER_SCHEMA,
    "result_lines": schemas.LINES_SCHEMA,
    "detector_settings": schemas.SETTINGS_SCHEMA,
    "reading_reviews": schemas.VERDICTS_SCHEMA,
}

DETECTOR_KEYS = ["detector_id"]


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table and validate its schema."""
    return read_table(
        spark, get_table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def create_writable_copy(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Create a scratch table seeded from an input table and return its path."""
    scratch_table = Table(spark, create_scratch_path(spark), TABLE_SCHEMAS[table_name])
    scratch_table.start_from(get_table_path(data_dir, table_name))
    return scratch_table.path
