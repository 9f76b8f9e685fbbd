"""Import and export of readings and results: dumps, databases, CSV files and replay files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from flowfence.jobs.detection import ResultTables, run_detection
from flowfence.plans.scratch import materialize
from flowfence.plans.slices import split_into_slices
from flowfence.schemas import (
    FINDINGS_SCHEMA,
    LEDGER_SCHEMA,
    LINES_SCHEMA,
    READINGS_SCHEMA,
)
from flowfence.series import IdRange, Limits
from flowfence.sources.database import DatabaseTable
from flowfence.sources.dump import READINGS_TABLE, parse_dump
from flowfence.sources.exports import export
from flowfence.sources.lines import read_lines
from flowfence.sources.readings import Columns
from flowfence.sources.result_files import (
    FINDINGS_LINE,
    LEDGER_LINE,
    read_result_files,
    write_result_files,
)
from flowfence.sources.tables import Table, read_table

CHUNK_ROWS = 1000

_DELIVERED_FINDINGS_SCHEMA = """detector_id BIGINT, starttime TIMESTAMP_NTZ, abs_diff BIGINT, r2 FLOAT,
    is_potential BOOLEAN, gap_text STRING, insert_dt TIMESTAMP_NTZ"""


def _write_with_quarantine(
    parsed_df: DataFrame, schema: StructType, target: str, quarantine: str
) -> DataFrame:
    """Overwrite ``target`` with valid rows and ``quarantine`` with invalid lines, parsing once.

    Returns each line's validation result, keyed by ``file_name`` and ``line_id``.
    """
    spark = parsed_df.sparkSession
    validated_df = materialize(
        parsed_df.withColumn("line_text", expr("IF(is_valid, NULL, line_text)"))
    )
    Table(spark, quarantine, LINES_SCHEMA).replace(validated_df.where("NOT is_valid"))
    Table(spark, target, schema).replace(validated_df.where("is_valid"))
    return validated_df.select("file_name", "line_id", "is_valid", *schema.names)


def load_dump(
    spark: SparkSession,
    dump: str,
    target: str,
    quarantine: str,
    plain_text: bool = False,
    table: str = READINGS_TABLE,
) -> DataFrame:
    """Load readings from a database dump and return each data line's validation result."""
    parsed_df = parse_dump(read_lines(spark, dump, plain_text), table)
    return _write_with_quarantine(parsed_df, READINGS_SCHEMA, target, quarantine)


def load_database(
    spark: SparkSession,
    database: DatabaseTable,
    target: str,
    ids: IdRange = IdRange(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Load the readings table from a relational database."""
    return Table(spark, target, READINGS_SCHEMA).replace(
        database.readings(spark, columns, ids)
    )


def import_findings(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    plain_text: bool = False,
    prefix: str = "findings",
) -> DataFrame:
    """Load findings from the CSV files whose names start with ``prefix``.

    Overwrites any previous load. Returns each line's validation result.
    """
    lines_df = read_lines(spark, source, plain_text, prefix)
    return _write_with_quarantine(
        FINDINGS_LINE.parse(lines_df), FINDINGS_SCHEMA, target, quarantine
    )


def import_ledger(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    plain_text: bool = False,
    prefix: str = "ledger",
) -> DataFrame:
    """Load ledger rows from the CSV files whose names start with ``prefix``.

    Overwrites any previous load. Returns each line's validation result.
    """
    lines_df = read_lines(spark, source, plain_text, prefix)
    return _write_with_quarantine(
        LEDGER_LINE.parse(lines_df), LEDGER_SCHEMA, target, quarantine
    )


def export_findings(spark: SparkSession, source: str, target: str) -> None:
    """Export a findings table as headerless CSV files, overwriting any previous export."""
    write_result_files(read_table(spark, source, FINDINGS_SCHEMA), target)


def export_ledger(spark: SparkSession, source: str, target: str) -> None:
    """Export a ledger as headerless CSV files, overwriting any previous export."""
    write_result_files(read_table(spark, source, LEDGER_SCHEMA), target)


def export_in_time_order(
    spark: SparkSession, source: str, target: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Export all readings globally sorted by time, with row and chunk numbers.

    Each sorted slice is written by the task with the same index, so reading the files in filename
    order yields sorted rows and no second shuffle is needed.
    """
    readings_df = read_table(spark, source, READINGS_SCHEMA)
    sort_columns = ["starttime", "detector_id", "vehicle_count"]
    sliced = split_into_slices(readings_df, [], sort_columns, required=["detector_id"])
    chunk_no_sql = f"(row_no - 1) div {chunk_rows} + 1 AS chunk_no"
    numbered_df = sliced.globally_numbered("row_no").selectExpr(
        "row_no", chunk_no_sql, *READINGS_SCHEMA.names
    )
    export(spark, target, numbered_df.write.parquet)
    return spark.read.schema(numbered_df.schema).parquet(target)


def dump_to_findings(
    spark: SparkSession,
    dump: str,
    output: str,
    plain_text: bool = False,
    limits: Limits = Limits(),
) -> DataFrame:
    """Load a dump, run detection, export the results as CSV and return the exported findings.

    ``output`` receives the readings, quarantine, catalog, findings and ledger tables, plus two
    exports: findings_csv (this run's findings) and ledger_csv (the full ledger).
    """
    load_dump(spark, dump, f"{output}/readings", f"{output}/quarantine", plain_text)
    findings_df = run_detection(spark, f"{output}/readings", output, limits)
    write_result_files(
        findings_df.select(*FINDINGS_SCHEMA.names), f"{output}/findings_csv"
    )
    write_result_files(
        ResultTables(spark, output).ledger.read(), f"{output}/ledger_csv"
    )
    return read_result_files(
        spark, f"{output}/findings_csv", _DELIVERED_FINDINGS_SCHEMA
    )
