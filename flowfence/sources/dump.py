"""Parse readings from a plain-text dump of a relational database."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from flowfence.plans.slices import split_into_slices
from flowfence.schemas import READINGS_SCHEMA
from flowfence.sources.lines import ID_PATTERN, SECONDS_PATTERN, Field, LineFormat

# Table rows are tab-delimited lines between a COPY header and an end marker.
BLOCK_HEADER = "COPY "
BLOCK_END = "\\."
READINGS_TABLE = "public.traffic"

READING_LINE = LineFormat(
    READINGS_SCHEMA,
    (
        Field(ID_PATTERN),
        Field(SECONDS_PATTERN + "(?:[.][0-9]{1,6})?"),
        Field("-?[0-9]{1,5}"),
    ),
    separator="\t",
    null_text="\\N",
)


def extract_data_lines(lines: DataFrame, table: str = READINGS_TABLE) -> DataFrame:
    """Return lines whose nearest preceding marker in the file is a COPY header for ``table``."""
    text = col("line_text")
    is_marker = text.startswith(BLOCK_HEADER) | (text == BLOCK_END)
    is_table_header = text.startswith(f"{BLOCK_HEADER}{table} ")
    marker = when(is_marker, struct("line_id", is_table_header.alias("opens_table")))
    with_marker = split_into_slices(lines, ["file_name"], ["line_id"]).running_maxima(
        marker=marker
    )
    return (
        with_marker.result()
        .where("marker.opens_table AND marker.line_id < line_id")
        .drop("marker")
    )


def parse_dump(lines: DataFrame, table: str = READINGS_TABLE) -> DataFrame:
    """Parse each data line of ``table``, adding the reading columns and an ``is_valid`` flag."""
    return READING_LINE.parse(extract_data_lines(lines, table))
