"""Arithmetic on wall-clock timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these timestamps through the session
time zone, which shifts them at daylight saving transitions. These helpers avoid that conversion.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import window


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_duration_string(duration: timedelta) -> str:
    """Format a duration for Spark windows, triggers and watermarks."""
    return f"{to_micros(duration)} microseconds"


def interval_sql(duration: timedelta) -> str:
    """Format a duration as a SQL interval literal."""
    return f"INTERVAL {to_duration_string(duration)}"


def micros_between_sql(start: str, end: str) -> str:
    """Build SQL for the exact number of microseconds from ``start`` to ``end``."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(19, 6)) * 1000000 AS BIGINT)"


def bucket_start(time_column: str, duration: timedelta) -> Column:
    """Return the start of a timestamp's tumbling window. Rows with a null timestamp are dropped."""
    return window(time_column, to_duration_string(duration)).start
