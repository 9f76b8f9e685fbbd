"""Detect sudden, anomalous changes in large road-traffic count datasets with Spark."""

from flowfence.operators.detectors import (
    detect_anomalies,
    detect_jumps,
    detect_outliers,
    detect_signed,
    explain_candidates,
)
from flowfence.operators.history import sliced_series, with_history
from flowfence.series import IdRange, Limits, Series
from flowfence.sources.readings import Columns
from flowfence.sources.tables import Table, read_table

__all__ = [
    "Columns",
    "IdRange",
    "Limits",
    "Series",
    "Table",
    "detect_anomalies",
    "detect_jumps",
    "detect_outliers",
    "detect_signed",
    "explain_candidates",
    "read_table",
    "sliced_series",
    "with_history",
]
