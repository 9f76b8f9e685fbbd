"""Two-pass detection over chunks: count all changes, then filter for outliers.

Only the counts and selected readings are converted to Spark rows. The results match those
computed from ``sliced_history``.
"""

import sys
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField

from flowfence.operators.history import history_columns
from flowfence.plans.chunks import Arrays, Block, Chunked
from flowfence.plans.slices import Sliced
from flowfence.series import Series

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_changes(chunked: Chunked, series: Series, column: str) -> DataFrame:
    """Compute the ``value_counts`` of ``diff`` or ``abs_diff`` for each series."""
    keys, value_col = series.keys, series.value

    def count_block(block: Block) -> Arrays:
        own_indices = block.own_places()
        change = _compute_changes(block, own_indices, value_col)[column]
        changes = pa.table({"owner": block.owner[own_indices], "change": change})
        groups = changes.group_by(changes.column_names, use_threads=False)
        counts = groups.aggregate([("change", "count")])
        key_arrays = {key: block.slices[key].take(counts["owner"]) for key in keys}
        return key_arrays | {
            column: counts["change"],
            "occurrences": counts["change_count"],
        }

    count_fields = [StructField(name, LongType()) for name in (column, "occurrences")]
    slice_counts = chunked.map_blocks(
        count_block, [*chunked.slice_fields[: len(keys)], *count_fields]
    )
    return slice_counts.groupBy(*keys, column).agg(
        F.sum("occurrences").alias("occurrences")
    )


def filter_history_outside_fences(
    chunked: Chunked,
    series: Series,
    column: str,
    below: str | None = None,
    above: str | None = None,
    depth: int = 1,
    with_first: bool = False,
) -> Sliced:
    """Return the ``sliced_history`` rows whose ``diff`` or ``abs_diff`` is outside the fences.

    Args:
        below: Name of the attached lower fence column, if any.
        above: Name of the attached upper fence column, if any.
        with_first: Also keep the first row of each series, flagged with ``is_first``.
    """
    time_col = series.time
    value_col = series.value
    lag_cols = history_columns(depth)

    def filter_block(block: Block) -> Arrays:
        own_indices = block.own_places()
        change = _compute_changes(block, own_indices, value_col)[column].cast(
            pa.float64(), safe=False
        )
        mask = pc.and_(block.before(own_indices).is_null(), with_first)
        if below:
            mask = pc.or_kleene(mask, pc.less(change, block.column(below, own_indices)))
        if above:
            mask = pc.or_kleene(
                mask, pc.greater(change, block.column(above, own_indices))
            )
        indices = own_indices[pc.indices_nonzero(mask).to_numpy()]
        selected = block.take(indices) | _compute_changes(block, indices, value_col)
        selected["previous_time"] = block.rows[time_col].take(block.before(indices))
        for lag, name in enumerate(lag_cols, start=1):
            selected[name] = block.rows[value_col].take(block.before(indices, lag))
        return selected | (
            {"is_first": block.before(indices).is_null()} if with_first else {}
        )

    num_key_fields = len(series.keys) + 1
    types = {
        f.name: f.dataType
        for f in (*chunked.slice_fields[:num_key_fields], *chunked.row_fields)
    }
    types |= {"previous_time": types[time_col]} | dict.fromkeys(
        lag_cols, types[value_col]
    )
    types |= dict.fromkeys(("diff", "abs_diff"), LongType())
    types |= {"is_first": BooleanType()} if with_first else {}
    fields = [
        *map(StructField, types, types.values()),
        *chunked.slice_fields[num_key_fields:],
    ]
    return replace(chunked.chunks, rows=chunked.map_blocks(filter_block, fields))


def _compute_changes(block: Block, indices: np.ndarray, value_col: str) -> Arrays:
    values = block.rows[value_col].cast(pa.int64())
    diff = pc.subtract_checked(values.take(indices), values.take(block.before(indices)))
    return {"diff": diff, "abs_diff": pc.abs_checked(diff)}
