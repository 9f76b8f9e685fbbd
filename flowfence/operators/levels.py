"""Level shift detection using binary segmentation.

A boundary (the ``border`` column) precedes a reading and stores its timestamp along with the
count, sum and sum of squares of all earlier values in the series. A segment is a pair of
boundaries, ``low`` and ``high``, so its mean, its cost and the gain of any split can be computed
from these prefix sums without sorting the readings again.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    lead,
    least,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
)

from flowfence.operators.history import sliced_series
from flowfence.operators.selection import filter_valid_readings
from flowfence.plans.scratch import materialize, release_materialized
from flowfence.series import READING_SERIES

# Join segments to boundaries in bands of this many rows to spread long segments across tasks.
BAND_ROWS = 2**15


def detect_level_shifts(
    readings: DataFrame,
    max_depth: int = 4,
    shortest: int = 40,
    min_gain_divisor: int = 10,
) -> DataFrame:
    """Split each series into segments with different mean vehicle counts.

    Segments are split recursively, up to ``max_depth`` levels, at the point that most reduces the
    sum of squared deviations from the mean. Each level takes one join and one aggregation over
    all series.

    Args:
        shortest: Minimum number of readings on each side of a split.
        min_gain_divisor: A split must reduce segment cost by more than ``cost / min_gain_divisor``.
    """
    boundaries = materialize(_compute_boundaries(filter_valid_readings(readings)))
    segments = materialize(_initial_segments(boundaries))
    selected_boundaries = segments.selectExpr(
        "detector_id", "explode(array(low, high)) AS border"
    )
    for _ in range(max_depth):
        splits = materialize(
            _find_best_splits(segments, boundaries, shortest, min_gain_divisor)
        )
        if splits.isEmpty():
            break
        selected_boundaries = selected_boundaries.union(
            splits.select("detector_id", "border")
        )
        subsegments_sql = "stack(2, low, border, border, high) AS (low, high)"
        segments = splits.selectExpr("detector_id", subsegments_sql)
    release_materialized(boundaries)
    return _segments_from_boundaries(selected_boundaries)


def _compute_boundaries(readings: DataFrame) -> DataFrame:
    count = col("vehicle_count").cast("long")
    prefix_sums = sliced_series(readings, READING_SERIES).running_sums(
        n=lit(1), total=count, squares=count * count
    )
    boundary = struct(
        (col("n") - 1).alias("n"),
        (col("total") - count).alias("total"),
        (col("squares") - count * count).alias("squares"),
        "starttime",
    )
    return prefix_sums.result().select(
        "detector_id", boundary.alias("border"), count.alias("count")
    )


def _initial_segments(boundaries: DataFrame) -> DataFrame:
    low_fields = (
        "0L AS n, 0L AS total, 0L AS squares, min(border.starttime) AS starttime"
    )
    high_fields = """count(*) AS n, sum(count) AS total, sum(count * count) AS squares,
        max(border.starttime) AS starttime"""
    endpoints = expr(f"struct({low_fields}) AS low"), expr(
        f"struct({high_fields}) AS high"
    )
    return boundaries.groupBy("detector_id").agg(*endpoints)


def _field_difference(start_col: str, end_col: str, field: str) -> Column:
    return expr(f"double({end_col}.{field} - {start_col}.{field})")


def _find_best_splits(
    segments: DataFrame, boundaries: DataFrame, shortest: int, min_gain_divisor: int
) -> DataFrame:
    """Return each segment's qualifying split with the highest gain, taking the earliest on ties."""
    size = _field_difference("low", "high", "n")
    total = _field_difference("low", "high", "total")
    left_size = _field_difference("low", "border", "n")
    right_size = _field_difference("border", "high", "n")
    # Gain and cost are both scaled by the segment size to keep their terms integer-valued.
    imbalance = size * _field_difference("low", "border", "total") - left_size * total
    gain = try_divide(imbalance * imbalance, left_size * right_size)
    cost = size * _field_difference("low", "high", "squares") - total * total

    bands = f"explode(sequence(low.n div {BAND_ROWS}, high.n div {BAND_ROWS})) AS band"
    splittable_segments = segments.where(size >= 2 * shortest).selectExpr("*", bands)
    return (
        boundaries.selectExpr("*", f"border.n div {BAND_ROWS} AS band")
        .join(splittable_segments, ["detector_id", "band"])
        .where(
            (least(left_size, right_size) >= shortest)
            & (gain > cost / min_gain_divisor)
        )
        .groupBy("detector_id", "low", "high")
        .agg(max_by("border", struct(gain, right_size)).alias("border"))
    )


def _segments_from_boundaries(boundaries: DataFrame) -> DataFrame:
    window = Window.partitionBy("detector_id").orderBy("border.n")
    pairs = boundaries.withColumns(
        {"segment_no": row_number().over(window), "next": lead("border").over(window)}
    )
    return pairs.where("next IS NOT NULL").selectExpr(
        "detector_id",
        "segment_no",
        "border.starttime AS first_time",
        "next.n - border.n AS readings",
        "(next.total - border.total) / (next.n - border.n) AS mean_count",
    )
