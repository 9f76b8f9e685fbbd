"""Rollups of time series to coarser grains."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowfence.functions.times import bucket_start
from flowfence.operators.history import resolve_overwrites
from flowfence.series import POINT_SERIES, Series

GRAINS = {"hour": timedelta(hours=1), "day": timedelta(days=1)}
_MEASURES = {
    "points": F.sum,
    "count_sum": F.sum,
    "count_min": F.min,
    "count_max": F.max,
}


def to_single_point_buckets(
    points: DataFrame, series: Series = POINT_SERIES
) -> DataFrame:
    """Convert each point's latest version to its own bucket, the finest grain for ``roll_up``."""
    return resolve_overwrites(points, series).selectExpr(
        *series.keys,
        f"{series.time} AS bucket_start",
        "1L AS points",
        *[
            f"bigint({series.value}) AS {name}"
            for name in ("count_sum", "count_min", "count_max")
        ],
    )


def roll_up(
    buckets: DataFrame, interval: timedelta, series: Series = POINT_SERIES
) -> DataFrame:
    """Aggregate finer buckets into clock-aligned buckets of length ``interval``."""
    grouped = buckets.groupBy(
        *series.keys, bucket_start("bucket_start", interval).alias("start")
    )
    totals = grouped.agg(
        *[agg_func(name).alias(name) for name, agg_func in _MEASURES.items()]
    )
    return totals.withColumnRenamed("start", "bucket_start")
