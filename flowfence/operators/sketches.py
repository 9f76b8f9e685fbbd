"""Approximate aggregates using mergeable sketches, whose memory use is independent of the input."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from flowfence.functions.fences import upper_fence_sql
from flowfence.functions.times import bucket_start
from flowfence.operators.rollups import GRAINS
from flowfence.series import IQR_MULTIPLIER


def approx_fences(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    multiplier: float = IQR_MULTIPLIER,
    rank_error: float = 0.002,
) -> DataFrame:
    """Compute the exact ``total``, approximate quartiles and upper fence per non-empty series.

    The quartiles are observed values whose rank is off by at most ``rank_error * total``.
    """
    quartiles = percentile_approx(column, [0.25, 0.75], math.ceil(1 / rank_error))
    return (
        df.where(f"{column} IS NOT NULL")
        .groupBy(*keys)
        .agg(expr("count(*) AS total"), quartiles.alias("quartiles"))
        .selectExpr(*keys, "total", "quartiles[0] AS q1", "quartiles[1] AS q3")
        .selectExpr("*", f"{upper_fence_sql(multiplier)} AS upper_fence")
    )


def approx_common_values(
    df: DataFrame, keys: Sequence[str], column: str, support: float = 0.01
) -> DataFrame:
    """Find all values with a relative frequency of at least ``support`` in their series.

    Values below ``support / 2`` are never returned. The frequent-items sketch is sized so that the
    error in ``occurrences`` is under ``support / 4`` of the series total, so filtering estimates
    at ``0.75 * support`` satisfies both bounds.
    """
    top_k = math.ceil(2 / support)
    max_items_tracked = math.ceil(16 / support)
    return (
        df.where(f"{column} IS NOT NULL")
        .groupBy(*keys)
        .agg(
            expr("count(*) AS total"),
            expr(f"approx_top_k({column}, {top_k}, {max_items_tracked}) AS top"),
        )
        .selectExpr(*keys, "total", f"inline(top) AS ({column}, occurrences)")
        .where(f"occurrences >= {0.75 * support}D * total")
        .drop("total")
    )


def approx_coverage(readings: DataFrame, precision: int = 13) -> DataFrame:
    """Count rows exactly and estimate distinct detectors and readings, per hour and per day.

    Daily estimates merge the hourly HyperLogLog sketches, so the table is scanned once. The
    standard error is about ``1.04 / sqrt(2 ** precision)``.
    """
    hourly = (
        readings.where("detector_id IS NOT NULL")
        .groupBy(bucket_start("starttime", GRAINS["hour"]).alias("hour"))
        .agg(
            expr("count(*) AS row_count"),
            expr(f"hll_sketch_agg(detector_id, {precision}) AS detectors"),
            expr(
                f"hll_sketch_agg(xxhash64(detector_id, starttime), {precision}) AS readings"
            ),
        )
    )
    day_sql = "CAST(date(hour) AS TIMESTAMP_NTZ)"
    return (
        hourly.selectExpr(
            "*", f"stack(2, 'hour', hour, 'day', {day_sql}) AS (grain, bucket_start)"
        )
        .groupBy("grain", "bucket_start")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(detectors)) AS detectors"),
            expr("hll_sketch_estimate(hll_union_agg(readings)) AS readings"),
        )
    )
