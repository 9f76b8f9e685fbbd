"""Data quality checks on raw readings: duplicates, conflicts, gaps and stuck counters."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lead, lit, row_number, when

from flowfence.functions.times import interval_sql, to_micros
from flowfence.operators.history import sliced_series, with_time_gap, with_history
from flowfence.plans.scratch import materialize
from flowfence.plans.slices import LOOKBACK_COL, SLICE_COL, split_into_slices
from flowfence.series import (
    SAMPLING_INTERVAL,
    GAP_THRESHOLD,
    MAX_COUNT_SERIES,
    READING_SERIES,
    REPORTING_TIMES,
)


def audit_readings(
    readings: DataFrame, gap_threshold: timedelta = GAP_THRESHOLD
) -> DataFrame:
    """Count nulls, duplicates, conflicts and gaps per detector. Null ids form their own group.

    Once sorted, each check needs at most two adjacent rows, so a single pass covers them all.
    """
    sliced = split_into_slices(
        readings, ["detector_id"], ["starttime", "vehicle_count"], lead_in=1
    )
    window = sliced.window
    lagged = sliced.with_columns(
        {
            "has_previous": row_number().over(window) > 1,
            "previous_time": lag("starttime").over(window),
            "previous_count": lag("vehicle_count").over(window),
        }
    )
    is_duplicate = "has_previous AND starttime <=> previous_time AND vehicle_count <=> previous_count"
    is_conflict = "starttime = previous_time AND vehicle_count <> previous_count"
    metrics = [
        "count(*) AS row_count",
        "count_if(starttime IS NULL) AS null_times",
        "count_if(vehicle_count IS NULL) AS null_counts",
        "count_if(vehicle_count < 0) AS negative_counts",
        f"count_if({is_duplicate}) AS repeated_rows",
        f"count(DISTINCT IF({is_conflict}, starttime, NULL)) AS conflicting_times",
        f"count_if(gap_micros >= {to_micros(gap_threshold)}) AS holes",
        "nullif(max(gap_micros), 0) AS longest_gap_micros",
    ]
    return (
        with_time_gap(lagged.result()).groupBy("detector_id").agg(*map(expr, metrics))
    )


def find_distinct_gaps(readings: DataFrame) -> DataFrame:
    """Return each detector's distinct sampling intervals, numbered in ascending order.

    The null interval of the first reading sorts last. A high-volume detector with irregular
    timestamps has millions of distinct intervals, so the numbering is also done in slices.
    """
    gaps = with_time_gap(with_history(readings, REPORTING_TIMES))
    distinct_gaps = materialize(gaps.select("detector_id", "gap_micros").distinct())
    sliced = split_into_slices(distinct_gaps, ["detector_id"], ["gap_micros"])
    numbered = sliced.running_sums(gap_no=lit(1)).result()
    return numbered.select("detector_id", "gap_no", "gap_micros")


def count_concurrent_outages(
    readings: DataFrame, gap_threshold: timedelta = GAP_THRESHOLD
) -> DataFrame:
    """Count the ``silent`` detectors at each ``moment`` when outages ``began`` or ``ended``."""
    outages = with_history(readings, REPORTING_TIMES).where(
        f"starttime - previous_time >= {interval_sql(gap_threshold)}"
    )
    events = materialize(
        outages.selectExpr(
            "stack(2, previous_time, 1, 0, starttime, 0, 1) AS (moment, began, ended)"
        )
        .groupBy("moment")
        .agg(F.sum("began").alias("began"), F.sum("ended").alias("ended"))
    )
    timeline = split_into_slices(events, [], ["moment"])
    return timeline.running_sums(silent=expr("began - ended")).result()


def fill_short_gaps(
    readings: DataFrame,
    min_gap: timedelta = GAP_THRESHOLD,
    max_gap: timedelta = timedelta(minutes=15),
    sampling_interval: timedelta = SAMPLING_INTERVAL,
) -> DataFrame:
    """Generate the readings missing from short gaps, with a linearly interpolated ``estimate``."""
    step_micros = to_micros(sampling_interval)
    gaps = with_history(readings, MAX_COUNT_SERIES).where(
        f"starttime - previous_time BETWEEN {interval_sql(min_gap)} AND {interval_sql(max_gap)}"
    )
    return (
        with_time_gap(gaps)
        .where(f"gap_micros > {step_micros}")
        .selectExpr(
            "*", f"explode(sequence(1, (gap_micros - 1) div {step_micros})) AS tick"
        )
        .selectExpr(
            "detector_id",
            f"previous_time + tick * {interval_sql(sampling_interval)} AS starttime",
            f"(previous_1 * gap_micros + diff * tick * {step_micros}) / gap_micros AS estimate",
        )
    )


def stuck_runs(readings: DataFrame, min_length: int = 20) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive readings with the same vehicle count.

    Run segments are detected within each slice. Only segments at a slice boundary can continue
    into another slice, so only those are merged per detector.
    """
    sliced = sliced_series(readings, READING_SERIES, lead_in=1)
    window = sliced.window
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_run_start = expr(f"NOT ({LOOKBACK_COL} OR vehicle_count <=> previous_count)")
    is_segment_start = is_run_start | col("follows_lead_in")
    window_cols = {
        "place": row_number().over(window),
        "previous_count": lag("vehicle_count").over(window),
        "follows_lead_in": lag(LOOKBACK_COL).over(window),
        "next_count": lead("vehicle_count").over(window),
        "next_time": lead("starttime").over(window),
    }
    annotated = sliced.with_columns(window_cols).with_columns(
        {
            "piece_no": count_if(is_run_start).over(running_window),
            "first_place": F.max(when(is_segment_start, col("place"))).over(
                running_window
            ),
            "first_time": F.max(when(is_segment_start, col("starttime"))).over(
                running_window
            ),
        }
    )
    # Represent each segment by its last row. A groupBy would keep state for nearly every reading.
    segments = (
        annotated.own_rows()
        .where("vehicle_count IS NOT NULL AND NOT vehicle_count <=> next_count")
        .selectExpr(
            "*",
            "starttime AS last_time",
            "place - first_place + 1 AS readings",
            "piece_no = 0 OR next_time IS NULL AS at_edge",
        )
        .where(f"at_edge OR readings >= {min_length}")
        .withColumn("inner_slice", expr(f"IF(at_edge, NULL, {SLICE_COL})"))
    )
    # Segment 0 continues the last run of the previous slice.
    segment_window = Window.partitionBy("detector_id", "inner_slice").orderBy(
        SLICE_COL, "piece_no"
    )
    return (
        segments.withColumn(
            "run_no", expr("count_if(piece_no > 0)").over(segment_window)
        )
        .groupBy("detector_id", "inner_slice", "run_no", "vehicle_count")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("readings").alias("readings"),
        )
        .where(f"readings >= {min_length}")
        .select("detector_id", "first_time", "last_time", "vehicle_count", "readings")
    )
