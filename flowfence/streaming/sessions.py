"""Sessionize the live feed into periods of continuous reporting.

Spark's session windows require a watermark, but the feed's lateness is unbounded. Timestamps are
never retracted, however, so sessions can only grow or merge: each micro-batch merges its new
timestamps into the neighboring stored sessions, and rewrites only those that have changed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, struct

from flowfence.functions.times import interval_sql
from flowfence.operators.selection import select_series, build_series_catalog
from flowfence.operators.stretches import Sessionizer
from flowfence.plans.scratch import materialized
from flowfence.schemas import MESSAGES_SCHEMA
from flowfence.series import GAP_THRESHOLD
from flowfence.sources.tables import Table
from flowfence.streaming import cells
from flowfence.streaming.runner import TriggerConfig, read_stream, run_stream

_TIMES_SCHEMA = "detector_id BIGINT, starttime TIMESTAMP_NTZ"
_SESSIONS_SCHEMA = "detector_id BIGINT, first_time TIMESTAMP_NTZ, last_time TIMESTAMP_NTZ, readings BIGINT"
_DETECTOR_KEYS = ["detector_id"]
_SESSION_KEYS = [*_DETECTOR_KEYS, "first_time", "last_time"]


def track_sessions(
    spark: SparkSession,
    feed: str,
    output: str,
    hole: timedelta = GAP_THRESHOLD,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each detector's sessions in the ``sessions`` table, with gap threshold ``hole``."""
    times_table = cells.open_cell_table(spark, f"{output}/times", _TIMES_SCHEMA)
    sessions_table = Table(
        spark, f"{output}/sessions", _SESSIONS_SCHEMA, sort_by="last_time"
    )
    batch_sessionizer = Sessionizer(hole, {"readings": F.sum})
    merge_sessionizer = Sessionizer(
        hole, {"readings": F.sum, "is_new": F.max, "earlier": collect_list}
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        batch_times = cells.with_cell(
            batch_df.select("detector_id", "starttime").dropna(), "starttime"
        )
        existing_times = times_table.read(cells.build_cell_predicate(batch_times))
        new_times = times_table.append(
            batch_times.distinct().join(
                existing_times, batch_times.columns, "left_anti"
            ),
            label,
        )

        existing_sessions = select_series(
            sessions_table.read(_build_nearby_sessions_predicate(new_times, hole)),
            build_series_catalog(new_times),
        )
        new_intervals = batch_sessionizer.cells(
            new_times.withColumn("readings", lit(1)), _DETECTOR_KEYS, "starttime"
        )
        intervals = new_intervals.withColumn("is_new", lit(True)).unionByName(
            existing_sessions.withColumn("earlier", struct(*_SESSION_KEYS)),
            allowMissingColumns=True,
        )
        with materialized(
            merge_sessionizer.join(intervals, _DETECTOR_KEYS).where("is_new")
        ) as changed_sessions:
            sessions_table.upsert(
                changed_sessions,
                _SESSION_KEYS,
                label,
                cleared=changed_sessions.selectExpr("inline(earlier)"),
            )

    stream = read_stream(spark, feed, MESSAGES_SCHEMA, pace)
    run_stream(
        stream, write_batch, [times_table, sessions_table], f"{output}/checkpoint", pace
    )
    return sessions_table.read()


def _build_nearby_sessions_predicate(times: DataFrame, hole: timedelta) -> str:
    """Build a SQL predicate matching at least all sessions within ``hole`` of any of ``times``."""
    margin = interval_sql(hole + timedelta(seconds=1))
    predicates = [
        f"last_time >= {cells.EPOCH_SQL} + INTERVAL {first_hour} HOURS - {margin}"
        f" AND first_time <= {cells.EPOCH_SQL} + INTERVAL {last_hour + 1} HOURS + {margin}"
        for first_hour, last_hour in cells.collect_covering_ranges(
            times, cells.hour_number_sql("starttime")
        )
    ]
    return " OR ".join(predicates) or "false"
