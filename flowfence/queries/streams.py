"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowfence.plans.scratch import create_scratch_path
from flowfence.queries.definitions import (
    FINDINGS_CTE,
    LATEST_MESSAGES_CTE,
    MIGRATED_POINTS_CTE,
    fences_cte,
    history_cte,
)
from flowfence.queries.inputs import load, get_table_path
from flowfence.sources.files import is_file
from flowfence.sources.points import from_points
from flowfence.streaming import aggregates, detection, landing, sessions
from flowfence.streaming.runner import TriggerConfig

_FEED_CTE = f"{LATEST_MESSAGES_CTE}, {history_cte('latest', 'feed')}"
_NUM_CHUNKS = 3


def ingest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest readings into a point store in micro-batches, then aggregate by detector and day."""
    work_dir = create_scratch_path(spark)
    source = get_table_path(data_dir, "traffic")
    if is_file(spark, source):
        # The file source batches whole files, so a single-file table must be split first.
        rows_per_file = load(spark, data_dir, "traffic").count() // _NUM_CHUNKS + 1
        source = landing.split_into_files(
            spark, source, f"{work_dir}/files", rows_per_file
        )
    file_count = len(spark.read.parquet(source).inputFiles())
    trigger = TriggerConfig(
        files_per_batch=min(
            max(file_count // _NUM_CHUNKS, 1), TriggerConfig.files_per_batch
        )
    )
    points = landing.ingest_readings(
        spark, source, f"{work_dir}/points", f"{work_dir}/checkpoint", trigger
    )
    return (
        from_points(points)
        .groupBy("detector_id", expr("date(point_time) AS point_day"))
        .agg(expr("count(*) AS points"), expr("sum(vehicle_count) AS count_sum"))
    )


INGEST_BATCHES_SQL = f"""
WITH {MIGRATED_POINTS_CTE}
SELECT detector_id, point_time::DATE AS point_day,
    count(*) AS points, sum(value)::BIGINT AS count_sum
FROM points GROUP BY ALL
"""


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated feed messages, both accepted and quarantined, with their status."""
    messages = landing.land_feed(
        spark, get_table_path(data_dir, "traffic_feed"), create_scratch_path(spark)
    )
    return messages.drop("received_at")


STREAM_CLEAN_FEED_SQL = """
SELECT DISTINCT message_id, detector_id, starttime, vehicle_count,
    CASE WHEN detector_id IS NULL THEN 'no_detector' WHEN starttime IS NULL THEN 'no_time'
        WHEN vehicle_count IS NULL THEN 'no_count' ELSE 'ok' END AS status
FROM traffic_feed
"""


def stream_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return increases of more than five vehicles that remain after the full feed is processed."""
    return detection.track_jumps(
        spark, get_table_path(data_dir, "traffic_feed"), create_scratch_path(spark)
    )


STREAM_JUMPS_SQL = (
    f"WITH {_FEED_CTE} SELECT detector_id, starttime, diff FROM feed WHERE diff > 5"
)


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in the feed using fences and frequencies from the stored readings."""
    profiles_path = create_scratch_path(spark)
    detection.freeze_profiles(spark, get_table_path(data_dir, "traffic"), profiles_path)
    feed_path = get_table_path(data_dir, "traffic_feed")
    return detection.score_feed(
        spark, feed_path, profiles_path, create_scratch_path(spark)
    ).drop("r2")


STREAM_SCORE_FEED_SQL = f"""
WITH {FINDINGS_CTE}, {_FEED_CTE}
SELECT detector_id, starttime, abs_diff, CASE WHEN gap >= 180000000 THEN true END AS is_potential
FROM feed JOIN fences USING (detector_id)
ANTI JOIN (SELECT * FROM judged WHERE occurrences >= 100) USING (detector_id, abs_diff)
WHERE abs_diff > upper_fence AND r2 < 0.9
"""


def stream_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IQR fences of each detector's absolute differences over the full feed."""
    return detection.track_fences(
        spark, get_table_path(data_dir, "traffic_feed"), create_scratch_path(spark)
    )


STREAM_FENCES_SQL = f"""
WITH {_FEED_CTE}, {fences_cte("feed")}
SELECT detector_id, n AS diffs, lower_fence, upper_fence FROM fences
"""


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed into periods of continuous reporting per detector."""
    return sessions.track_sessions(
        spark, get_table_path(data_dir, "traffic_feed"), create_scratch_path(spark)
    )


STREAM_REPORTING_SESSIONS_SQL = f"""
WITH {_FEED_CTE},
numbered AS (
    SELECT *, count(*) FILTER (gap >= 180000000) OVER w AS session_no FROM feed
    WINDOW w AS (PARTITION BY detector_id ORDER BY starttime)
)
SELECT detector_id, min(starttime) AS first_time, max(starttime) AS last_time, count(*) AS readings
FROM numbered GROUP BY detector_id, session_no
"""


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's latest reading and whether it has stopped reporting."""
    feed_path = get_table_path(data_dir, "traffic_feed")
    return aggregates.track_latest_readings(
        spark, feed_path, create_scratch_path(spark)
    )


STREAM_LATEST_READING_SQL = f"""
WITH {LATEST_MESSAGES_CTE}
SELECT *, starttime <= max(starttime) OVER () - INTERVAL 3 MINUTE AS is_silent FROM latest
QUALIFY starttime = max(starttime) OVER (PARTITION BY detector_id)
"""


def stream_window_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each detector's volume over one-hour windows that slide every 15 minutes."""
    return aggregates.track_window_volumes(
        spark, get_table_path(data_dir, "traffic"), create_scratch_path(spark)
    )


STREAM_WINDOW_VOLUME_SQL = """
SELECT detector_id, time_bucket(INTERVAL 15 MINUTE, starttime) - to_minutes(back) AS window_start,
    count(*) AS readings, sum(vehicle_count)::BIGINT AS count_sum, max(vehicle_count) AS count_max
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM traffic)
WHERE detector_id IS NOT NULL AND starttime IS NOT NULL AND vehicle_count IS NOT NULL
GROUP BY ALL
"""
