"""Queries for the point store: ingestion, time series reads and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_keys, map_values

from flowfence.jobs import points as jobs
from flowfence.operators import frequencies, history, quantiles
from flowfence.operators.sketches import approx_common_values
from flowfence.plans.scratch import create_scratch_path
from flowfence.queries.definitions import (
    MIGRATED_POINTS_CTE,
    SIGNED_FINDINGS_CTE,
    STORED_POINTS_CTE,
    stored_points_cte,
)
from flowfence.queries.inputs import (
    DETECTOR_KEYS,
    load,
    get_table_path,
    create_writable_copy,
)
from flowfence.series import POINT_SERIES
from flowfence.sources import points as store

_STORED_SIGNED_CTE = f"{STORED_POINTS_CTE}, {SIGNED_FINDINGS_CTE}"
_FENCE_EXPRS = """q1, q3,
    q1 - 1.5::DOUBLE * (q3 - q1) AS lower_fence, q3 + 1.5::DOUBLE * (q3 - q1) AS upper_fence"""


def _load_traffic_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.from_points(load(spark, data_dir, "sensor_points"))


def points_to_readings(points: DataFrame) -> DataFrame:
    """Flatten the detector tag and count field of migrated points into columns."""
    return points.selectExpr(
        "measurement",
        "tag_set['detector_id'] AS detector_id",
        "point_time",
        "field_set['count'] AS vehicle_count",
    )


def migrate_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a point store from the readings and return its points."""
    source_path = get_table_path(data_dir, "traffic")
    return points_to_readings(
        jobs.migrate_to_points(spark, source_path, create_scratch_path(spark))
    )


MIGRATE_TO_POINTS_SQL = f"""
WITH {MIGRATED_POINTS_CTE}
SELECT 'traffic' AS measurement, detector_id, point_time, value AS vehicle_count FROM points
"""


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each field for every point, across all measurements."""
    return jobs.read_measurements(
        spark, get_table_path(data_dir, "sensor_points")
    ).drop("write_seq")


READ_MEASUREMENTS_SQL = """
SELECT measurement, tag_set['detector_id'] AS detector_id, point_time, field.key AS field_name,
    arg_max(field.value, write_seq) AS field_value
FROM (SELECT *, unnest(map_entries(field_set)) AS field FROM sensor_points)
WHERE field.value IS NOT NULL GROUP BY ALL
"""


def upsert_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the point store and return its traffic points."""
    store_path = create_writable_copy(spark, data_dir, "sensor_points")
    return jobs.upsert_points(
        spark, get_table_path(data_dir, "traffic_feed"), store_path
    )


UPSERT_POINTS_SQL = f"""
WITH {STORED_POINTS_CTE},
incoming AS (
    SELECT detector_id::VARCHAR AS detector_id, starttime AS point_time,
        arg_max(vehicle_count, (received_at, message_id)) AS new_value
    FROM traffic_feed
    WHERE detector_id IS NOT NULL AND starttime IS NOT NULL AND vehicle_count IS NOT NULL
    GROUP BY ALL
)
SELECT detector_id, point_time, coalesce(new_value, value) AS vehicle_count,
    CASE WHEN value IS NULL THEN 'inserted' WHEN new_value IS NULL THEN 'kept' ELSE 'updated' END
    AS action
FROM points FULL JOIN incoming USING (detector_id, point_time)
"""


def detect_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection on a copy of the store and return all anomalies; ``is_new`` flags those this run wrote."""
    anomalies = jobs.mark_signed_outliers(
        spark, create_writable_copy(spark, data_dir, "sensor_points")
    )
    return anomalies.selectExpr(
        "detector_id", "point_time", "diff", "action <> 'kept' AS is_new"
    )


DETECT_SIGNED_SQL = f"""
WITH {_STORED_SIGNED_CTE}, {stored_points_cte("anomalies", "diff", "marks")}
SELECT detector_id, point_time, coalesce(diff, value) AS diff, diff IS NOT NULL AS is_new
FROM signed_findings FULL JOIN marks USING (detector_id, point_time)
"""


def migrate_and_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a point store from the readings, run detection and return the anomalies."""
    return jobs.migrate_and_detect(
        spark, get_table_path(data_dir, "traffic"), create_scratch_path(spark)
    )


MIGRATE_AND_DETECT_SQL = (
    f"WITH {MIGRATED_POINTS_CTE}, {SIGNED_FINDINGS_CTE} SELECT * FROM signed_findings"
)


def downsample_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the point series and return the persisted hourly and daily rollups."""
    rollups = jobs.downsample_points(
        spark, get_table_path(data_dir, "sensor_points"), create_scratch_path(spark)
    )
    return rollups.selectExpr("detector_id", "grain", "* EXCEPT (detector_id, grain)")


DOWNSAMPLE_POINTS_SQL = f"""
WITH {STORED_POINTS_CTE}
SELECT detector_id, grain, date_trunc(grain, point_time)::TIMESTAMP AS bucket_start,
    count(*) AS points, sum(value)::BIGINT AS count_sum, min(value) AS count_min,
    max(value) AS count_max
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM points) GROUP BY ALL
"""


def tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct detector IDs across all measurements in the store."""
    return store.get_tag_values(load(spark, data_dir, "sensor_points"))


TAG_VALUES_SQL = """
SELECT DISTINCT 'detector_id' AS tag_key, tag_set['detector_id'] AS tag_value
FROM sensor_points WHERE tag_value IS NOT NULL
"""


def scan_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current traffic points as flattened series with signed differences."""
    series = history.with_history(_load_traffic_points(spark, data_dir), POINT_SERIES)
    return series.select("detector_id", "point_time", "vehicle_count", "diff")


SCAN_POINTS_SQL = f"""
WITH {_STORED_SIGNED_CTE} SELECT detector_id, point_time, value AS vehicle_count, diff FROM point_history
"""


def nonneg_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-negative count differences between consecutive points."""
    diffs = history.non_negative_changes(
        _load_traffic_points(spark, data_dir), POINT_SERIES
    )
    return diffs.select("detector_id", "point_time", "diff")


NONNEG_DIFF_SQL = f"WITH {_STORED_SIGNED_CTE} SELECT detector_id, point_time, diff FROM diffs WHERE diff >= 0"


def signed_diff_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct signed difference per point series."""
    diffs = history.signed_changes(_load_traffic_points(spark, data_dir), POINT_SERIES)
    return frequencies.value_counts(diffs, DETECTOR_KEYS, "diff")


SIGNED_DIFF_FREQUENCY_SQL = f"""
WITH {_STORED_SIGNED_CTE} SELECT DISTINCT detector_id, diff, occurrences FROM diffs
"""


def approx_common_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed differences that account for roughly 1% or more of their point series."""
    diffs = history.with_history(_load_traffic_points(spark, data_dir), POINT_SERIES)
    return approx_common_values(diffs, DETECTOR_KEYS, "diff")


def rare_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point series' signed differences and frequencies as parallel arrays, plus its rare values."""
    frequency_lists = frequencies.build_frequency_lists(
        signed_diff_frequency(spark, data_dir), DETECTOR_KEYS, "diff"
    )
    return frequency_lists.select(
        "detector_id",
        map_keys("frequency_map").alias("diffs"),
        map_values("frequency_map").alias("occurrences"),
        col("rare_values").alias("rare_diffs"),
    )


RARE_VALUES_SQL = f"""
SELECT detector_id, list(diff ORDER BY diff) AS diffs,
    list(occurrences ORDER BY diff) AS occurrences,
    coalesce(list(diff ORDER BY diff) FILTER (occurrences <= 1000), []) AS rare_diffs
FROM ({SIGNED_DIFF_FREQUENCY_SQL}) GROUP BY detector_id
"""


def keep_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points that pass the rarity filter, regardless of the IQR fences."""
    series = history.sliced_history(_load_traffic_points(spark, data_dir), POINT_SERIES)
    diffs = series.where("diff IS NOT NULL")
    diff_counts = frequencies.value_counts(diffs.result(), DETECTOR_KEYS, "diff")
    rare_diffs = frequencies.filter_rare(diffs, diff_counts, "diff").result()
    return rare_diffs.select("detector_id", "point_time", "diff")


KEEP_RARE_SQL = f"""
WITH {_STORED_SIGNED_CTE}
SELECT detector_id, point_time, diff FROM diffs JOIN signed_quartiles USING (detector_id)
WHERE occurrences <= 1000 OR rarest > 1000
"""


def nearest_rank_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nearest-rank quartiles of the signed differences in each point series."""
    diff_counts = signed_diff_frequency(spark, data_dir)
    quartiles = quantiles.nearest_rank_percentiles(
        diff_counts, DETECTOR_KEYS, "diff", quantiles.QUARTILES
    )
    return quartiles.withColumnRenamed("percentile", "diff_at")


NEAREST_RANK_PERCENTILE_SQL = f"""
WITH {_STORED_SIGNED_CTE}
SELECT detector_id, unnest([25, 75]) AS pct, unnest([q1, q3]) AS diff_at FROM signed_quartiles
"""


def signed_diff_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences for the signed differences in each point series."""
    return quantiles.nearest_rank_fences(
        signed_diff_frequency(spark, data_dir), DETECTOR_KEYS, "diff"
    )


SIGNED_DIFF_FENCES_SQL = f"""
WITH {_STORED_SIGNED_CTE} SELECT detector_id, {_FENCE_EXPRS} FROM signed_quartiles WHERE q1 IS NOT NULL
"""


def nonneg_diff_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences for the non-negative differences in each point series."""
    diff_counts = frequencies.value_counts(
        nonneg_diff(spark, data_dir), DETECTOR_KEYS, "diff"
    )
    return quantiles.nearest_rank_fences(diff_counts, DETECTOR_KEYS, "diff")


NONNEG_DIFF_FENCES_SQL = f"""
WITH rises AS (
    SELECT detector_id, list(diff ORDER BY diff) AS sorted, count(*) AS n
    FROM ({NONNEG_DIFF_SQL}) GROUP BY detector_id HAVING n >= 2
)
SELECT detector_id, {_FENCE_EXPRS}
FROM (
    SELECT detector_id,
        sorted[floor(0.25 * n + 0.5)::BIGINT] AS q1, sorted[floor(0.75 * n + 0.5)::BIGINT] AS q3
    FROM rises
)
"""
