"""Data quality and coverage queries for the raw readings."""

from pyspark.sql import DataFrame, SparkSession

from flowfence.operators import quality, sketches
from flowfence.queries.definitions import HISTORY_CTE, MIGRATED_POINTS_CTE
from flowfence.queries.inputs import load


def reading_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates, conflicting readings and data gaps per detector."""
    return quality.audit_readings(load(spark, data_dir, "traffic"))


READING_QUALITY_SQL = """
WITH times AS (
    SELECT detector_id, starttime, count(*) AS n, count(vehicle_count) AS counted,
        count(*) FILTER (vehicle_count < 0) AS negative, count(DISTINCT vehicle_count) AS different,
        epoch_us(starttime) - epoch_us(lag(starttime) OVER w) AS gap
    FROM traffic GROUP BY detector_id, starttime
    WINDOW w AS (PARTITION BY detector_id ORDER BY starttime)
)
SELECT detector_id, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (starttime IS NULL), 0)::BIGINT AS null_times,
    sum(n - counted)::BIGINT AS null_counts,
    sum(negative)::BIGINT AS negative_counts,
    sum(n - different - (n > counted)::INT)::BIGINT AS repeated_rows,
    count(starttime) FILTER (different > 1) AS conflicting_times,
    count(*) FILTER (gap >= 180000000) AS holes,
    max(gap) AS longest_gap_micros
FROM times GROUP BY detector_id
"""


def distinct_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's distinct sampling intervals, ranked from shortest to longest."""
    return quality.find_distinct_gaps(load(spark, data_dir, "traffic"))


DISTINCT_GAPS_SQL = f"""
WITH {HISTORY_CTE}
SELECT detector_id, row_number() OVER (PARTITION BY detector_id ORDER BY gap NULLS LAST) AS gap_no,
    gap AS gap_micros
FROM (SELECT DISTINCT detector_id, gap FROM history)
"""


def concurrent_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent detector outages at each timestamp where an outage starts or ends."""
    return quality.count_concurrent_outages(load(spark, data_dir, "traffic"))


CONCURRENT_OUTAGES_SQL = f"""
WITH {HISTORY_CTE},
edges AS (
    SELECT unnest([starttime - to_microseconds(gap), starttime]) AS moment, unnest([1, -1]) AS step
    FROM history WHERE gap >= 180000000
)
SELECT moment, count(*) FILTER (step = 1) AS began, count(*) FILTER (step = -1) AS ended,
    (sum(sum(step)) OVER (ORDER BY moment))::BIGINT AS silent
FROM edges GROUP BY moment
"""


def stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of 20 or more consecutive readings with the same count."""
    return quality.stuck_runs(load(spark, data_dir, "traffic"))


STUCK_RUNS_SQL = f"""
WITH {HISTORY_CTE},
runs AS (
    SELECT *,
        row_no - row_number() OVER (PARTITION BY detector_id, vehicle_count ORDER BY row_no) AS run
    FROM history WHERE vehicle_count IS NOT NULL
)
SELECT detector_id, min(starttime) AS first_time, max(starttime) AS last_time, vehicle_count,
    count(*) AS readings
FROM runs GROUP BY detector_id, vehicle_count, run HAVING count(*) >= 20
"""


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing readings in gaps of 3 to 15 minutes."""
    return quality.fill_short_gaps(load(spark, data_dir, "traffic"))


FILL_SHORT_GAPS_SQL = f"""
WITH {MIGRATED_POINTS_CTE},
holes AS (
    SELECT *, lead(value) OVER w - value AS rise,
        epoch_us(lead(point_time) OVER w) - epoch_us(point_time) AS gap
    FROM points WINDOW w AS (PARTITION BY detector_id ORDER BY point_time)
    QUALIFY gap BETWEEN 180000000 AND 900000000
)
SELECT detector_id::BIGINT AS detector_id, point_time + to_microseconds(ahead) AS starttime,
    value + rise * ahead / gap AS estimate
FROM (SELECT *, unnest(range(90000000, gap, 90000000)) AS ahead FROM holes)
"""


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of reporting detectors and readings, per hour and per day."""
    return sketches.approx_coverage(load(spark, data_dir, "traffic"))
