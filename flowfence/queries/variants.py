"""Variants of the main anomaly detector and its sensitivity to thresholds."""

from pyspark.sql import DataFrame, SparkSession

from flowfence.jobs import reports
from flowfence.operators import levels, variants
from flowfence.operators.context import with_surrounding_means
from flowfence.operators.detectors import detect_anomalies
from flowfence.operators.evaluation import compare_detectors, sweep_limits
from flowfence.plans.scratch import create_scratch_path
from flowfence.queries.definitions import (
    FINDINGS_CTE,
    HISTORY_CTE,
    MIGRATED_POINTS_CTE,
    SIGNED_FINDINGS_CTE,
    fences_cte,
)
from flowfence.queries.inputs import load, get_table_path
from flowfence.schemas import READINGS_SCHEMA
from flowfence.series import Limits

_DIFF_COLUMNS = [*READINGS_SCHEMA.names, "abs_diff"]


def detect_relative_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies whose difference has a relative frequency of at most 0.1% in its series."""
    findings = variants.detect_relatively_rare(load(spark, data_dir, "traffic"))
    return findings.select(*_DIFF_COLUMNS, "occurrences")


DETECT_RELATIVE_RARITY_SQL = f"""
WITH {FINDINGS_CTE}
SELECT detector_id, starttime, vehicle_count, abs_diff, occurrences
FROM judged WHERE abs_diff > upper_fence AND occurrences * 1000 <= n AND r2 < 0.9
"""


def detect_wide_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies with the trend fitted over the ten preceding readings."""
    findings = detect_anomalies(load(spark, data_dir, "traffic"), Limits(history=10))
    return findings.select(*_DIFF_COLUMNS, "r2")


DETECT_WIDE_TREND_SQL = f"""
WITH {FINDINGS_CTE},
pairs AS (
    SELECT c.detector_id, c.starttime, c.vehicle_count, c.abs_diff, y, h.vehicle_count::BIGINT AS x
    FROM (
        SELECT *, unnest(range(1, 11)) AS y FROM judged
        WHERE abs_diff > upper_fence AND occurrences < 100
    ) c
    JOIN history h ON h.detector_id = c.detector_id AND h.row_no = c.row_no - y
    WHERE h.vehicle_count IS NOT NULL
)
SELECT detector_id, starttime, vehicle_count, abs_diff,
    (count(*) * sum(x * y) - sum(x) * sum(y)) ** 2
    / ((count(*) * sum(x * x) - sum(x) ** 2) * (count(*) * sum(y * y) - sum(y) ** 2)) AS r2
FROM pairs GROUP BY ALL HAVING min(x) < max(x) AND r2 < 0.9
"""


def detect_within_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies, resetting history at each gap instead of marking findings as potential."""
    return variants.detect_within_segments(load(spark, data_dir, "traffic")).select(
        *_DIFF_COLUMNS
    )


DETECT_WITHIN_SEGMENTS_SQL = f"""
WITH {HISTORY_CTE},
unbroken AS (
    SELECT * REPLACE (CASE WHEN gap < 180000000 THEN abs_diff END AS abs_diff),
        max(gap) OVER (PARTITION BY detector_id ORDER BY row_no ROWS 2 PRECEDING) AS widest_gap
    FROM history
),
{fences_cte("unbroken")}
SELECT detector_id, starttime, vehicle_count, abs_diff FROM unbroken JOIN fences USING (detector_id)
QUALIFY count(*) OVER (PARTITION BY detector_id, abs_diff) < 100
    AND abs_diff > upper_fence AND widest_gap < 180000000 AND r2 < 0.9
"""


def detect_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return differences above the upper fence for their detector and hour of day."""
    findings = variants.detect_by_hour_of_day(load(spark, data_dir, "traffic"))
    return findings.select(*_DIFF_COLUMNS, "upper_fence")


DETECT_BY_HOUR_OF_DAY_SQL = f"""
WITH {HISTORY_CTE}, hourly AS (SELECT *, hour(starttime) AS h FROM history),
{fences_cte("hourly", by="detector_id, h")}
SELECT detector_id, starttime, vehicle_count, abs_diff, upper_fence
FROM hourly JOIN fences USING (detector_id, h) WHERE abs_diff > upper_fence
"""


def detect_trailing_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return differences above the upper fence computed from the preceding seven days."""
    findings = variants.detect_with_trailing_fences(load(spark, data_dir, "traffic"))
    return findings.select(*_DIFF_COLUMNS, "upper_fence")


DETECT_TRAILING_FENCES_SQL = f"""
WITH {HISTORY_CTE},
baselines AS (
    SELECT detector_id, abs_diff, starttime::DATE + unnest(range(1, 8))::INTEGER AS judged_day
    FROM history
),
{fences_cte("baselines", by="detector_id, judged_day")}
SELECT h.detector_id, starttime, vehicle_count, abs_diff, upper_fence
FROM history h JOIN fences f ON h.detector_id = f.detector_id AND starttime::DATE = judged_day
WHERE abs_diff > upper_fence
"""


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings for 18 combinations of the three detection thresholds."""
    return sweep_limits(load(spark, data_dir, "traffic"))


PARAMETER_SWEEP_SQL = f"""
WITH {FINDINGS_CTE},
grid AS (
    SELECT *, unnest([50, 90]) AS r2_percent
    FROM (
        SELECT *, unnest([10, 100, 1000]) AS frequency_limit
        FROM (SELECT unnest([10, 15, 30]) AS multiplier_tenths)
    )
)
SELECT multiplier_tenths, frequency_limit, r2_percent,
    count(detector_id) AS findings, count(DISTINCT detector_id) AS detectors
FROM grid LEFT JOIN judged
    ON abs_diff > q3 + multiplier_tenths / 10 * (q3 - q1)
    AND occurrences < frequency_limit AND r2 < r2_percent / 100
GROUP BY ALL
"""


def compare_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the main and point-store anomaly detectors per detector ID."""
    return compare_detectors(load(spark, data_dir, "traffic"))


COMPARE_PATHS_SQL = f"""
WITH {FINDINGS_CTE}, {MIGRATED_POINTS_CTE}, {SIGNED_FINDINGS_CTE},
a AS (SELECT DISTINCT detector_id, starttime, true AS in_a FROM findings),
b AS (
    SELECT detector_id::BIGINT AS detector_id, point_time AS starttime, true AS in_b
    FROM signed_findings
)
SELECT detector_id,
    count(*) FILTER (in_a AND in_b) AS in_both,
    count(*) FILTER (in_a AND in_b IS NULL) AS only_table,
    count(*) FILTER (in_b AND in_a IS NULL) AS only_points,
    count(*) FILTER (in_a AND in_b) / nullif(count(starttime), 0) AS agreement
FROM (SELECT DISTINCT detector_id FROM traffic WHERE detector_id IS NOT NULL)
LEFT JOIN (SELECT * FROM a FULL JOIN b USING (detector_id, starttime)) USING (detector_id)
GROUP BY detector_id
"""


def time_both_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the runtime in seconds of the table and point-store jobs on the same readings."""
    return reports.time_both_paths(
        spark, get_table_path(data_dir, "traffic"), create_scratch_path(spark)
    )


def finding_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean vehicle count in the 15 minutes before and after each finding."""
    readings = load(spark, data_dir, "traffic")
    return with_surrounding_means(
        detect_anomalies(readings).select(*READINGS_SCHEMA.names), readings
    )


FINDING_CONTEXT_SQL = f"""
WITH {FINDINGS_CTE}
SELECT f.detector_id, f.starttime, f.vehicle_count,
    avg(t.vehicle_count) FILTER (t.starttime < f.starttime) AS mean_before,
    avg(t.vehicle_count) FILTER (t.starttime > f.starttime) AS mean_after
FROM findings f JOIN traffic t ON t.detector_id = f.detector_id
    AND t.starttime BETWEEN f.starttime - INTERVAL 15 MINUTE AND f.starttime + INTERVAL 15 MINUTE
GROUP BY ALL
"""


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series at sustained shifts in its mean."""
    return levels.detect_level_shifts(load(spark, data_dir, "traffic"))


def _split_segments_cte(depth: int) -> str:
    """Build the CTEs for one binary segmentation step, ``level_<depth>`` to ``level_<depth + 1>``.

    A segment is split only if that reduces its squared error by more than 10%.
    """
    return f"""
costs_{depth} AS (
    SELECT *, count(*) OVER whole AS n, count(*) OVER head AS k,
        sum(x) OVER whole AS total, sum(x) OVER head AS head_total, sum(x * x) OVER whole AS squares
    FROM level_{depth}
    WINDOW whole AS (PARTITION BY detector_id, segment),
        head AS (PARTITION BY detector_id, segment ORDER BY row_no)
),
cuts_{depth} AS (
    SELECT detector_id, segment, row_no AS cut,
        (n * head_total - k * total) ** 2 / (k * (n - k)) AS gain
    FROM costs_{depth} WHERE k >= 40 AND n - k >= 40 AND gain > (n * squares - total * total) / 10
    QUALIFY row_number() OVER (PARTITION BY detector_id, segment ORDER BY gain DESC, row_no) = 1
),
level_{depth + 1} AS (
    SELECT detector_id, starttime, x, row_no, 2 * segment + IF(row_no > cut, 1, 0) AS segment
    FROM level_{depth} LEFT JOIN cuts_{depth} USING (detector_id, segment)
)"""


LEVEL_SHIFTS_SQL = f"""
WITH level_0 AS (
    SELECT detector_id, starttime, vehicle_count::BIGINT AS x, 0 AS segment,
        row_number() OVER (PARTITION BY detector_id ORDER BY starttime, vehicle_count) AS row_no
    FROM traffic
    WHERE detector_id IS NOT NULL AND starttime IS NOT NULL AND vehicle_count BETWEEN 0 AND 254
), {",".join(map(_split_segments_cte, range(4)))}
SELECT detector_id,
    row_number() OVER (PARTITION BY detector_id ORDER BY segment)::INT AS segment_no,
    min(starttime) AS first_time, count(*) AS readings, avg(x) AS mean_count
FROM level_4 GROUP BY detector_id, segment
"""
