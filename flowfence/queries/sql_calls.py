"""Queries that call the registered SQL functions with per-detector settings."""

from pyspark.sql import DataFrame, SparkSession

from flowfence.operators.selection import select_listed_detectors
from flowfence.queries.definitions import FINDINGS_CTE, SETTINGS_CTE, fences_cte
from flowfence.queries.inputs import load
from flowfence.sql import register_scalar_functions, register_table_functions


def sql_scalar_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's percentiles and IQR fences using its configured fraction and multiplier."""
    register_scalar_functions(load(spark, data_dir, "traffic"))
    return spark.sql(
        """
        SELECT detector_id,
            count_at, counts.lower_fence AS count_lower, counts.upper_fence AS count_upper,
            diff_at, diffs.lower_fence AS diff_lower, diffs.upper_fence AS diff_upper
        FROM (
            SELECT detector_id,
                count_percentile(detector_id, fraction) AS count_at,
                count_fences(detector_id, multiplier) AS counts,
                diff_percentile(detector_id, fraction) AS diff_at,
                diff_fences(detector_id, multiplier) AS diffs
            FROM {settings}
        )
        """,
        settings=load(spark, data_dir, "detector_settings"),
    )


def _percentile_at_fraction_sql(table_name: str, column: str) -> str:
    return f"""(
    SELECT detector_id, round_even(low + (high - low) * (rank - floor(rank)), 0)::BIGINT AS picked
    FROM (
        SELECT detector_id, fraction * (len(sorted) - 1) AS rank,
            sorted[floor(rank)::BIGINT + 1] AS low, sorted[ceil(rank)::BIGINT + 1] AS high
        FROM settings JOIN (
            SELECT detector_id, list({column}::BIGINT ORDER BY {column}) AS sorted
            FROM {table_name} WHERE {column} IS NOT NULL GROUP BY detector_id
        ) USING (detector_id)
        WHERE fraction BETWEEN 0 AND 1
    )
)"""


SQL_SCALAR_FUNCTIONS_SQL = f"""
WITH {FINDINGS_CTE}, {SETTINGS_CTE}, {fences_cte("traffic", "vehicle_count", name="count_fences")}
SELECT detector_id,
    counts.picked AS count_at,
    c.q1 - m * (c.q3 - c.q1) AS count_lower, c.q3 + m * (c.q3 - c.q1) AS count_upper,
    diffs.picked AS diff_at,
    d.q1 - m * (d.q3 - d.q1) AS diff_lower, d.q3 + m * (d.q3 - d.q1) AS diff_upper
FROM settings
LEFT JOIN count_fences c USING (detector_id)
LEFT JOIN fences d USING (detector_id)
LEFT JOIN {_percentile_at_fraction_sql("traffic", "vehicle_count")} counts USING (detector_id)
LEFT JOIN {_percentile_at_fraction_sql("history", "abs_diff")} diffs USING (detector_id)
"""


def sql_table_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows returned by the feature and detection table functions with each detector's settings."""
    settings = load(spark, data_dir, "detector_settings")
    register_table_functions(
        select_listed_detectors(load(spark, data_dir, "traffic"), settings)
    )
    return spark.sql(
        """
        WITH calls AS (SELECT * FROM {settings} s, LATERAL series_parts(s.detector_id)),
        returned AS (
            SELECT c.detector_id, 'window_rows' AS kind
            FROM calls c, LATERAL analytic_window(c.detector_id, c.part)
            UNION ALL SELECT c.detector_id, 'jumps'
            FROM calls c, LATERAL detect_jumps(c.detector_id, c.jump_threshold, c.part)
            UNION ALL SELECT c.detector_id, 'outliers'
            FROM calls c, LATERAL detect_outliers(c.detector_id, c.multiplier, c.part)
            UNION ALL SELECT c.detector_id, 'findings'
            FROM calls c, LATERAL detect_anomalies(c.detector_id, c.multiplier, c.part)
            UNION ALL SELECT detector_id, 'settings' FROM {settings}
        )
        SELECT detector_id,
            count_if(kind = 'window_rows') AS window_rows,
            count_if(kind = 'jumps') AS jumps,
            count_if(kind = 'outliers') AS outliers,
            count_if(kind = 'findings') AS findings
        FROM returned GROUP BY detector_id
        """,
        settings=settings,
    )


SQL_TABLE_FUNCTIONS_SQL = f"""
WITH {FINDINGS_CTE}, {SETTINGS_CTE}
SELECT detector_id, count(h.row_no) AS window_rows,
    count(*) FILTER (h.diff > coalesce(jump_threshold, 5)) AS jumps,
    count(*) FILTER (h.abs_diff > q3 + m * (q3 - q1) OR h.abs_diff <= q1 - m * (q3 - q1))
        AS outliers,
    count(*) FILTER (h.abs_diff > q3 + m * (q3 - q1) AND occurrences < 100 AND h.r2 < 0.9)
        AS findings
FROM settings
LEFT JOIN history h USING (detector_id)
LEFT JOIN judged USING (detector_id, row_no)
GROUP BY detector_id
"""
