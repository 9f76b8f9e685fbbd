"""Common table expressions (CTEs) shared by the DuckDB reference queries."""


def history_cte(table: str, name: str = "history") -> str:
    """Build CTEs adding each reading's row number, three lagged counts, diff, time gap and R^2."""
    return f"""
{name}_lags AS (
    SELECT detector_id, starttime, vehicle_count,
        row_number() OVER w AS row_no,
        lag(vehicle_count::BIGINT, 1) OVER w AS p1,
        lag(vehicle_count::BIGINT, 2) OVER w AS p2,
        lag(vehicle_count::BIGINT, 3) OVER w AS p3,
        epoch_us(starttime) - epoch_us(lag(starttime) OVER w) AS gap
    FROM {table}
    WHERE detector_id IS NOT NULL AND starttime IS NOT NULL
    WINDOW w AS (PARTITION BY detector_id ORDER BY starttime, vehicle_count NULLS LAST)
),
{name} AS (
    SELECT *, vehicle_count - p1 AS diff, abs(vehicle_count - p1) AS abs_diff,
        3 * (p3 - p1) ** 2 / nullif(2 * ((p1 - p2) ** 2 + (p2 - p3) ** 2 + (p1 - p3) ** 2), 0) AS r2
    FROM {name}_lags
)"""


def rounded_percentile_sql(column: str, fraction: float | str) -> str:
    """Return SQL for the interpolated percentile of a column, rounded half to even."""
    return f"round_even(quantile_cont({column}::DOUBLE, {fraction}), 0)::BIGINT"


def fences_cte(
    table: str, column: str = "abs_diff", by: str = "detector_id", name: str = "fences"
) -> str:
    """Build a CTE with a column's rounded quartiles, IQR fences and value count ``n`` per group."""
    return f"""
{name} AS (
    SELECT *,
        q1 - 1.5::DOUBLE * (q3 - q1) AS lower_fence, q3 + 1.5::DOUBLE * (q3 - q1) AS upper_fence
    FROM (
        SELECT {by}, count(*) AS n, {rounded_percentile_sql(column, 0.25)} AS q1, {rounded_percentile_sql(column, 0.75)} AS q3
        FROM {table} WHERE detector_id IS NOT NULL AND {column} IS NOT NULL GROUP BY {by}
    )
)"""


def findings_cte(table: str, prefix: str = "") -> str:
    """Build the main outlier detection CTEs: ``history``, ``fences``, ``judged`` and ``findings``.

    ``judged`` adds the fences and occurrence count to each diff; ``findings`` selects the outliers.
    """
    return f"""{history_cte(table, f"{prefix}history")},
{fences_cte(f"{prefix}history", name=f"{prefix}fences")},
{prefix}judged AS (
    SELECT *, count(abs_diff) OVER (PARTITION BY detector_id, abs_diff) AS occurrences
    FROM {prefix}history JOIN {prefix}fences USING (detector_id)
),
{prefix}findings AS (
    SELECT *, CASE WHEN gap >= 180000000 THEN true END AS is_potential
    FROM {prefix}judged WHERE abs_diff > upper_fence AND occurrences < 100 AND r2 < 0.9
)"""


def stored_points_cte(measurement: str, field: str, name: str = "points") -> str:
    """Build a CTE with a field's latest ``value`` per detector and timestamp in the point store."""
    return f"""
{name} AS (
    SELECT tag_set['detector_id'] AS detector_id, point_time,
        arg_max(field_set['{field}'], write_seq) AS value
    FROM sensor_points
    WHERE measurement = '{measurement}'
        AND tag_set['detector_id'] IS NOT NULL AND field_set['{field}'] IS NOT NULL
    GROUP BY ALL
)"""


HISTORY_CTE = history_cte("traffic")
FINDINGS_CTE = findings_cte("traffic")
STORED_POINTS_CTE = stored_points_cte("traffic", "count")

MIGRATED_POINTS_CTE = """
points AS (
    SELECT detector_id::VARCHAR AS detector_id, starttime AS point_time,
        max(vehicle_count)::BIGINT AS value
    FROM traffic
    WHERE detector_id IS NOT NULL AND starttime IS NOT NULL AND vehicle_count IS NOT NULL
    GROUP BY ALL
)"""

# Outlier detection on signed diffs for the point store. Requires a ``points`` CTE.
SIGNED_FINDINGS_CTE = """
point_history AS (
    SELECT *, value - lag(value) OVER (PARTITION BY detector_id ORDER BY point_time) AS diff
    FROM points
),
diffs AS (
    SELECT *, count(*) OVER (PARTITION BY detector_id, diff) AS occurrences
    FROM point_history WHERE diff IS NOT NULL
),
sorted_diffs AS (
    SELECT detector_id, list(diff ORDER BY diff) AS sorted, min(occurrences) AS rarest
    FROM diffs GROUP BY detector_id
),
signed_quartiles AS (
    SELECT detector_id, rarest,
        sorted[floor(0.25 * len(sorted) + 0.5)::BIGINT] AS q1,
        sorted[floor(0.75 * len(sorted) + 0.5)::BIGINT] AS q3
    FROM sorted_diffs
),
signed_findings AS (
    SELECT detector_id, point_time, diff
    FROM diffs JOIN signed_quartiles USING (detector_id)
    WHERE (diff < q1 - 1.5 * (q3 - q1) OR diff > q3 + 1.5 * (q3 - q1))
        AND (occurrences <= 1000 OR rarest > 1000)
)"""

LATEST_MESSAGES_CTE = """
latest AS (
    SELECT detector_id, starttime, vehicle_count
    FROM traffic_feed WHERE detector_id IS NOT NULL AND starttime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY detector_id, starttime ORDER BY received_at DESC, message_id DESC) = 1
)"""

PENDING_DETECTORS_CTE = """
pending AS (
    SELECT DISTINCT detector_id FROM traffic
    WHERE detector_id IS NOT NULL
        AND (detector_id <= (SELECT max(checked_detector_id) FROM run_ledger)) IS NOT TRUE
)"""

SETTINGS_CTE = """
settings AS (
    SELECT *, IF(isfinite(multiplier), multiplier, 1.5) AS m FROM detector_settings
)"""
