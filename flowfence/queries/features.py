"""Queries for ordered readings and their lag, difference and trend features."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowfence.operators import history as lags
from flowfence.operators import selection
from flowfence.queries.definitions import (
    HISTORY_CTE,
    MIGRATED_POINTS_CTE,
    SIGNED_FINDINGS_CTE,
)
from flowfence.queries.inputs import load
from flowfence.schemas import READINGS_SCHEMA
from flowfence.series import READING_SERIES, REPORTING_TIMES, UNKEYED_SERIES, IdRange
from flowfence.sql import create_previous_values_view


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings and validate their schema."""
    return load(spark, data_dir, "traffic")


SCAN_READINGS_SQL = "SELECT detector_id, starttime, vehicle_count FROM traffic"


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the readings for detector 8, IDs 1 to 100, and detectors in the settings table."""
    readings = load(spark, data_dir, "traffic")
    selections = {
        "one": selection.select_series(readings, 8),
        "range": selection.select_series(readings, IdRange(1, 100)),
        "list": selection.select_listed_detectors(
            readings, load(spark, data_dir, "detector_settings")
        ),
    }
    labelled_dfs = [
        df.select(lit(name).alias("selection"), "*") for name, df in selections.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


SELECT_SERIES_SQL = """
SELECT 'one' AS selection, * FROM traffic WHERE detector_id = 8
UNION ALL SELECT 'range', * FROM traffic WHERE detector_id BETWEEN 1 AND 100
UNION ALL SELECT 'list', * FROM traffic
WHERE detector_id IN (SELECT detector_id FROM detector_settings)
"""


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its row number within its detector's series."""
    sliced = lags.sliced_series(load(spark, data_dir, "traffic"), READING_SERIES)
    numbered = sliced.running_sums(row_no=lit(1)).result()
    return numbered.select("detector_id", "row_no", "starttime", "vehicle_count")


ORDERED_SERIES_SQL = f"""
WITH {HISTORY_CTE} SELECT detector_id, row_no, starttime, vehicle_count FROM history
"""


def previous_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading in the unkeyed series with its previous count, using a named view."""
    readings = load(spark, data_dir, "traffic_extract")
    create_previous_values_view(readings, "previous_values", UNKEYED_SERIES)
    return spark.sql(
        "SELECT row_no, starttime, vehicle_count, previous_count FROM previous_values"
    )


PREVIOUS_VALUE_SQL = """
SELECT row_number() OVER w AS row_no, starttime, vehicle_count,
    lag(vehicle_count) OVER w AS previous_count
FROM traffic_extract WHERE starttime IS NOT NULL
WINDOW w AS (ORDER BY starttime, vehicle_count NULLS LAST)
"""


def analytic_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with three lagged counts, differences and the time gap for each reading."""
    history = lags.with_history(
        load(spark, data_dir, "traffic"), depth=3, numbered=True
    )
    return lags.with_time_gap(history).selectExpr(
        "detector_id",
        "row_no",
        "starttime",
        "vehicle_count",
        *lags.history_columns(3),
        "diff",
        "abs_diff",
        "gap_micros",
    )


ANALYTIC_WINDOW_SQL = f"""
WITH {HISTORY_CTE}
SELECT detector_id, row_no, starttime, vehicle_count, p1::SMALLINT AS previous_1,
    p2::SMALLINT AS previous_2, p3::SMALLINT AS previous_3, diff, abs_diff, gap AS gap_micros
FROM history
"""


def signed_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's signed and absolute difference, avoiding the cost of row numbering."""
    history = lags.with_history(load(spark, data_dir, "traffic"))
    return history.select(*READINGS_SCHEMA.names, "diff", "abs_diff")


SIGNED_DIFF_SQL = f"""
WITH {HISTORY_CTE} SELECT detector_id, starttime, vehicle_count, diff, abs_diff FROM history
"""


def elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time since each detector's previous reading, without scanning the count column."""
    history = lags.with_history(load(spark, data_dir, "traffic"), REPORTING_TIMES)
    return lags.with_time_gap(history).select("detector_id", "starttime", "gap_micros")


ELAPSED_SQL = (
    f"WITH {HISTORY_CTE} SELECT detector_id, starttime, gap AS gap_micros FROM history"
)


def history_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each reading's three lagged counts into long format for regression aggregates."""
    history = lags.with_history(
        load(spark, data_dir, "traffic"), depth=3, numbered=True
    )
    unpivoted = lags.unpivot_history(history)
    return unpivoted.select(
        "detector_id", "row_no", "starttime", "rows_back", "earlier_value"
    )


HISTORY_POINTS_SQL = f"""
WITH {HISTORY_CTE}
SELECT detector_id, row_no, starttime, unnest([1, 2, 3]) AS rows_back,
    unnest([p1, p2, p3])::SMALLINT AS earlier_value
FROM history
"""


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to the three counts preceding each reading."""
    history = lags.with_history(
        load(spark, data_dir, "traffic"), depth=3, numbered=True
    )
    fits = lags.with_trend(history)
    return fits.select("detector_id", "row_no", "starttime", "slope", "intercept", "r2")


TREND_FIT_SQL = f"""
WITH {HISTORY_CTE},
points AS (
    SELECT detector_id, row_no, starttime, unnest([1, 2, 3]) AS y, unnest([p1, p2, p3]) AS x
    FROM history
)
SELECT detector_id, row_no, starttime,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) THEN regr_r2(y, x) END AS r2
FROM points GROUP BY ALL
"""


def filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter signed differences by each detector's ``wanted_diffs`` setting."""
    diffs = selection.filter_wanted_changes(
        load(spark, data_dir, "traffic"), load(spark, data_dir, "detector_settings")
    )
    return diffs.select("detector_id", "starttime", "diff")


FILTER_VALUES_SQL = f"""
WITH {MIGRATED_POINTS_CTE}, {SIGNED_FINDINGS_CTE},
listed AS (SELECT detector_id, unnest(wanted_diffs) AS diff FROM detector_settings),
wanted AS (SELECT DISTINCT * FROM listed WHERE diff IS NOT NULL),
changes AS (SELECT detector_id::BIGINT AS detector_id, point_time AS starttime, diff FROM diffs)
SELECT * FROM changes SEMI JOIN wanted USING (detector_id, diff)
UNION ALL SELECT * FROM changes ANTI JOIN wanted USING (detector_id)
"""
