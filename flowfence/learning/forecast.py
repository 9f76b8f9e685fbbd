"""Forecast of each detector's hourly mean count, with the last day as the test set."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, hour

from flowfence.functions.times import bucket_start
from flowfence.operators.rollups import GRAINS
from flowfence.operators.selection import filter_valid_readings
from flowfence.plans.scratch import materialize


def forecast_last_day(
    readings_df: DataFrame, min_readings: int = 960, prior_weight: int = 40
) -> DataFrame:
    """Return the ``actual`` mean count and its ``forecast`` for each hour of the last day.

    The forecast uses earlier days only. It is the detector's mean for that hour on the same day
    type (weekday or weekend), shrunk towards its mean for that hour across all days.

    Args:
        min_readings: Detectors with fewer training readings get no forecast.
        prior_weight: Weight of the all-days mean, as a pseudo-count of readings.
    """
    hourly_df = materialize(
        filter_valid_readings(readings_df)
        .groupBy(
            "detector_id", bucket_start("starttime", GRAINS["hour"]).alias("hour_start")
        )
        .agg(expr("count(*) AS n"), expr("sum(vehicle_count) AS total"))
    )
    is_test_day_sql = "date(hour_start) = last_day"
    same_day_type_sql = f"NOT ({is_test_day_sql}) AND (weekday(hour_start) < 5) = (weekday(last_day) < 5)"
    hour_of_day_df = (
        hourly_df.withColumn(
            "last_day", hourly_df.agg(expr("date(max(hour_start))")).scalar()
        )
        .selectExpr(
            "*", f"{is_test_day_sql} AS is_tested", f"{same_day_type_sql} AS is_alike"
        )
        .groupBy("detector_id", hour("hour_start"))
        .agg(
            expr("max(IF(is_tested, hour_start, NULL)) AS hour_start"),
            expr("max(IF(is_tested, total / n, NULL)) AS actual"),
            expr("sum(IF(is_tested, 0, n)) AS n"),
            expr("sum(IF(is_tested, 0, total)) AS total"),
            expr("sum(IF(is_alike, n, 0)) AS alike_n"),
            expr("sum(IF(is_alike, total, 0)) AS alike_total"),
        )
    )
    detector_window = Window.partitionBy("detector_id")
    prior_mean_sql = "coalesce(try_divide(total, n), overall_total / overall_n)"
    smoothed_mean_sql = f"(alike_total + {prior_weight} * {prior_mean_sql}) / (alike_n + {prior_weight})"
    return (
        hour_of_day_df.withColumns(
            {
                "overall_n": F.sum("n").over(detector_window),
                "overall_total": F.sum("total").over(detector_window),
            }
        )
        .where(f"hour_start IS NOT NULL AND overall_n >= {max(min_readings, 1)}")
        .selectExpr(
            "detector_id", "hour_start", "actual", f"{smoothed_mean_sql} AS forecast"
        )
    )
