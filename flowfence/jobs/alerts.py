"""Jobs that write findings with alert messages and build the outlier frequency lookup table."""

from pyspark.sql import DataFrame, SparkSession

from flowfence.functions.messages import anomaly_message, jump_message, outlier_message
from flowfence.operators.detectors import (
    detect_anomalies,
    detect_jumps,
    detect_outliers,
    build_outlier_profiles,
)
from flowfence.operators.history import sliced_history
from flowfence.schemas import (
    READINGS_SCHEMA,
    UNKEYED_READINGS_SCHEMA,
    conform_to_schema,
)
from flowfence.series import (
    JUMP_THRESHOLD,
    IQR_MULTIPLIER,
    READING_SERIES,
    UNKEYED_SERIES,
    IdRange,
    Limits,
)
from flowfence.sources.readings import Columns, read_readings
from flowfence.sources.tables import Table, read_table


def report_jumps(
    spark: SparkSession,
    source: str,
    target: str,
    threshold: int = JUMP_THRESHOLD,
    unkeyed: bool = False,
    ids: IdRange = IdRange(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Write an alert for every increase above the threshold.

    An ``unkeyed`` source is a single series without ids.
    """
    if unkeyed:
        readings_df = read_table(spark, source).select(
            columns.time_column, columns.value_column
        )
        series = UNKEYED_SERIES
        readings_df = conform_to_schema(
            readings_df.toDF(*UNKEYED_READINGS_SCHEMA.names), UNKEYED_READINGS_SCHEMA
        )
    else:
        series = READING_SERIES
        readings_df = read_readings(spark, source, columns, ids)
    jumps_df = detect_jumps(readings_df, threshold, series)
    alerts_df = jumps_df.select(
        *readings_df.columns, "diff", jump_message(series).alias("message")
    )
    return Table(spark, target).replace(alerts_df)


def report_outliers(
    spark: SparkSession,
    source: str,
    target: str,
    multiplier: float = IQR_MULTIPLIER,
    ids: IdRange = IdRange(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Write an alert for every change that is unusually large or small for its detector."""
    outliers_df = detect_outliers(
        read_readings(spark, source, columns, ids), multiplier
    )
    alerts_df = outliers_df.select(
        "detector_id",
        "starttime",
        "abs_diff",
        "label",
        outlier_message().alias("message"),
    )
    return Table(spark, target).replace(alerts_df)


def report_anomalies(
    spark: SparkSession,
    source: str,
    target: str,
    limits: Limits = Limits(),
    ids: IdRange = IdRange(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Write an alert for every detected anomaly, with its history and time gap."""
    anomalies_df = detect_anomalies(read_readings(spark, source, columns, ids), limits)
    alerts_df = anomalies_df.select(
        *READINGS_SCHEMA.names, anomaly_message().alias("message")
    )
    return Table(spark, target).replace(alerts_df)


def store_outlier_frequencies(
    spark: SparkSession,
    source: str,
    target: str,
    multiplier: float = IQR_MULTIPLIER,
    columns: Columns = Columns(),
) -> DataFrame:
    """Write the frequency of each change above the upper fence, overwriting previous counts."""
    profiles_df = build_outlier_profiles(
        sliced_history(read_readings(spark, source, columns)), multiplier
    )
    frequencies_df = profiles_df.selectExpr(
        "detector_id", "inline(histogram) AS (abs_diff, occurrences)"
    )
    return Table(spark, target).replace(frequencies_df)
