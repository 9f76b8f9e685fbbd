"""Parameter sweeps and comparisons between detection algorithms."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowfence.operators.detectors import (
    filter_above_fence,
    detect_signed,
    screen_series,
)
from flowfence.operators.history import sliced_history, with_trend
from flowfence.series import MAX_COUNT_SERIES, READING_SERIES, Limits

SETTING_COLUMNS = ["multiplier_tenths", "frequency_limit", "r2_percent"]


@dataclass(frozen=True)
class ParameterGrid:
    """Threshold values for a grid search over the main detector."""

    multiplier_tenths: Sequence[int] = (10, 15, 30)
    frequency_limits: Sequence[int] = (10, 100, 1000)
    r2_percents: Sequence[int] = (50, 90)

    def __len__(self) -> int:
        return (
            len(self.multiplier_tenths)
            * len(self.frequency_limits)
            * len(self.r2_percents)
        )

    def _rows_sql(self) -> str:
        settings = product(
            self.multiplier_tenths, self.frequency_limits, self.r2_percents
        )
        values_sql = ", ".join(str(value) for setting in settings for value in setting)
        return f"stack({len(self)}, {values_sql}) AS ({', '.join(SETTING_COLUMNS)})"

    def settings(self, spark: SparkSession) -> DataFrame:
        """Return one row per parameter combination."""
        return spark.sql(f"SELECT {self._rows_sql()}")

    def findings(self, readings: DataFrame) -> DataFrame:
        """Return one row per finding and parameter combination that reports it.

        Quartiles, frequencies and fits do not depend on the thresholds, so the readings are
        processed once. Only rows that pass the loosest thresholds are checked against the others.
        """
        depth = Limits().history
        changes = sliced_history(readings, READING_SERIES, depth)
        candidates = filter_above_fence(
            changes, (min(self.multiplier_tenths) - 0.5) / 10
        )
        return (
            with_trend(
                candidates.where(f"occurrences < {max(self.frequency_limits)}"), depth
            )
            .selectExpr("*", self._rows_sql())
            .where("10 * (abs_diff - q3) > multiplier_tenths * (q3 - q1)")
            .where("occurrences < frequency_limit AND r2 < r2_percent / 100")
        )


def sweep_limits(
    readings: DataFrame, grid: ParameterGrid = ParameterGrid()
) -> DataFrame:
    """Count ``findings`` and affected ``detectors`` for each parameter combination."""
    totals = (
        grid.findings(readings)
        .groupBy(*SETTING_COLUMNS)
        .agg(
            expr("count(*) AS findings"),
            expr("count(DISTINCT detector_id) AS detectors"),
        )
    )
    return (
        grid.settings(readings.sparkSession)
        .join(totals, SETTING_COLUMNS, "left")
        .fillna(0)
    )


def compare_detectors(readings: DataFrame) -> DataFrame:
    """Count, per detector ID, timestamps flagged by the main or point-store detector, or both."""
    key_cols = ["detector_id", "starttime"]
    # A series' first row is not a finding, but it keeps detectors with no findings in the output.
    main_flags = screen_series(readings).selectExpr(*key_cols, "NOT is_first", "false")
    point_flags = detect_signed(readings, series=MAX_COUNT_SERIES).selectExpr(
        *key_cols, "false", "true"
    )
    return (
        main_flags.union(point_flags)
        .toDF(*key_cols, "in_table", "in_points")
        .groupBy(*key_cols)
        .agg(expr("max(in_table) AS in_table"), expr("max(in_points) AS in_points"))
        .groupBy("detector_id")
        .agg(
            expr("count_if(in_table AND in_points) AS in_both"),
            expr("count_if(in_table AND NOT in_points) AS only_table"),
            expr("count_if(in_points AND NOT in_table) AS only_points"),
        )
        .selectExpr(
            "*", "try_divide(in_both, in_both + only_table + only_points) AS agreement"
        )
    )
