"""Gap-based sessionization: grouping nearby timestamps into sessions or episodes."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from flowfence.functions.times import bucket_start, interval_sql
from flowfence.plans.slices import Aggregate


@dataclass(frozen=True)
class Sessionizer:
    """Groups timestamps into sessions with a ``first_time`` and a ``last_time``.

    Attributes:
        pause: Inactivity timeout. A gap at least this long starts a new session.
        measures: Aggregate function for each measure column. It must be able to merge its own
            partial results, like ``sum`` or ``max``.
    """

    pause: timedelta
    measures: dict[str, Aggregate]

    def cells(self, df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
        """Pre-aggregate rows into one partial session per key and time bucket of length ``pause``.

        A bucket cannot contain a full timeout, so no session boundary is lost. Even for a hot key,
        the number of partial sessions one task merges is bounded by the time range.
        """
        return (
            df.selectExpr("*", f"{time_col} AS first_time", f"{time_col} AS last_time")
            .groupBy(*keys, bucket_start(time_col, self.pause).alias("cell"))
            .agg(*self._aggregates())
            .drop("cell")
        )

    def join(self, partial_sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge each key's partial sessions that overlap or are less than ``pause`` apart."""
        window = Window.partitionBy(*keys).orderBy("first_time")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        gap_count = expr(
            f"count_if(first_time - time_before >= {interval_sql(self.pause)})"
        )
        return (
            partial_sessions.withColumn(
                "time_before", F.max("last_time").over(preceding_window)
            )
            .withColumn("stretch_no", gap_count.over(window))
            .groupBy(*keys, "stretch_no")
            .agg(*self._aggregates())
            .drop("stretch_no")
        )

    def _aggregates(self) -> list[Column]:
        measures = {"first_time": F.min, "last_time": F.max, **self.measures}
        return [agg_func(name).alias(name) for name, agg_func in measures.items()]
