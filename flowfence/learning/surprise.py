"""Unsupervised anomaly scoring for readings.

The model is the network-wide distribution of a count's deviation from its recent mean, conditioned
on its *context*: that mean, the range of recent counts, the time gap and the time of day. A
reading's score is -log10 of the probability of a deviation at least as large, so a score of 3
means one in a thousand. All roads share the model, so short series are scored as well as long ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    log10,
    log2,
)

from flowfence.operators.history import history_columns, with_history
from flowfence.schemas import READINGS_SCHEMA
from flowfence.series import SAMPLING_INTERVAL
from flowfence.sources.tables import Table, read_table

HISTORY_DEPTH = 3
CONTEXT_COLUMNS = ["level_band", "spread_band", "gap_band", "day_part"]
# Pseudo-count that weights the level band's overall distribution as a prior for each context.
PRIOR_READINGS = 20


def learn_surprise(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Fit and store the model, then add ``score`` to every reading with a non-null ``diff``."""
    banded = _with_bands(read_table(spark, source, READINGS_SCHEMA))
    score_lookup = Table(spark, model).replace(_fit_surprise_scores(banded))
    # Safe to broadcast: banding limits the model to 12 * 6 * 4 * 6 * 48 rows.
    scored = banded.join(broadcast(score_lookup), [*CONTEXT_COLUMNS, "departure_band"])
    return scored.select(*READINGS_SCHEMA.names, "diff", "score")


def _log_scale_band(value: Column, per_doubling: float, bands: int) -> Column:
    """Bucket the absolute value into zero-based log-scale bands, clamping to the last band."""
    return least(floor(log2(F.abs(value) + 1) * per_doubling), lit(bands - 1)).cast(
        "byte"
    )


def _with_bands(readings: DataFrame) -> DataFrame:
    history = [
        expr(f"double(coalesce({name}, previous_1))")
        for name in history_columns(HISTORY_DEPTH)
    ]
    level = sum(history) / HISTORY_DEPTH
    gap_intervals = expr(
        f"bigint(starttime - previous_time) div {SAMPLING_INTERVAL.seconds}"
    )
    changes = with_history(readings, depth=HISTORY_DEPTH).where("diff IS NOT NULL")
    return changes.withColumns(
        {
            "level_band": _log_scale_band(level, per_doubling=1.5, bands=12),
            "spread_band": _log_scale_band(
                greatest(*history) - least(*history), per_doubling=1, bands=6
            ),
            "gap_band": _log_scale_band(gap_intervals, per_doubling=0.65, bands=4),
            "day_part": expr("tinyint(hour(starttime) div 4)"),
            "departure_band": _log_scale_band(
                col("vehicle_count") - level, per_doubling=4, bands=48
            ),
        }
    )


def _fit_surprise_scores(banded: DataFrame) -> DataFrame:
    counts = banded.groupBy(*CONTEXT_COLUMNS, "departure_band").agg(
        count("*").alias("readings")
    )

    def count_tail_and_total(*partition_columns: str) -> tuple[Column, Column]:
        window = Window.partitionBy(*partition_columns)
        tail_window = window.orderBy(desc("departure_band"))
        return F.sum("readings").over(tail_window), F.sum("readings").over(window)

    context_tail, context_total = count_tail_and_total(*CONTEXT_COLUMNS)
    level_tail, level_total = count_tail_and_total("level_band")
    # Smooth sparse contexts towards the overall distribution of their level band.
    tail_probability = (context_tail + PRIOR_READINGS * level_tail / level_total) / (
        context_total + PRIOR_READINGS
    )
    return counts.withColumn("score", F.abs(log10(tail_probability)))
