"""Mean traffic volume before and after selected readings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowfence.functions.times import bucket_start, interval_sql
from flowfence.plans.scratch import materialize
from flowfence.plans.slices import split_into_slices


def with_surrounding_means(
    events: DataFrame, readings: DataFrame, span: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Add the mean vehicle counts within ``span`` strictly before and after each event.

    A range join would pair each event with every nearby reading, causing row explosion on a dense
    series. Instead, four probe rows per event look up the series' running totals, and each mean is
    derived from the difference between two probes. Readings far from any event are filtered out
    before the shuffle.

    Args:
        events: Distinct rows with ``detector_id`` and ``starttime``; other columns are preserved.
    """
    events = materialize(events)
    interval = interval_sql(span)
    bucket = bucket_start("starttime", span).alias("cell")
    nearby_buckets = events.select("detector_id", bucket).selectExpr(
        "detector_id",
        f"explode(array(cell - {interval}, cell, cell + {interval})) AS cell",
    )
    nearby_readings = (
        readings.where("vehicle_count IS NOT NULL")
        .select("*", bucket)
        .join(nearby_buckets, ["detector_id", "cell"], "left_semi")
        .selectExpr(
            "detector_id", "starttime AS moment", "0 AS side", "vehicle_count AS amount"
        )
    )
    # Side -1 sorts a probe before readings with the same timestamp; side 1 sorts it after them.
    probes = events.selectExpr(
        "detector_id",
        "struct(*) AS event",
        f"""stack(4,
            starttime - {interval}, -1, -1,  0,
            starttime,           -1,  1,  0,
            starttime,            1,  0, -1,
            starttime + {interval},  1,  0,  1
        ) AS (moment, side, sign_before, sign_after)""",
    )
    timeline = materialize(
        nearby_readings.unionByName(probes, allowMissingColumns=True)
    )
    totals = split_into_slices(
        timeline, ["detector_id"], ["moment", "side"]
    ).running_sums(
        vehicles=expr("coalesce(amount, 0)"), readings=expr("IF(side = 0, 1, 0)")
    )
    means = [
        expr(
            f"try_divide(sum(sign_{s} * vehicles), sum(sign_{s} * readings)) AS mean_{s}"
        )
        for s in ("before", "after")
    ]
    event_means = totals.result().where("side <> 0").groupBy("event").agg(*means)
    return event_means.selectExpr("event.*", "mean_before", "mean_after")
