"""Filters for detectors, readings and changes, and batch planning."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from flowfence.operators.history import sliced_history
from flowfence.plans.scratch import materialize
from flowfence.plans.slices import split_into_slices
from flowfence.series import MAX_COUNT_SERIES, PLAUSIBLE_COUNT_RANGE, IdRange, Series

BATCH_SIZE = 300
# Maximum number of ids (8 MB) for a broadcast join.
BROADCAST_IDS = 2**20


def select_series(
    rows: DataFrame,
    ids: int | Collection[int] | IdRange | DataFrame,
    key: str = "detector_id",
) -> DataFrame:
    """Filter rows by a single id, a collection of ids, an id range or a DataFrame of ids."""
    if isinstance(ids, DataFrame):
        return rows.join(ids.select(key), key, "left_semi")
    if isinstance(ids, IdRange):
        return rows.where(ids.condition(key))
    return rows.where(col(key).isin([ids] if isinstance(ids, int) else list(ids)))


def select_listed_detectors(readings: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter readings to the detectors in ``ids`` without shuffling a whole detector to one task.

    A small id list is broadcast. A larger one is joined per slice to avoid skew.
    """
    catalog = build_series_catalog(ids)
    count, *bounds = catalog.selectExpr(
        "count(*)", "min(detector_id)", "max(detector_id)"
    ).first()
    in_range = select_series(readings, IdRange(*bounds))
    if count <= BROADCAST_IDS:
        return in_range.join(broadcast(catalog), "detector_id", "left_semi")
    return (
        split_into_slices(in_range, ["detector_id"], ["starttime"])
        .attach(catalog)
        .result()
    )


def is_plausible_sql(count: str = "vehicle_count") -> str:
    """Build a SQL predicate that checks ``count`` is a vehicle count rather than a fault code."""
    low, high = PLAUSIBLE_COUNT_RANGE
    return f"{count} BETWEEN {low} AND {high}"


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings that have an id, a timestamp and a count that is not a fault code."""
    non_null = readings.where("detector_id IS NOT NULL AND starttime IS NOT NULL")
    return non_null.where(is_plausible_sql())


def filter_wanted_changes(
    rows: DataFrame, settings: DataFrame, series: Series = MAX_COUNT_SERIES
) -> DataFrame:
    """Keep the signed changes listed in each series' ``wanted_diffs``, or all if it lists none."""
    allowlists = settings.selectExpr(
        *series.keys, "array_distinct(array_compact(wanted_diffs)) AS wanted"
    ).where("size(wanted) > 0")
    changes = sliced_history(rows, series).where("diff IS NOT NULL")
    joined = changes.attach(allowlists, how="left").result()
    return joined.where("wanted IS NULL OR array_contains(wanted, diff)").drop("wanted")


def build_series_catalog(readings: DataFrame) -> DataFrame:
    """Return the distinct detector ids, including null."""
    return readings.select("detector_id").distinct()


def select_first_series(catalog: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` lowest non-null ids in a catalog."""
    return catalog.where("detector_id IS NOT NULL").orderBy("detector_id").limit(count)


def high_water_mark(ledger: DataFrame) -> DataFrame:
    """Return one row with the highest processed id, which is null for an empty ledger."""
    return ledger.agg(F.max("checked_detector_id").alias("high_water_mark"))


def plan_batches(
    catalog: DataFrame, ledger: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Assign each detector a ``status`` (done, pending or skipped) and a ``batch_no`` if pending.

    Runs resume above the high-water mark, so unprocessed detectors below it are skipped.
    """
    processed = ledger.selectExpr(
        "checked_detector_id AS detector_id", "true AS done"
    ).distinct()
    status_sql = """CASE
        WHEN done THEN 'done'
        WHEN detector_id <= high_water_mark THEN 'skipped'
        ELSE 'pending'
    END"""
    statuses = materialize(
        catalog.where("detector_id IS NOT NULL")
        .join(processed, "detector_id", "left")
        .withColumn("high_water_mark", high_water_mark(ledger).scalar())
        .selectExpr("detector_id", f"{status_sql} AS status", "high_water_mark")
    )
    queue = split_into_slices(statuses, [], ["detector_id"])
    queue = queue.running_sums(place=expr("IF(status = 'pending', 1, 0)")).result()
    return queue.selectExpr(
        "detector_id",
        "status",
        f"IF(status = 'pending', (place - 1) div {batch_size} + 1, NULL) AS batch_no",
        "high_water_mark",
    )
