"""Streaming jobs whose results depend on adjacent readings and are updated by late messages."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from flowfence.operators.detectors import evaluate_candidates, build_outlier_profiles
from flowfence.operators.frequencies import attach_frequency, value_counts
from flowfence.operators.history import sliced_history
from flowfence.operators.quantiles import rounded_fences
from flowfence.operators.selection import select_series, build_series_catalog
from flowfence.schemas import MESSAGES_SCHEMA
from flowfence.series import JUMP_THRESHOLD, IQR_MULTIPLIER, Limits
from flowfence.sources.readings import Columns, read_readings
from flowfence.sources.tables import Table, read_table
from flowfence.streaming.cells import CELL_COL, build_cell_predicate, open_cell_table
from flowfence.streaming.history import BLOCK_KEYS, BLOCK_SCHEMA, FeedHistory, Revision
from flowfence.streaming.runner import TriggerConfig, read_stream, run_stream

_DETECTOR_KEYS = ["detector_id"]


def _run_feed_stream(
    spark: SparkSession,
    feed: str,
    output: str,
    pace: TriggerConfig,
    history_depth: int,
    tables: Sequence[Table],
    apply_revision: Callable[[Revision, str], None],
) -> None:
    history = FeedHistory(spark, output, history_depth)

    def write_batch(batch: DataFrame, label: str) -> None:
        with history.absorb(batch, label) as revision:
            apply_revision(revision, label)

    stream = read_stream(spark, feed, MESSAGES_SCHEMA, pace)
    run_stream(
        stream, write_batch, [*history.tables, *tables], f"{output}/checkpoint", pace
    )


def track_jumps(
    spark: SparkSession,
    feed: str,
    output: str,
    threshold: int = JUMP_THRESHOLD,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain increases above ``threshold`` in the ``findings`` table, retracting stale results."""
    columns_ddl = "starttime TIMESTAMP_NTZ, diff BIGINT"
    findings = open_cell_table(
        spark, f"{output}/findings", f"{BLOCK_SCHEMA}, {columns_ddl}"
    )

    def apply_revision(revision: Revision, label: str) -> None:
        jumps = revision.changes().result().where(f"diff > {threshold}")
        findings.upsert(jumps, BLOCK_KEYS, label, cleared=revision.blocks)

    _run_feed_stream(spark, feed, output, pace, 1, [findings], apply_revision)
    return findings.read().drop("block", CELL_COL)


def freeze_profiles(
    spark: SparkSession,
    source: str,
    target: str,
    multiplier: float = IQR_MULTIPLIER,
    columns: Columns = Columns(),
) -> DataFrame:
    """Save each detector's fences and outlier frequencies for use by ``score_feed``."""
    changes = sliced_history(read_readings(spark, source, columns))
    return Table(spark, target).replace(build_outlier_profiles(changes, multiplier))


def score_feed(
    spark: SparkSession,
    feed: str,
    profiles: str,
    output: str,
    limits: Limits = Limits(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score the feed against saved profiles and maintain its anomalies in the ``findings`` table.

    The fences come from ``freeze_profiles``, so the multiplier in ``limits`` is ignored.
    """
    profiles_df = read_table(spark, profiles)
    columns_ddl = (
        "starttime TIMESTAMP_NTZ, abs_diff BIGINT, r2 DOUBLE, is_potential BOOLEAN"
    )
    findings = open_cell_table(
        spark, f"{output}/findings", f"{BLOCK_SCHEMA}, {columns_ddl}"
    )

    def apply_revision(revision: Revision, label: str) -> None:
        scored = attach_frequency(revision.changes(), profiles_df, "abs_diff").result()
        candidates = scored.where("abs_diff > upper_fence").fillna(0, "occurrences")
        findings.upsert(
            evaluate_candidates(candidates, limits),
            BLOCK_KEYS,
            label,
            cleared=revision.blocks,
        )

    _run_feed_stream(
        spark, feed, output, pace, limits.history, [findings], apply_revision
    )
    return findings.read().drop("block", CELL_COL)


def track_fences(
    spark: SparkSession,
    feed: str,
    output: str,
    multiplier: float = IQR_MULTIPLIER,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each detector's IQR fences for absolute changes in the ``fences`` table.

    Per-detector value counts are updated incrementally from the old and new counts of revised
    blocks, so the rest of the series is not rescanned.
    """
    counts_ddl = "abs_diff BIGINT, occurrences BIGINT"
    block_counts = open_cell_table(
        spark, f"{output}/block_counts", f"{BLOCK_SCHEMA}, {counts_ddl}"
    )
    detector_counts = Table(
        spark, f"{output}/counts", f"detector_id BIGINT, {counts_ddl}"
    )
    fences_ddl = "diffs BIGINT, lower_fence DOUBLE, upper_fence DOUBLE"
    fences = Table(spark, f"{output}/fences", f"detector_id BIGINT, {fences_ddl}")

    def apply_revision(revision: Revision, label: str) -> None:
        detectors = build_series_catalog(revision.blocks)
        candidate_counts = block_counts.read(build_cell_predicate(revision.blocks))
        old_counts = candidate_counts.join(revision.blocks, BLOCK_KEYS, "left_semi")
        # A block with no diffs still yields a row with null abs_diff, which replaces its old counts.
        recomputed_counts = value_counts(
            revision.changes().result(), BLOCK_KEYS, "abs_diff"
        )
        new_counts = block_counts.upsert(recomputed_counts, BLOCK_KEYS, label)
        deltas = new_counts.unionByName(
            old_counts.withColumn("occurrences", expr("-occurrences"))
        )
        updated_counts = (
            select_series(detector_counts.read(), detectors)
            .unionByName(deltas.drop("block", CELL_COL))
            .groupBy("detector_id", "abs_diff")
            .agg(F.sum("occurrences").alias("occurrences"))
        )
        totals = detector_counts.upsert(updated_counts, _DETECTOR_KEYS, label)
        updated_fences = rounded_fences(totals, _DETECTOR_KEYS, "abs_diff", multiplier)
        fences.upsert(
            updated_fences.withColumnRenamed("total", "diffs"),
            _DETECTOR_KEYS,
            label,
            detectors,
        )

    _run_feed_stream(
        spark,
        feed,
        output,
        pace,
        1,
        [block_counts, detector_counts, fences],
        apply_revision,
    )
    return fences.read()
