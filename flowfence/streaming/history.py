"""Stored feed history, and the blocks that each micro-batch invalidates.

A message may arrive weeks late and changes the history of subsequent readings. Keeping whole series
in streaming state would skew the busiest detector onto one task and leave state unbounded. Instead,
messages are stored in a table, and results are stored per *block*: one hour of one detector. A
batch recomputes the blocks it updates and the next few, using those blocks and the previous few as
input. It looks them up in an index of each detector's runs of consecutive blocks, and reads only
their cells.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from flowfence.functions.times import bucket_start, interval_sql
from flowfence.operators.history import sliced_history
from flowfence.operators.selection import select_series
from flowfence.operators.stretches import Sessionizer
from flowfence.plans.scratch import materialized
from flowfence.plans.slices import Sliced
from flowfence.schemas import MESSAGES_SCHEMA
from flowfence.series import MESSAGE_SERIES
from flowfence.sources.tables import Table
from flowfence.streaming.cells import (
    CELL_COL,
    build_cell_predicate,
    open_cell_table,
    with_cell,
)

BLOCK_KEYS = ["detector_id", "block", CELL_COL]
BLOCK_SCHEMA = "detector_id BIGINT, block TIMESTAMP_NTZ"
BLOCK_DURATION = timedelta(hours=1)

_DETECTOR_KEYS = ["detector_id"]
_RUNS_SCHEMA = "detector_id BIGINT, first_time TIMESTAMP_NTZ, last_time TIMESTAMP_NTZ"
_CONSECUTIVE_BLOCKS = Sessionizer(2 * BLOCK_DURATION, {})


@dataclass(frozen=True)
class Revision:
    """The blocks to recompute for one micro-batch, and their input messages.

    Attributes:
        blocks: The blocks whose results must be replaced.
        messages: All messages in those blocks (``is_revised``) and in their lookback blocks.
        depth: The maximum lookback, in readings.
    """

    blocks: DataFrame
    messages: DataFrame
    depth: int

    def changes(self) -> Sliced:
        """Return the current readings of the revised blocks, with their history."""
        return sliced_history(self.messages, MESSAGE_SERIES, self.depth).where(
            "is_revised"
        )


class FeedHistory:
    """The messages received so far, and an index of the non-empty blocks.

    Args:
        depth: The number of preceding readings that a reading's result depends on.
    """

    def __init__(self, spark: SparkSession, output: str, depth: int):
        schema = f"{MESSAGES_SCHEMA.toDDL()}, block TIMESTAMP_NTZ"
        self._messages = open_cell_table(spark, f"{output}/messages", schema)
        self._runs = Table(spark, f"{output}/blocks", _RUNS_SCHEMA)
        self._depth = depth
        self.tables = [self._messages, self._runs]

    @contextmanager
    def absorb(self, batch_df: DataFrame, label: str) -> Iterator[Revision]:
        """Append a batch of messages and yield the ``Revision`` describing what to recompute."""
        valid_df = batch_df.where("detector_id IS NOT NULL").select(
            "*", bucket_start("starttime", BLOCK_DURATION).alias("block")
        )
        appended_df = self._messages.append(with_cell(valid_df, "block"), label)
        updated_blocks = appended_df.select("detector_id", "block").distinct()
        intervals = select_series(self._runs.read(), updated_blocks).union(
            updated_blocks.select("*", "block")
        )
        runs = self._runs.upsert(
            _CONSECUTIVE_BLOCKS.join(intervals, _DETECTOR_KEYS), _DETECTOR_KEYS, label
        )
        with materialized(self._blocks_near(updated_blocks, runs)) as blocks:
            stored_df = self._messages.read(build_cell_predicate(blocks))
            with materialized(stored_df.join(blocks, BLOCK_KEYS)) as messages:
                yield Revision(
                    blocks.where("is_revised").select(*BLOCK_KEYS),
                    messages,
                    self._depth,
                )

    def _blocks_near(self, updated_blocks: DataFrame, runs: DataFrame) -> DataFrame:
        """Return the updated blocks and up to ``depth`` non-empty blocks on either side of each.

        Every such block contains a reading, so ``depth`` blocks cover at least ``depth`` readings.
        They are at most ``depth`` hours from an updated block or a run boundary.
        """
        anchor_blocks = updated_blocks.selectExpr(
            "*", "true AS is_touched", "NULL AS run_end"
        ).union(
            runs.selectExpr(
                "detector_id",
                "stack(2, first_time, false, last_time, last_time, false, NULL)",
            )
        )
        offsets_expr = f"explode(sequence({-self._depth}, {self._depth})) AS step"
        candidate_hours = (
            anchor_blocks.selectExpr("*", offsets_expr)
            .repartition("detector_id")
            .groupBy(
                "detector_id",
                expr(f"block + step * {interval_sql(BLOCK_DURATION)} AS block"),
            )
            .agg(
                expr("max(is_touched AND step = 0) AS is_touched"),
                expr("max(IF(step = 0, run_end, NULL)) AS run_end"),
            )
        )
        detector_window = Window.partitionBy("detector_id").orderBy("block")
        blocks = candidate_hours.withColumn(
            "run_end", F.max("run_end").over(detector_window)
        )
        lookback_window = detector_window.rowsBetween(-self._depth, 0)
        centered_window = detector_window.rowsBetween(-self._depth, self._depth)
        flagged_blocks = blocks.where("block <= run_end").select(
            "detector_id",
            "block",
            F.max("is_touched").over(lookback_window).alias("is_revised"),
            F.max("is_touched").over(centered_window).alias("is_needed"),
        )
        return with_cell(flagged_blocks.where("is_needed").drop("is_needed"), "block")
