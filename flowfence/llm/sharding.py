"""Stable sharding with jump consistent hashing, using only column expressions.

Implements Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014).
A key seeds a random walk that jumps to increasing shard numbers, and its shard is the last one
reached below the shard count. There is no hash ring or lookup table to store, and adding a shard
moves only the keys assigned to it: one in ``shards + 1``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from flowfence.llm.columns import unique_column_name

# The multiplier of the paper's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
# A walk over n shards takes about ln(n) jumps. Even for 2**31 shards, fewer than one in 10**30
# exceeds this limit, and there are only 2**64 keys.
_MAX_JUMPS = 96
# Slots are numbered within up to 2**18 hash buckets, or two per shard if that is more.
_CELL_BITS = 18


def jump_hash(key: Column, shards: int) -> Column:
    """Map a non-null 64-bit integer key to a shard from 0 to ``shards - 1``."""
    if not 0 < shards < 2**31:
        raise ValueError(
            f"the number of shards must be from 1 to 2**31 - 1, not {shards}"
        )

    def jump(acc: Column, _: Column) -> Column:
        random_value = shiftrightunsigned(acc.state, 33) + 1
        target = ((acc.target + 1) * (lit(2.0**31) / random_value)).cast("long")
        next_state = _jump_state_struct(_next_lcg_state(acc.state), acc.target, target)
        return when(acc.target < shards, next_state).otherwise(acc)

    first_shard = lit(0).cast("long")
    steps = sequence(lit(1), lit(min(shards, _MAX_JUMPS)))
    initial_state = _jump_state_struct(
        _next_lcg_state(key.cast("long")), first_shard, first_shard
    )
    return aggregate(steps, initial_state, jump, lambda acc: acc.shard.cast("int"))


def compute_shard_id(docs: DataFrame, shards: int, key: str = "doc_id") -> Column:
    """Compute each row's shard, which depends only on the ``key`` column and the shard count.

    Integer keys are used directly as the seed, to match other implementations of the algorithm;
    null is treated as 0. Other types are hashed first, so sharding by ``text`` puts identical
    texts in the same shard.
    """
    if isinstance(docs.schema[key].dataType, IntegralType):
        return jump_hash(coalesce(col(key), lit(0)), shards)
    return jump_hash(xxhash64(key), shards)


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: str = "doc_id",
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within that shard.

    Slots are ordered by a hash of ``id_cols``, which gives each shard a reproducible pseudorandom
    order. Rows that tie on those columns, such as duplicates, get consecutive slots in any order.

    No single task numbers a whole shard, even if one ``key`` fills it. The leading hash bits split
    each shard into buckets. Rows are numbered per bucket and offset by the total row count of the
    preceding buckets.
    """
    bucket_col = unique_column_name(docs, "_cell")
    offset_col = unique_column_name(docs, "_start")
    shard = compute_shard_id(docs, shards, key)
    row_hash = xxhash64(*id_cols)
    hash_prefix = shiftright(row_hash, 64 - max(_CELL_BITS - shards.bit_length(), 1))
    bucketed = docs.withColumn(
        bucket_col, struct(shard.alias("shard"), hash_prefix.alias("part"))
    )
    bucket = col(bucket_col)

    cumulative_window = Window.partitionBy(bucket.shard).orderBy(bucket.part)
    bucket_sizes = bucketed.groupBy(bucket_col).count()
    bucket_offsets = bucket_sizes.select(
        bucket_col,
        (F.sum("count").over(cumulative_window) - col("count")).alias(offset_col),
    )
    rank = row_number().over(Window.partitionBy(bucket_col).orderBy(row_hash, *id_cols))
    shard_columns = {"shard": bucket.shard, "slot": col(offset_col) + rank - 1}
    return (
        bucketed.join(bucket_offsets, bucket_col)
        .withColumns(shard_columns)
        .drop(bucket_col, offset_col)
    )


def find_moved_rows(
    docs: DataFrame, shards: int, new_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard``."""
    shard_columns = {
        "shard": compute_shard_id(docs, shards, key),
        "new_shard": compute_shard_id(docs, new_shards, key),
    }
    return docs.withColumns(shard_columns).where("shard <> new_shard")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of ``assign_shards`` to a new Parquet directory, partitioned by shard.

    Each file contains up to ``rows_per_file`` consecutive slots, in order.
    """
    repartitioned = sharded.repartition("shard", floor(col("slot") / rows_per_file))
    writer = repartitioned.sortWithinPartitions("shard", "slot").write
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path, partitionBy="shard")


def _jump_state_struct(state: Column, shard: Column, target: Column) -> Column:
    return struct(state.alias("state"), shard.alias("shard"), target.alias("target"))


def _next_lcg_state(state: Column) -> Column:
    """Compute ``state * LCG_MULTIPLIER + 1`` modulo 2**64, in 32-bit halves to avoid overflow."""
    multiplier_high = (LCG_MULTIPLIER + 2**31) >> 32
    multiplier_low = LCG_MULTIPLIER - (multiplier_high << 32)
    state_high = shiftright(state, 32)
    state_low = state.bitwiseAND(2**32 - 1)
    result_low = state_low * multiplier_low + 1
    result_high = (
        state_high * multiplier_low
        + state_low * multiplier_high
        + shiftright(result_low, 32)
    )
    return shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(2**32 - 1))
