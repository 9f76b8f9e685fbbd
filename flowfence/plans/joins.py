"""Join helpers that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, struct

# Cap the Bloom filter at 2**20 64-bit words to bound the broadcast size.
_WORD_NUMBER_BITS = 20
_BITS_PER_KEY = 4


def aggregate_for_join(
    rows: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Aggregate by ``keys`` in preparation for a join with potentially skewed data.

    Adaptive query execution splits a skewed key only if both sides of the join come directly from
    a shuffle. Grouping by a struct hides the partitioning, forcing a reshuffle of this small side.
    """
    aggregated_df = rows.groupBy(struct(*keys).alias("_group")).agg(
        *map(expr, aggregates)
    )
    return aggregated_df.selectExpr("_group.*", "* EXCEPT (_group)")


def join_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: str, having: str = "true"
) -> DataFrame:
    """Join each row to its group's aggregates, keeping only groups that satisfy ``having``.

    Unlike a window, this does not force a whole group into one task. It scans ``rows`` twice.
    """
    return rows.join(
        aggregate_for_join(rows, keys, *aggregates).where(having), list(keys)
    )


def find_existing_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct ``keys`` of ``lookup_df`` that exist in the much larger ``rows``.

    If ``lookup_df`` is small enough to broadcast, Spark pushes the semi join below the aggregate
    and avoids shuffling the full table. Otherwise, partial aggregation deduplicates the keys before
    the shuffle.
    """
    return rows.select(*keys).distinct().join(lookup_df, list(keys), "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the keys in ``lookup_df``.

    The Bloom filter is applied map-side, so only possible matches need a shuffle for an exact join.
    False positives increase beyond about ten million keys, but there are no false negatives.
    """
    common_types = rows.select(*keys).union(lookup_df.select(*keys)).dtypes
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS {dtype})' for key, dtype in common_types)})"
    word_index = f"shiftrightunsigned({key_hash}, {64 - _WORD_NUMBER_BITS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    bloom_df = lookup_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    may_match = expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    return tuple(
        rows.join(broadcast(bloom_df), may_match, how)
        for how in ("left_semi", "left_anti")
    )


def split_upsert_candidates(
    stored: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``stored`` into rows the upsert may replace and rows that are definitely unaffected.

    Incoming keys outside the stored min/max range cannot match, so they are excluded to avoid
    saturating the Bloom filter. Computing the range takes an extra scan of the stored keys.
    """
    bounds_df = stored.agg(
        struct(*[array(F.min(key), F.max(key)).alias(key) for key in keys])
    )
    for key in keys:
        key_range = bounds_df.scalar()[key]
        updates_df = updates_df.where(col(key).between(key_range[0], key_range[1]))
    return split_by_bloom_filter(stored, updates_df, keys)
