"""Aggregate per-key counts across senders and return the global totals to each sender.

This is equivalent to an aggregation followed by a join, but uses packed arrays to shuffle one row
per sender and shard instead of one row per key.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from flowfence.llm.arrays import mix64, run_starts

MESSAGE = "shard long, sender long, payload binary"
_MESSAGES_PER_BATCH = 64
# Buffered counts are merged once they exceed twice the number of distinct keys by this margin.
_SLACK_KEYS = 2**20


def build_count_messages(
    sender: int, keys: np.ndarray, counts: np.ndarray, shards: int
) -> pa.Table:
    """Build per-shard messages for sorted, distinct 64-bit keys. ``counts`` has a column per key."""
    shard_ids, order = _sort_by_shard(keys, shards)
    table = np.vstack([keys, counts]).take(order, axis=1)
    starts = run_starts(shard_ids)
    payloads = [
        _encode_payload(table[:, start:end])
        for start, end in pairwise([*starts, len(keys)])
    ]
    return pa.table(
        {
            "shard": shard_ids[starts].astype(np.int64),
            "sender": np.full(len(starts), sender),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def exchange_totals(messages: DataFrame) -> DataFrame:
    """Return one response per message, with the totals of its keys across all senders.

    Each shard's messages are streamed twice, first to aggregate and then to respond, so a task
    keeps one shard's distinct keys in memory rather than all of its messages.
    """
    return _duplicate_as_queries(messages).mapInArrow(_respond_with_totals, MESSAGE)


def exchange_key_ids(messages: DataFrame, min_total: float, shards: int) -> DataFrame:
    """Return one response per message, with an id for each key that is consistent across senders.

    Keys with a total below ``min_total`` get 0, and all others get a unique id. ``n_numbered`` is
    the number of unique ids assigned in the response's shard. Ids in that shard are at most
    ``shards * n_numbered``.
    """
    respond = partial(_respond_with_key_ids, min_total=min_total, shards=shards)
    return _duplicate_as_queries(messages).mapInArrow(
        respond, f"{MESSAGE}, n_numbered long"
    )


def collect_responses(responses: pa.Table, keys: np.ndarray, shards: int) -> np.ndarray:
    """Combine one sender's responses into an array with a column for each of the ``keys`` it sent.

    Responses omit the keys, which would otherwise dominate the payload size.
    """
    payloads = responses.sort_by("shard")["payload"].to_pylist()
    table = np.hstack([_decompress(payload) for payload in payloads])
    reordered = np.empty_like(table)
    reordered[:, _sort_by_shard(keys, shards)[1]] = table
    return reordered


def _sort_by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition the keys and return their sorted shard ids and the sort indices."""
    shard_ids = (mix64(keys) % shards).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    return shard_ids[order], order


def _duplicate_as_queries(messages: DataFrame) -> DataFrame:
    duplicated = messages.repartition("shard").withColumn(
        "is_query", explode(lit([False, True]))
    )
    return duplicated.sortWithinPartitions("shard", "is_query")


def _respond_with_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, totals, queries in _aggregate_shards(batches):
        yield from _build_responses(totals[0], totals[1:], queries)


def _respond_with_key_ids(
    batches: Iterator[pa.RecordBatch], min_total: float, shards: int
) -> Iterator[pa.RecordBatch]:
    for shard, (keys, totals), queries in _aggregate_shards(batches):
        frequent = np.flatnonzero(totals >= min_total)
        # Interleave ids across shards so they are unique without any coordination.
        key_ids = np.zeros((1, len(keys)), np.int64)
        key_ids[0, frequent] = 1 + shard + shards * np.arange(len(frequent))
        yield from _build_responses(keys, key_ids, queries, n_numbered=len(frequent))


def _aggregate_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, Iterator[dict]]]:
    """Yield each shard's id, aggregated totals and query messages."""
    messages = (
        message
        for batch in batches
        for start in range(0, len(batch), _MESSAGES_PER_BATCH)
        for message in batch.slice(start, _MESSAGES_PER_BATCH).to_pylist()
    )
    groups = groupby(messages, itemgetter("shard", "is_query"))
    for (shard, _), shard_messages in groups:
        totals = _sum_by_key(
            _decode_payload(message["payload"]) for message in shard_messages
        )
        yield shard, totals, next(groups)[1]


def _build_responses(
    keys: np.ndarray, values: np.ndarray, messages: Iterator[dict], **columns: int
) -> Iterator[pa.RecordBatch]:
    for queries in batched(messages, _MESSAGES_PER_BATCH):
        for query in queries:
            indices = np.searchsorted(keys, _decode_payload(query["payload"])[0])
            query.update(columns, payload=_compress(values.take(indices, axis=1)))
        yield pa.RecordBatch.from_pylist(list(queries)).drop_columns("is_query")


def _sum_by_key(tables: Iterable[np.ndarray]) -> np.ndarray:
    """Sum counts by key. Row 0 holds the sorted distinct keys and the other rows their sums."""
    buffer, buffered_keys = [], 0
    for table in tables:
        buffer.append(table)
        buffered_keys += table.shape[1]
        if buffered_keys > 2 * buffer[0].shape[1] + _SLACK_KEYS:
            buffer = [_merge(buffer)]
            buffered_keys = buffer[0].shape[1]
    return _merge(buffer)


def _merge(tables: list[np.ndarray]) -> np.ndarray:
    table = np.hstack(tables)
    table = table.take(np.argsort(table[0]), axis=1)
    starts = run_starts(table[0])
    return np.vstack([table[0, starts], np.add.reduceat(table[1:], starts, axis=1)])


def _encode_payload(table: np.ndarray) -> bytes:
    """Delta-encode the keys to make them smaller, then compress the table."""
    return _compress(np.vstack([np.diff(table[0], prepend=0), table[1:]]))


def _decode_payload(payload: bytes) -> np.ndarray:
    table = _decompress(payload)
    np.cumsum(table[0], out=table[0])
    return table


def _compress(table: np.ndarray) -> bytes:
    """Byte-shuffle the table to produce long runs of zeros, then compress it with Zstandard."""
    byte_planes = np.ascontiguousarray(table, "<i8").view(np.uint8).reshape(-1, 8).T
    return bytes([len(table)]) + zstandard.compress(byte_planes.tobytes(), 1)


def _decompress(payload: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        8, -1
    )
    return byte_planes.T.copy().view("<i8").reshape(payload[0], -1)
