"""Tests for jump consistent hashing against the published algorithm, and for slot numbering."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from flowfence.llm.queries import shard_documents
from flowfence.llm.sharding import (
    LCG_MULTIPLIER,
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from tests.llm.corpus import documents, uses_python_workers, read_sample_documents
from tests.support import bag, make_dataframe


def jump_consistent_hash(key: int, shards: int) -> int:
    shard = next_shard = 0
    while next_shard < shards:
        shard = next_shard
        key = (key * LCG_MULTIPLIER + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = random.Random(shards)
    keys = [0, 1, -1, 2**32 - 1, 2**63 - 1, -(2**63)]
    keys += [rng.randrange(-(2**63), 2**63) for _ in range(2000)]
    df = make_dataframe(spark, [(key,) for key in keys], "key long")
    df = df.withColumn("shard", jump_hash(col("key"), shards))
    assert bag(df) == bag((key, jump_consistent_hash(key, shards)) for key in keys)


def test_sample_documents_are_sharded_by_doc_id(spark, medium_dir):
    texts = {
        doc_id: text.encode() for doc_id, text in read_sample_documents(medium_dir)
    }
    result = shard_documents(spark, medium_dir)
    assert bag(result.drop("slot")) == bag(
        (
            n,
            len(text) + 1,
            zlib.crc32(text),
            "key",
            jump_consistent_hash(n, 16),
            jump_consistent_hash(n, 17),
        )
        for n, text in texts.items()
    )
    assert_contiguous_slots(result.collect())
    assert [dtype for _, dtype in result.dtypes[4:]] == ["int", "bigint", "int"]
    assert not uses_python_workers(result)


def test_resharding_moves_rows_evenly_and_only_to_new_shards(spark):
    moved = find_moved_rows(spark.range(40_000).toDF("doc_id"), 16, 20).collect()
    moved_per_shard = Counter(row.new_shard for row in moved)
    assert moved_per_shard == pytest.approx(dict.fromkeys(range(16, 20), 2000), rel=0.1)


def test_duplicates_share_a_shard_when_keyed_by_text(spark):
    rows = [(n, "copied" if n % 3 == 0 else f"text {n}") for n in range(300)]
    rows += [(None, None), (None, None), rows[1]]
    docs = documents(spark, rows)
    sharded_rows = assign_shards(docs, 7, key="text").collect()
    assert_contiguous_slots(sharded_rows)
    assert len({row.shard for row in sharded_rows if row.text == "copied"}) == 1
    assert bag(assign_shards(docs.repartition(5), 7, key="text")) == bag(sharded_rows)


def test_shard_files_contain_consecutive_slots(spark, tmp_path):
    output_dir = tmp_path / "shards"
    write_shards(
        assign_shards(spark.range(500).toDF("doc_id"), 3),
        str(output_dir),
        rows_per_file=20,
    )
    slots_by_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in output_dir.glob("*/*.parquet")
    ]
    assert sum(map(len, slots_by_file)) == 500
    assert all(
        slots == list(range(slots[0], slots[0] + len(slots))) for slots in slots_by_file
    )
