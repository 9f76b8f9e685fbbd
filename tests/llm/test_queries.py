"""Tests for queries that have a plain SQL equivalent, run through the CLI."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowfence.llm import queries
from flowfence.llm.__main__ import main
from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name",
    ["remove_repeated_passages", "group_similar_documents", "remove_boilerplate_lines"],
)
def test_query_matches_reference_sql(spark, small_dir, tmp_path, name):
    edge_cases = [
        {"doc_id": -n, "text": text}
        for n, text in enumerate(EDGE_CASE_TEXTS * 2, start=1)
    ]
    documents = pa.Table.from_pylist(read_rows(small_dir) + edge_cases)
    pq.write_table(documents, tmp_path / "documents.parquet")
    main([name.replace("_", "-"), str(tmp_path), f"{tmp_path}/result"])

    with duckdb.connect() as conn:
        conn.register("documents", documents)
        expected = pa.table(conn.sql(getattr(queries, f"{name.upper()}_SQL")))
    assert_same_rows(pq.read_table(tmp_path / "result"), expected)
