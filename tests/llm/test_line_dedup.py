"""Test boilerplate line deduplication against an in-memory reference implementation."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from flowfence.llm.line_dedup import (
    LineLedger,
    dedup_lines,
    drop_common_lines,
    hash_lines,
)
from flowfence.llm.queries import remove_boilerplate_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    Document,
    ascii_lower,
    documents,
    assign_doc_ids,
    read_sample_documents,
)
from tests.support import bag, configured, measured


def reference_remove_common_lines(rows: list[Document]) -> list[tuple]:
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return result


def test_line_dedup_matches_reference_on_sample_documents(spark, medium_dir):
    expected = [
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in reference_remove_common_lines(
            read_sample_documents(medium_dir)
        )
    ]
    assert bag(remove_boilerplate_lines(spark, medium_dir)) == bag(expected)


@pytest.mark.parametrize("batches", [1, 5])
def test_result_is_independent_of_batch_count(spark, batches):
    rng = random.Random(0)
    lines = [f"line {n} of a footer that is long enough to count" for n in range(40)]
    lines += [
        "é" * 39,
        "É" * 40,
        "é" * 40,
        "😀" * 39,
        "x" * 39 + " ",
        "x" * 39 + " ",
        "",
    ] * 2
    formatters = [str, str, str.upper, " \t{}\r".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(line)
            for line in rng.choices(lines, k=rng.randrange(1, 8))
        )
        for _ in range(70)
    ]
    rows = assign_doc_ids(
        [*texts, *EDGE_CASE_TEXTS, "\n".join(["only here, but often and long" * 2] * 9)]
    )
    rows += rows[:3]
    deduped_df = dedup_lines(documents(spark, rows), batches=batches)
    assert bag(deduped_df, "doc_id", "n_lines", "n_dropped", "text") == bag(
        reference_remove_common_lines(rows)
    )


def test_null_doc_id_ranks_last(spark):
    rows = [(None, "a\nb"), (-3, "a"), (None, "b\nc")]
    deduped_df = dedup_lines(documents(spark, rows), min_docs=2, min_chars=1)
    assert bag(deduped_df, "doc_id", "text") == bag(
        [(None, "b"), (-3, "a"), (None, "b\nc")]
    )


def test_reopened_ledger_resumes_and_compacts_runs(spark, tmp_path):
    levels = []
    for day in range(4):
        ledger = LineLedger(spark, str(tmp_path), buckets=2 + day)
        docs = documents(
            spark, [(2 * day + n, f"footer\nnews {day} {n}") for n in (0, 1)]
        )
        lines = hash_lines(docs, min_chars=1)
        ledger.add(lines)
        levels.append([run.level for run in ledger.runs])

    assert levels == [[0], [1], [1, 0], [2]] and ledger.buckets == 2
    assert bag(ledger.entries(), "n_docs", "keeper") == bag(
        [(8, 1), *((1, n) for n in range(8))]
    )
    assert bag(drop_common_lines(docs, lines, ledger), "text") == bag(
        [["news 3 0"], ["news 3 1"]]
    )
    for file in (tmp_path / ledger.runs[0].name).glob("*.parquet"):
        hashes = pq.read_table(file)["line"].to_pylist()
        assert hashes == sorted(hashes)
    assert not spark.catalog.listTables(pattern="line_run*")


def test_merges_runs_without_sort_or_shuffle(spark, tmp_path, monkeypatch):
    plans = []
    original_save = DataFrameWriter.saveAsTable

    def capture_plan_and_save(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", capture_plan_and_save)
    ledger = LineLedger(spark, str(tmp_path), buckets=3)
    for day in range(4):
        text = "\n".join(f"line {n}" for n in range(20 * day, 20 * day + 40))
        ledger.add(hash_lines(documents(spark, [(day, text)]), min_chars=1))

    plan_nodes = re.findall(
        r"- (Sort\w*|Exchange|FileScan parquet [\w.]*)", "".join(plans)
    )
    nodes_above_run_scans = {
        node for node, next_node in pairwise(plan_nodes) if "line_run" in next_node
    }
    assert nodes_above_run_scans and not nodes_above_run_scans & {"Sort", "Exchange"}
    assert {len(list(run.glob("*.parquet"))) for run in tmp_path.glob("line_run*")} == {
        3
    }
    assert bag(ledger.entries(), "n_docs") == {(1,): 40, (2,): 60}


def test_hot_line_does_not_cause_task_skew(spark, tmp_path):
    ledger = LineLedger(spark, str(tmp_path))
    num_copies = 8000
    lines = spark.range(num_copies).selectExpr(
        "binary('footer') line", "struct(id, id digest) doc"
    )
    ledger.add(lines.where("doc.id = 0"))
    with configured(spark, "spark.sql.adaptive.enabled", "false"), measured(
        spark
    ) as metrics:
        ledger.add(lines.where("doc.id > 0"))
    assert 0 < metrics.largest_task < num_copies / 4
    assert bag(ledger.entries(), "n_docs", "keeper") == bag([(num_copies, 0)])


def test_failed_batch_leaves_ledger_unchanged(spark, tmp_path):
    lines = hash_lines(documents(spark, [(1, "a"), (2, "a")]), min_chars=1)
    LineLedger(spark, str(tmp_path)).add(lines)
    with pytest.raises(Exception, match="lost"):
        LineLedger(spark, str(tmp_path)).add(
            lines.where("doc.id = 1 OR raise_error('lost')")
        )
    assert bag(LineLedger(spark, str(tmp_path)).entries(), "n_docs", "keeper") == bag(
        [(2, 2)]
    )
