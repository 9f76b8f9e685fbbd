"""End-to-end pipeline tests on the sample corpus, with one synthetic case injected per stage."""

import random
import shutil

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

import corpus_pipeline
from flowfence.plans.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, assign_doc_ids, read_rows
from tests.support import make_dataframe, write_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, small_dir, tmp_path
):
    rng = random.Random(0)
    sample = read_rows(small_dir)
    english_words = [
        word for row in sample if row["lang"] == "en" for word in row["text"].split()
    ]

    def generate_text(n_words=200):
        return " ".join(rng.choices(english_words, k=n_words))

    footer = generate_text(12)
    original = generate_text()
    benchmark_text = read_rows(small_dir, "benchmark")[0]["text"]
    bodies = {doc_id: generate_text() for doc_id in range(1010, 1015)}
    injected = {
        1000: generate_text(),
        1001: "совсем другой язык и другое письмо " * 9,
        1002: None,
        1003: original,
        1004: f"{original} and more",
        1005: f"{generate_text()} {benchmark_text} {generate_text()}",
        **{doc_id: f"{body}\n{footer}" for doc_id, body in bodies.items()},
    }
    rows = [tuple(row.values()) for row in sample]
    rows += [(doc_id, text, None, None, None) for doc_id, text in injected.items()]
    write_rows(
        tmp_path / "documents.parquet", rows, StructType.fromDDL(DOCUMENT_SCHEMA)
    )
    shutil.copy(f"{small_dir}/benchmark.parquet", tmp_path)

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    retained = {row.doc_id: row.text for row in result if row.doc_id in injected}
    assert retained == bodies | {
        doc_id: injected[doc_id] for doc_id in (1000, 1003, 1014)
    }
    assert len(result) > 0.7 * len(sample)
    assert all(row.round_trip and row.n_chars == len(row.text) for row in result)


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, small_dir):
    rows = [(*row, "en", None, None) for row in assign_doc_ids(EDGE_CASE_TEXTS)]
    docs = make_dataframe(spark, [*rows, rows[4], (None,) * 5], DOCUMENT_SCHEMA)
    extra_columns = [
        "score",
        "rejected",
        "n_lines",
        "component_id",
        "coverage",
        "doc",
        "_column0",
    ]
    docs = materialize(docs.withColumns(dict.fromkeys(extra_columns, lit("mine"))))
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small_dir)
        assert result.dtypes == docs.dtypes or name == "sentencepiece"
        assert {
            value for row in result.select(*extra_columns).collect() for value in row
        } == {"mine"}


def test_empty_corpus_produces_empty_output(spark, small_dir, tmp_path):
    write_rows(tmp_path / "documents.parquet", [], StructType.fromDDL(DOCUMENT_SCHEMA))
    shutil.copy(f"{small_dir}/benchmark.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).select("token_ids").collect() == []
