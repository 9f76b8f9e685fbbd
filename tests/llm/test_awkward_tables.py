"""Operator contract tests for nulls, duplicates, long texts, name collisions and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import create_map, length, lit

from flowfence.llm.decontamination import flag_contamination
from flowfence.llm.language import fit_language_model, identify_languages
from flowfence.llm.line_dedup import dedup_lines
from flowfence.llm.lm_scoring import score_documents
from flowfence.llm.near_duplicates import group_near_duplicates
from flowfence.llm.quality import fit_label_model, judge_quality, measure_quality
from flowfence.llm.secret_scan import (
    find_candidates,
    learn_dictionary,
    scan_secrets,
    train_secret_filter,
)
from flowfence.llm.sharding import assign_shards
from flowfence.llm.substring_dedup import remove_repeated_spans
from flowfence.llm.tokenization import Tokenizer, encode_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, assign_doc_ids, generate_words
from tests.support import bag, make_dataframe

# Column names that the operators use internally, and names that need quoting.
PASSTHROUGH_COLUMNS = (
    "doc size tokens node line count start hash block features label path "
    "_result _RESULT_ _key _cell _start _words _lines _dropped a.b x-y"
).split()


def judge(docs):
    return judge_quality(measure_quality(docs), fit_label_model(measure_quality(docs)))


def scan(docs):
    labeled_candidates = find_candidates(docs).withColumn(
        "is_secret", length("candidate") % 2 == 0
    )
    return scan_secrets(
        docs,
        train_secret_filter(labeled_candidates, learn_dictionary(docs), 200, trees=3),
    )


def flag(docs):
    benchmark = docs.selectExpr("doc_id AS item_id", "left(text, 200) AS text")
    return flag_contamination(docs, benchmark)


OPERATORS = {
    "n_tokens": lambda docs: encode_texts(docs, Tokenizer()),
    "n_removed": remove_repeated_spans,
    "n_shingles": group_near_duplicates,
    "n_dropped": lambda docs: dedup_lines(docs, min_docs=2, batches=2),
    "slot": lambda docs: assign_shards(docs, 4),
    "n_candidates": scan,
    "score": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "coverage": flag,
    "quality": judge,
}


@pytest.fixture(scope="module")
def awkward(spark):
    rng = random.Random(0)
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_words(rng, 60),
            generate_words(rng, 60_000),
            "z" * 20_000,
        ]
    )
    rows += [
        rows[0],
        rows[8],
        (None, rows[8][1]),
        (None, None),
        (rows[4][0], "the same id"),
    ]
    labeled_rows = [
        (*row, rng.choice(["en", None]), rng.choice(["web", None])) for row in rows
    ]
    docs = make_dataframe(
        spark, labeled_rows, "doc_id long, text string, lang string, source string"
    )
    return docs.withColumns(
        {name: create_map(lit(name), lit(1)) for name in PASSTHROUGH_COLUMNS}
    )


@pytest.mark.parametrize("column", OPERATORS)
def test_returns_result_for_every_row_and_preserves_other_columns(awkward, column):
    docs = awkward.withColumn(column, lit("to be replaced"))
    with ThreadPoolExecutor() as pool:
        result_df, empty_df = pool.map(OPERATORS[column], [docs, docs.limit(0)])

    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.collect()
    assert bag((r.doc_id, r.lang, r.source) for r in rows) == bag(
        docs, "doc_id", "lang", "source"
    )
    assert all(row[name] == {name: 1} for row in rows for name in PASSTHROUGH_COLUMNS)
    assert all(row[column] >= 0 for row in rows)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


def test_scores_are_finite_with_empty_target(awkward):
    scored_df = score_documents(awkward, target=awkward.limit(0))
    assert bag(scored_df.where("abs(score) < 100"), "doc_id") == bag(awkward, "doc_id")
    assert score_documents(awkward.limit(0), target=awkward).collect() == []
