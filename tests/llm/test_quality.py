"""Tests for quality metrics against a Python reference and the label model against ground truth."""

import random
from collections import Counter

import numpy as np
import pytest

from flowfence.llm.quality import Rule, fit_label_model, judge_quality, measure_quality
from flowfence.llm.queries import judge_document_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    read_rows,
    uses_python_workers,
    read_sample_documents,
    words,
)
from tests.support import bag, make_dataframe

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    parts = ["a", "A", "b", "é😀", "<#>", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(100)]
    rows = assign_doc_ids(
        [*texts, *EDGE_CASE_TEXTS, "a a", "a a a", "a a a a", "x\n \nx\n \nx "]
    )
    metrics = measure_quality(documents(spark, rows))
    classified = judge_quality(metrics, fit_label_model(metrics))
    assert bag(classified, "doc_id", *METRIC_COLUMNS) == bag(
        (n, *reference_quality_metrics(text)) for n, text in rows
    )
    assert classified.where("base_failed AND kept").isEmpty()
    assert not uses_python_workers(classified)


def test_sample_predictions_agree_with_held_out_labels(spark, medium_dir):
    classified = judge_document_quality(spark, medium_dir)
    expected = [
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in read_sample_documents(medium_dir)
    ]
    assert bag(classified, "doc_id", *METRIC_COLUMNS) == bag(expected)
    predictions = dict(
        classified.where("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = [
        row for row in read_rows(medium_dir, "labels") if row["doc_id"] in predictions
    ]
    assert (
        np.mean([predictions[row["doc_id"]] == row["quality"] for row in labels]) > 0.94
    )
    assert (
        np.mean([row["quality"] for row in labels if not predictions[row["doc_id"]]])
        < 0.2
    )


def test_label_model_recovers_rule_accuracies_from_votes_alone(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.8, "noisy": 0.55}
    labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = [
        (
            np.where(rng.random(len(labels)) < p, labels, -labels)
            * (rng.random(len(labels)) < 0.8)
        )
        for p in accuracies.values()
    ]
    schema = ", ".join(f"{name} long" for name in accuracies)
    votes_df = make_dataframe(spark, np.transpose(votes).tolist(), schema)
    model = fit_label_model(
        votes_df, [Rule(x, f"{x} < 0", f"{x} > 0") for x in accuracies]
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.priors[1] == pytest.approx(0.7, abs=0.02)

    cases = make_dataframe(spark, [(1, 1, 0, -1), (-1, 0, 0, 1)], schema)
    accepted, rejected = cases.select(model.posterior()).collect()
    assert accepted[0] > 0.95 and rejected[0] < 0.5
