"""Test language identification on held-out documents. Texts not from the sample are synthetic."""

import random
import zlib

import numpy as np
import pytest

from flowfence.llm.language import fit_language_model, identify_languages
from flowfence.llm.queries import load, predict_languages
from tests.llm.corpus import documents, read_rows
from tests.support import bag, make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def generate_random_text(rng: random.Random, alphabet: str, num_words: int = 80) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randrange(2, 8))) for _ in range(num_words)
    )


def test_held_out_documents_are_classified_correctly_and_not_rejected(
    spark, medium_dir
):
    ground_truth = {row["doc_id"]: row for row in read_rows(medium_dir)}
    rows = predict_languages(spark, medium_dir).collect()
    assert len(rows) == len(ground_truth) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == ground_truth[row.doc_id]["lang"]
        for row in rows
        if row.held_out
    ]
    assert np.mean(is_correct) >= 0.98
    assert not any(
        row.rejected
        for row in rows
        if len(set(ground_truth[row.doc_id]["text"].split())) > 30
    )


def test_rejects_unknown_languages_and_marks_texts_without_letters_undetermined(
    spark, medium_dir
):
    rng = random.Random(0)
    unknown_language_texts = [
        generate_random_text(rng, "абвгдежзик"),
        generate_random_text(rng, "abcdefghijklmnopqrstuvwxyz"),
        "漢",
    ]
    rows = list(enumerate([*unknown_language_texts, None, "", "12 + 3 = 15 \x00 😀"]))
    model = fit_language_model(load(spark, medium_dir))
    predictions = sorted(identify_languages(documents(spark, rows), model).collect())
    assert all(row.rejected for row in predictions)
    assert {row.lang_pred for row in predictions[:3]} <= {
        language.name for language in model.languages
    }
    assert {(row.lang_pred, row.score) for row in predictions[3:]} == {("und", 0)}


def test_fits_one_centroid_per_script_of_a_language(spark):
    rng = random.Random(0)
    scripts = [("abcde", "two"), ("абвгд", "two"), ("vwxyz", "one")]
    rows = [
        (n, generate_random_text(rng, scripts[n % 3][0]), scripts[n % 3][1])
        for n in range(150)
    ]
    docs = make_dataframe(
        spark,
        [*rows, *[rows[0]] * 200, (-1, "?!", "none"), (-2, "abc", None)],
        DOCUMENT_SCHEMA,
    )
    model = fit_language_model(
        docs.where("doc_id < 120"), centroids=2, sample_per_language=31
    )
    assert [language.name for language in model.languages] == ["one", "two"]
    centroid_a, centroid_b = model.languages[1].centroids
    assert (
        centroid_a @ centroid_a == pytest.approx(1, abs=1e-4)
        and centroid_a @ centroid_b < 0.1
    )
    held_out_df = identify_languages(docs.where("doc_id >= 120"), model)
    assert held_out_df.where("lang_pred = lang AND NOT rejected").count() == 30


def test_empty_model_rejects_only_texts_without_letters(spark):
    docs = make_dataframe(
        spark, [(1, "words", None), (2, "123", None)], DOCUMENT_SCHEMA
    )
    predictions = identify_languages(docs, fit_language_model(docs))
    actual = bag(predictions, "doc_id", "lang_pred", "rejected")
    assert actual == bag([(1, "und", False), (2, "und", True)])
