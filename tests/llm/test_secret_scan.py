"""Tests for secret scanning on held-out findings. All credentials in this file are fake."""

import random
import string

import pytest
from pyspark.sql.functions import expr, lit

from flowfence.llm.secret_scan import (
    SecretFilter,
    find_candidates,
    learn_dictionary,
    redact_secrets,
    scan_secrets,
    train_secret_filter,
)
from tests.llm.corpus import documents, uses_python_workers
from tests.support import bag, make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WORDS = "request handler factory service manager window stream buffer record counter".split()


def generate_snippet(rng: random.Random, variant: int) -> tuple[str, str]:
    """Return (text, path). Variants 0 and 1 contain a secret; the rest each change one feature."""
    alphanumeric = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 44))
    )
    letters = "".join(rng.choices(string.ascii_lowercase, k=rng.randrange(20, 32)))
    line, path = [
        (f'api_key = "{alphanumeric}"', "app/main.py"),
        (f'password = "{letters}"', "app/main.py"),
        (f'checksum = "{alphanumeric}"', "app/main.py"),
        (f'api_key = "{alphanumeric}"', "tests/fixture.py"),
        (f'password = "{"".join(rng.choices(WORDS, k=4))}"', "app/main.py"),
        (f'password = "{"x" * len(letters)}"', "app/main.py"),
    ][variant]
    return f"{' '.join(rng.choices(WORDS, k=5))}\n{line}\n{rng.choice(WORDS)}", path


def test_filter_detects_held_out_secrets_and_drops_false_positives(spark):
    rng = random.Random(0)
    docs = make_dataframe(
        spark, [(n, *generate_snippet(rng, n % 6)) for n in range(900)], DOCUMENT_SCHEMA
    )
    findings = find_candidates(docs.where("doc_id < 600"))
    findings = findings.withColumn("is_secret", expr("nullif(doc_id, 7) % 6 < 2"))
    model = train_secret_filter(findings, learn_dictionary(docs), max_findings=500)

    scanned = scan_secrets(docs.where("doc_id >= 600"), model)
    assert not uses_python_workers(scanned)
    rows = scanned.collect()
    assert {row.n_candidates for row in rows} == {1}
    assert sum(bool(row.secrets) == (row.doc_id % 6 < 2) for row in rows) >= 0.98 * 300


def test_candidates_are_located_and_redacted_by_code_point_offset(spark):
    key = "abcd1234" * 3
    text = f'{key} 😀é\npwd: "s3cr3t!pw" id={key}== short = "abc" {key}'
    docs = make_dataframe(
        spark,
        [(1, text, None), (1, text, "b"), (2, None, "a"), (3, "", "a")],
        DOCUMENT_SCHEMA,
    )
    candidates = (
        find_candidates(docs.where("source IS NULL")).orderBy("start").collect()
    )
    assert [row.candidate for row in candidates] == [key, "s3cr3t!pw", f"{key}==", key]
    assert all(text.startswith(row.candidate, row.start) for row in candidates)

    redacted = redact_secrets(scan_secrets(docs, SecretFilter(None, ())), "#")
    masked = '# 😀é\npwd: "#" id=# short = "abc" #'
    assert bag(redacted, "doc_id", "text") == bag(
        [(1, masked), (1, masked), (2, None), (3, "")]
    )


def test_short_unquoted_values_are_candidates_after_secret_keyword(spark):
    # Fake credentials; each replaces the # placeholder in its line.
    cases = [
        ("export ACCESS_TOKEN=#", "q7Zr2LmX9bTe"),
        ("Authorization: Bearer # follows", "q7Zr2LmX9!4f"),
        ("😀 password: #\nnext", "q7Zr2LmX"),
        ("login --password # localhost", "q7Zr2LmX9bTe"),
        # A value containing a secret keyword is a candidate and makes the next value one too.
        ("login --password # #", "mysecret123"),
        ("password=# #", "supersecret"),
        ("SECRET_KEY_BASE\t  = #", "cTdacjJMbQ=="),
        ('"pwd":#', "q7Zr:2LmX"),
        ("private token=#", "q7Zr2LmX9bTe"),
        ('secret password="#"', "q7Zr2LmX9bTe"),
        ("secret password #", "q7Zr2LmX9bTe"),
        ("key id=#", "q7Zr2LmX9bTe" * 2),
        ("token=q7Zr2Lm name=q7Zr2LmX9bTe key\nq7Zr2LmX9bTe", ""),
    ]
    rows = [(n, line.replace("#", value), "a") for n, (line, value) in enumerate(cases)]
    redacted = redact_secrets(
        scan_secrets(
            make_dataframe(spark, rows, DOCUMENT_SCHEMA), SecretFilter(None, ())
        ),
        "#",
    )
    assert [row.text for row in redacted.orderBy("doc_id").collect()] == [
        line for line, _ in cases
    ]


def test_filter_trained_on_single_class_keeps_all_candidates(spark):
    candidates = find_candidates(
        make_dataframe(spark, [(1, "x" * 20, "a")], DOCUMENT_SCHEMA)
    )
    model = train_secret_filter(candidates.withColumn("is_secret", lit(False)), ())
    assert model.judge(candidates).first().probability == 1


def test_dictionary_contains_most_frequent_char_ngrams_of_alphabetic_words(spark):
    docs = documents(spark, [(1, "Stream stream dream a1b2c3d4 rare"), (2, None)])
    assert learn_dictionary(docs, size=3) == ("ream", "stre", "trea")
