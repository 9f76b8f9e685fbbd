"""Tests for cross-entropy difference scoring against dictionary-based reference n-gram models."""

import math
import random
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from flowfence.llm import count_exchange
from flowfence.llm.lm_scoring import _NgramBlock, score_documents
from flowfence.llm.queries import score_against_approved
from tests.llm.corpus import documents, generate_words, read_rows, words

PRIOR = 5.0


def reference_cross_entropy(
    tokens: list, corpus: list[list], order: int, vocab_size: int, total_tokens: int
) -> float:
    def iter_ngrams(sequence):
        padded = [None] * order + sequence
        for end in range(order, len(padded)):
            yield [(tuple(padded[end - n : end]), padded[end]) for n in range(order)]

    ngram_counts = Counter(
        ngram for doc in corpus for by_order in iter_ngrams(doc) for ngram in by_order
    )
    context_counts = Counter(context for context, _ in ngram_counts.elements())
    bits = 0.0
    pseudocount = (context_counts[()] + 1) / (total_tokens + 1)
    for unigram, *higher_order in iter_ngrams(tokens):
        prob = (ngram_counts[unigram] + pseudocount) / (
            context_counts[()] + pseudocount * vocab_size
        )
        for ngram in higher_order:
            prob = (ngram_counts[ngram] + PRIOR * prob) / (
                context_counts[ngram[0]] + PRIOR
            )
        bits -= math.log2(prob)
    return bits / len(tokens)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_cross_entropies_match_leave_one_out_reference(spark, order):
    rng = random.Random(order)
    texts = [
        " ".join(generate_words(rng, rng.randrange(60), 12 + 9 * (n % 3)))
        for n in range(36)
    ]
    texts += [None, "", texts[0], texts[3].upper(), "once"]
    scored = score_documents(
        documents(spark, list(enumerate(texts))),
        target=spark.range(0, 100, 3).toDF("doc_id"),
        order=order,
        prior_weight=PRIOR,
        min_word_share=0.02,
        block_bytes=1500,
    )

    doc_words = [words((text or "").lower()) for text in texts]
    counts = Counter(word for text in doc_words for word in text)
    vocab = {word for word, n in counts.items() if n >= max(2, 0.02 * counts.total())}
    assert 0 < len(vocab) < len(set().union(*doc_words))
    tokens = [
        [word if word in vocab else "?" for word in text] + [None] for text in doc_words
    ]
    rows = scored.collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        other_docs = [(n, doc) for n, doc in enumerate(tokens) if n != row.doc_id]
        total_tokens = sum(len(doc) for _, doc in other_docs)
        target, background = (
            reference_cross_entropy(
                tokens[row.doc_id], corpus, order, len(vocab) + 2, total_tokens
            )
            for corpus in (
                [t for n, t in other_docs if n % 3 == 0],
                [t for _, t in other_docs],
            )
        )
        expected = len(tokens[row.doc_id]), target, background, background - target
        assert row[1:] == pytest.approx(expected)


def test_vocabulary_includes_word_seen_twice_in_large_corpus(spark):
    texts = ["rare pair", "rare pair once", *["a " * 100_000] * 21]
    docs = documents(spark, list(enumerate(texts)))
    scored = score_documents(
        docs, target=docs.where("doc_id = 1"), order=1, prior_weight=PRIOR
    )

    other_docs = [["rare", "pair", "?", None], *[["a"] * 100_000 + [None]] * 21]
    target, background = (
        reference_cross_entropy(
            ["rare", "pair", None], corpus, 1, 5, sum(map(len, other_docs))
        )
        for corpus in (other_docs[:1], other_docs)
    )
    expected = 3, target, background, background - target
    assert scored.where("doc_id = 0").first()[1:] == pytest.approx(expected)


def test_scores_null_and_blank_documents(spark):
    docs = documents(spark, [(1, None), (2, ""), (3, " ")])
    rows = score_documents(docs, target=docs).collect()
    assert [(row.n_tokens, row.score) for row in rows] == [(1, 0)] * 3


@pytest.mark.parametrize("radix", [2**22, 2**40])
def test_counts_are_unchanged_when_ngrams_are_too_large_to_pack(radix):
    rng = random.Random(0)
    texts = [rng.choices(range(2, 8), k=rng.randrange(40)) for _ in range(20)]

    def count_ngrams(radix: int) -> list:
        tokens = [[token * (radix // 8) for token in text] + [1] for text in texts]
        table = pa.table(
            {"doc_id": range(20), "tokens": tokens, "in_target": [True, False] * 10}
        )
        block = _NgramBlock(table, 3, radix)
        keys, counts = block.counts()
        assert (np.diff(keys) > 0).all()
        return [by_model.tolist() for by_model in block.counts_elsewhere(counts)]

    assert count_ngrams(radix) == count_ngrams(8)


def test_approved_documents_score_higher_than_low_quality_documents(spark, medium_dir):
    scores = dict(
        score_against_approved(spark, medium_dir).select("doc_id", "score").collect()
    )
    good_scores, bad_scores = (
        [
            scores[row["doc_id"]]
            for row in read_rows(medium_dir, "labels")
            if row["quality"] == q
        ]
        for q in (1, 0)
    )
    assert len(scores) == len(read_rows(medium_dir))
    assert mean(a > b for a in good_scores for b in bad_scores) > 0.8


def test_sum_by_key_is_correct_with_incremental_aggregation(monkeypatch):
    monkeypatch.setattr(count_exchange, "_SLACK_KEYS", 3)
    tables = [np.array([[n % 4, 9], [1, n]]) for n in range(20)]
    assert count_exchange._sum_by_key(tables).tolist() == [
        [0, 1, 2, 3, 9],
        [5, 5, 5, 5, 190],
    ]
