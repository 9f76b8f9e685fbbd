"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowfence.llm import set_join
from flowfence.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from flowfence.llm.pigeonhole import SignatureGenerator
from flowfence.llm.queries import group_similar_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    Document,
    ascii_lower,
    documents,
    apply_random_edits,
    assign_doc_ids,
    generate_words,
    read_sample_documents,
    words,
)
from tests.support import bag

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id", "component_size"


def brute_force_components(
    rows: list[Document], percent: int = 75, width: int = 5
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = words(ascii_lower(text or ""))
        n_windows = max(len(tokens) - width + 1, min(len(tokens), 1))
        shingles[doc_id] = {" ".join(tokens[n : n + width]) for n in range(n_windows)}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, x), (b, y) in combinations(
        sorted(shingles.items(), key=lambda item: len(item[1])), 2
    ):
        if x and 100 * len(x) >= percent * len(y) and groups[a] is not groups[b]:
            if 100 * len(x & y) >= percent * len(x | y):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(group), len(group))
        for doc_id, group in groups.items()
    ]


def test_sample_document_groups_match_brute_force(spark, medium_dir):
    expected = brute_force_components(read_sample_documents(medium_dir))
    assert bag(group_similar_documents(spark, medium_dir)) == bag(expected)


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (50, 1), (100, 2)])
def test_groups_match_brute_force_near_similarity_threshold(
    spark, monkeypatch, percent, width
):
    monkeypatch.setattr(set_join, "_TILE_SETS", 4)
    rng = random.Random(percent)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a\tB", "É b", "é b"]
    for size in (6, 11, 19, 36, 68, 130, 400):
        original = generate_words(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + size // 14), 3)
            for _ in range(40)
        ]
    chain = generate_words(rng, 500)
    boilerplate = generate_words(rng, 60)
    texts += [chain[start : start + 74] for start in range(0, 200, 10)]
    texts += [chain[start : start + 74] for start in range(300, 400, 11)]
    texts += [
        boilerplate + generate_words(rng, rng.randrange(5, 30)) for _ in range(60)
    ]
    texts += [generate_words(rng, rng.randrange(1, 14), 40) for _ in range(250)]

    rows = assign_doc_ids(texts)
    grouped = group_near_duplicates(documents(spark, rows), percent / 100, width)
    assert bag(grouped, *RESULT_COLUMNS) == bag(
        brute_force_components(rows, percent, width)
    )


def test_large_near_duplicate_group_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    rng = random.Random(0)
    original = generate_words(rng, 150)
    texts = [
        apply_random_edits(rng, original, 2) + generate_words(rng, 1)
        for _ in range(1500)
    ]
    texts += [original + generate_words(rng, 45) for _ in range(300)]
    texts += [original[:100], original[50:]]
    pair_counts, original_links = [], set_join._links

    def links_spy(pairs, **kwargs):
        pair_counts.append(pairs.count())
        return original_links(pairs, **kwargs)

    monkeypatch.setattr(set_join, "_links", links_spy)
    grouped = group_near_duplicates(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    assert grouped.where("doc_id < 1500 AND component_id = 0").count() == 1500
    assert sum(pair_counts) < 5 * len(texts)


def test_deduplication_keeps_one_document_per_group(spark):
    text = " ".join(generate_words(random.Random(0), 40))
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (3, "another text"),
    ]
    rows += [(None, "alone"), (5, None), (6, None), (8, "")]
    assert bag(drop_near_duplicates(documents(spark, rows))) == bag(
        [rows[1], *rows[4:]]
    )


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 300), st.floats(0, 0.5), st.integers(30, 100), st.integers(0, 2**32)
)
def test_similar_sets_share_a_signature_regardless_of_probe_costs(
    n_common, split_ratio, percent, seed
):
    rng = np.random.default_rng(seed)
    threshold = Fraction(percent, 100)
    n_different = int(n_common / threshold) - n_common
    tokens = rng.integers(0, 2**64, n_common + n_different, np.uint64)
    offset = int(n_different * split_ratio)
    smaller, larger = (
        SignatureGenerator(t, 10**6, threshold)
        for t in (tokens[: n_common + offset], tokens[offset:])
    )

    # Give posting lists containing the other set the highest cost, so they are avoided if possible.
    shared = np.intersect1d(larger.options(), smaller.entries())
    assert np.isin(
        larger.probes(shared, rng.integers(100, 1000, len(shared))), shared
    ).any()


def test_probes_avoid_long_posting_lists():
    generator = SignatureGenerator(
        np.random.default_rng(0).integers(0, 2**64, 90, np.uint64), 120, Fraction(3, 4)
    )
    empty_costs = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hot_signatures = generator.probes(*empty_costs)[:20]
    assert not np.isin(
        generator.probes(hot_signatures, np.full(20, 1000)), hot_signatures
    ).any()


def test_probes_skip_unrelated_sets_even_if_all_own_posting_lists_are_long():
    token_sets = np.random.default_rng(0).integers(0, 2**64, (50, 70), np.uint64)
    query, *unrelated = (
        SignatureGenerator(tokens, 93, Fraction(3, 4)) for tokens in token_sets
    )
    index = np.concatenate([generator.entries() for generator in unrelated])
    hot_signatures = np.setdiff1d(query.options(), index)
    assert not np.isin(
        query.probes(hot_signatures, np.full(len(hot_signatures), 1000)), index
    ).any()
