"""Tests for substring deduplication against a brute-force count of all sliding windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowfence.llm.arrays import sizes_to_offsets
from flowfence.llm.factors import find_long_factors
from flowfence.llm.queries import remove_repeated_passages
from flowfence.llm.substring_dedup import find_repeated_spans, remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_doc_ids,
    generate_words,
    read_sample_documents,
    words,
)
from tests.support import bag


def find_repeated_positions(sequences: list[list], width: int) -> list[set[int]]:
    windows_by_sequence = [
        [tuple(s[n : n + width]) for n in range(len(s) - width + 1)] for s in sequences
    ]
    counts = Counter(window for windows in windows_by_sequence for window in windows)
    return [
        {
            n + offset
            for n, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(width)
        }
        for windows in windows_by_sequence
    ]


def test_removes_exactly_the_repeated_windows_from_sample_documents(spark, medium_dir):
    rows = read_sample_documents(medium_dir)
    doc_words = [words(text) for _, text in rows]
    expected = []
    for (doc_id, _), tokens, repeated in zip(
        rows, doc_words, find_repeated_positions(doc_words, 35)
    ):
        deduplicated = " ".join(
            word for pos, word in enumerate(tokens) if pos not in repeated
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                len(repeated),
                hashlib.sha256(deduplicated.encode()).hexdigest(),
            )
        )
    assert bag(remove_repeated_passages(spark, medium_dir)) == bag(expected)


@pytest.mark.parametrize(
    ("width", "stretches_per_anchor"), [(35, 256), (35, 2), (6, 8), (1, 256)]
)
def test_spans_are_maximal_runs_of_repeated_windows(spark, width, stretches_per_anchor):
    rng = random.Random(width)
    passage = generate_words(rng, 120)
    with_excerpts = [
        generate_words(rng, rng.randrange(50))
        + passage[start : start + length]
        + generate_words(rng, 9)
        for start, length in zip(rng.choices(range(70), k=40), [34, 35, 36, 50] * 10)
    ]
    repeated = generate_words(rng, 40)
    periodic = [
        ["ha"] * 35,
        ["ho"] * 36,
        ["a", "b", "c"] * 200,
        [*repeated, "between", *repeated],
    ]
    long_doc = generate_words(rng, 120_000)
    texts = [
        *with_excerpts,
        *periodic,
        long_doc,
        apply_random_edits(rng, long_doc[:3000], 40),
        generate_words(rng, 900, 2),
    ]
    rows = assign_doc_ids([*texts, "\t\n".join(passage[:40]), *EDGE_CASE_TEXTS])
    rows += [
        rows[0],
        (rows[1][0], " ".join(generate_words(rng, 50))),
        (None, " ".join(passage)),
    ]

    expected = dict(
        zip(rows, find_repeated_positions([words(text) for _, text in rows], width))
    )
    actual = find_repeated_spans(
        documents(spark, rows), width, stretches_per_anchor
    ).collect()
    assert bag(row[:2] for row in actual) == bag(rows)
    for doc_id, text, spans in actual:
        assert {pos for span in spans for pos in range(*span)} == expected[doc_id, text]
        assert all(prev.end < curr.start for prev, curr in zip(spans, spans[1:]))


def test_ignores_repeats_created_by_span_removal(spark):
    rows = [(1, "a b X Y Z c"), (2, "X  Y\nZ"), (3, "a b c"), (4, None)]
    deduplicated = remove_repeated_spans(documents(spark, rows), min_words=3)
    assert bag(deduplicated, "doc_id", "text", "n_words", "n_removed") == bag(
        [(1, "a b c", 6, 3), (2, "", 3, 3), (3, "a b c", 3, 0), (4, None, 0, 0)]
    )


def test_finds_match_starting_inside_a_factor():
    sequences = [[1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 5], [4, 5, 6]]
    offsets = sizes_to_offsets(list(map(len, sequences)))
    factors = find_long_factors(
        np.concatenate(sequences), offsets, np.zeros(3, bool), 3
    )
    assert list(zip(*factors)) == [(0, 0, 5), (0, 3, 3), (1, 0, 5), (2, 0, 3)]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 1), min_size=1), min_size=1), st.integers(1, 6))
def test_factors_cover_exactly_the_repeated_windows(sequences, width):
    offsets = sizes_to_offsets(list(map(len, sequences)))
    has_duplicate = np.zeros(len(sequences), bool)
    positions = [set() for _ in sequences]
    for row, start, n in zip(
        *find_long_factors(np.concatenate(sequences), offsets, has_duplicate, width)
    ):
        positions[row].update(range(start, start + n))
    assert positions == find_repeated_positions(sequences, width)
