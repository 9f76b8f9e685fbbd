"""Tests for vectorised word splitting and hashing against a Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flowfence.llm.arrays import SortedHashIndex, mix64
from flowfence.llm.words import Words, chunk_slices
from tests.llm.corpus import words

TEXTS = st.lists(
    st.none() | st.text("ab \n\x00é ", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = Words.of(pa.array([None, *texts], pa.string())[1:])
    expected = [word for text in texts for word in words(text)]
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))
    keep_mask = np.ones(len(expected), bool)
    assert tokenized.joined(keep_mask).to_pylist() == [
        " ".join(words(text)) for text in texts
    ]


def test_long_word_hashes_are_sensitive_to_order_and_single_byte_changes():
    a, b = "a" * 8, "b" * 8
    variants = [
        a + a + b,
        a + b + a,
        b + a + a,
        a * 300 + "x",
        a * 300 + "y",
        a,
        a + "\x00",
    ]
    assert len(set(Words.of(pa.array(variants)).hashes())) == len(variants)


def test_normalised_words_ignore_case_and_punctuation():
    tokenized = Words.normalised(pa.array(["“ÉCOLE”—it's No.5!", "école it s no 5"]))
    assert tokenized.joined(np.ones(10, bool)).to_pylist() == ["école it s no 5"] * 2


def test_chunks_cover_each_text_once_without_splitting():
    texts = pa.array(["a" * 5, None, "b" * 50, "", "c" * 9, "d" * 9])
    assert chunk_slices(texts, 10) == [slice(0, 3), slice(3, 5), slice(5, 6)]
    assert chunk_slices(texts[:0]) == []


def test_sorted_hash_index_finds_only_indexed_keys():
    hashes = mix64(np.arange(3000))
    assert SortedHashIndex(hashes[:1000]).find(hashes).tolist() == [
        *range(1000),
        *[-1] * 2000,
    ]
    assert (SortedHashIndex(hashes[:0]).find(hashes) == -1).all()
