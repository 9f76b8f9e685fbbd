"""Test benchmark decontamination against brute-force tiling of every document-item pair."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowfence.llm import decontamination
from flowfence.llm.arrays import mix64
from flowfence.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from flowfence.llm.queries import find_benchmark_leaks
from flowfence.llm.tiling import find_greedy_tiles
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    assign_doc_ids,
    generate_words,
    read_rows,
    read_sample_documents,
)
from tests.support import bag, make_dataframe

ITEM_SCHEMA = "item_id long, text string"


def brute_force_tiles(
    pattern: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    pattern = [*pattern, "end of pattern"]
    text = [*text, "end of text"]
    tiles = []
    while True:
        longest_match = (0, 0, min_match - 1)
        for i in range(len(pattern)):
            for j in range(len(text)):
                length = 0
                while pattern[i + length] == text[j + length]:
                    length += 1
                if length > longest_match[2]:
                    longest_match = (i, j, length)
        i, j, length = longest_match
        if length < min_match:
            return tiles
        pattern[i : i + length], text[j : j + length] = ["used here"] * length, [
            "there"
        ] * length
        tiles.append(longest_match)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3)), st.lists(st.integers(1, 3)), st.integers(1, 4))
def test_greedy_tiles_match_brute_force(pattern, text, min_match):
    tiles = find_greedy_tiles(
        mix64(np.array(pattern)), mix64(np.array(text)), min_match
    )
    assert tiles == brute_force_tiles(pattern, text, min_match)


@pytest.mark.parametrize("filter_bits", [22, 0])
def test_finds_all_pairs_meeting_coverage_threshold(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = random.Random(0)
    template = generate_words(rng, 9)
    items = [template + generate_words(rng, rng.randrange(4, 30)) for _ in range(20)]
    items += [generate_words(rng, 30), ["la"] * 12, generate_words(rng, 3)]
    texts = [template, ["la"] * 5, ["la"] * 7, generate_words(rng, 50), []]
    for item in items:
        chunks = [
            item[n : n + 5] + generate_words(rng, 2) for n in range(0, len(item), 5)
        ]
        texts.append(sum(rng.sample(chunks, rng.randrange(1, len(chunks) + 1)), []))
        texts.append(generate_words(rng, 7) + apply_random_edits(rng, item, 4))

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = sorted(brute_force_tiles(item, text, 4))
            if (coverage := sum(length for *_, length in tiles) / len(item)) >= 0.5:
                expected.append((doc_id, item_id, coverage, *tiles))
    docs, benchmark = ([*enumerate(map(" ".join, rows))] for rows in (texts, items))
    matches = find_contamination(
        documents(spark, docs), make_dataframe(spark, benchmark, ITEM_SCHEMA)
    ).collect()
    assert bag((r.doc_id, r.item_id, r.coverage, *r.tiles) for r in matches) == bag(
        expected
    )


def test_finds_reordered_item_in_text_without_spaces(spark):
    benchmark = make_dataframe(
        spark, [(1, "哪一条河流经过这座古老的城市")], ITEM_SCHEMA
    )
    rows = [
        (1, "说到这座古老的城市大家都问哪一条河流经过那里"),
        (2, "这座山上有一条很长的路"),
        (3, "河"),
    ]
    matches = find_contamination(documents(spark, rows), benchmark)
    assert bag(matches, "doc_id", "coverage") == bag([(1, 1.0)])


def test_matching_ignores_case_and_punctuation(spark):
    item = "Which river flows through the old town of Évora?"
    benchmark = make_dataframe(
        spark, [(5, item), (5, item), (2, item), (None, None), (3, "")], ITEM_SCHEMA
    )
    reworded = "THE OLD TOWN OF ÉVORA — “which river, flows\nthrough”"
    rows = [(1, reworded), (2, "old town"), (3, None)]
    flagged_df = flag_contamination(documents(spark, rows), benchmark)
    assert bag(
        flagged_df, "doc_id", "contaminated", "n_items", "item_id", "coverage"
    ) == bag([(1, True, 2, 2, 1.0), (2, False, 0, None, 0.0), (3, False, 0, None, 0.0)])


def test_empty_benchmark_drops_no_documents(spark):
    rows = assign_doc_ids(["a text of more than four words", None])
    assert bag(
        drop_contaminated(
            documents(spark, rows), make_dataframe(spark, [], ITEM_SCHEMA)
        )
    ) == bag(rows)


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, medium_dir
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(row["text"]) for row in read_rows(medium_dir, "benchmark")]
    texts = {
        doc_id: normalize(text) for doc_id, text in read_sample_documents(medium_dir)
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    flagged_df = find_benchmark_leaks(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(flagged_df.collect()) == expected
