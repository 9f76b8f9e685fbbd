"""Tests for the Viterbi encoder against the SentencePiece library, and for lossless round trips."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from flowfence.llm.pieces import PieceVocabulary
from flowfence.llm.queries import encode_documents
from flowfence.llm.tokenization import (
    DEFAULT_MODEL,
    Tokenizer,
    decode_tokens,
    encode_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    read_sample_documents,
)
from tests.support import bag

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_PATH))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def generate_texts_from_tokens(count: int) -> list[str]:
    rng = random.Random(1)
    return [
        REFERENCE_TOKENIZER.decode(rng.choices(range(259, 32000), k=6))
        for _ in range(count)
    ]


def test_sample_document_token_ids_match_sentencepiece(spark, medium_dir):
    texts = dict(read_sample_documents(medium_dir))
    rows = encode_documents(spark, medium_dir).toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["token_ids"] == REFERENCE_TOKENIZER.encode(texts[row["doc_id"]])
        assert row["n_tokens"] == len(row["token_ids"]) and row["round_trip"]


def test_concatenated_pieces_and_long_runs_match_sentencepiece(tokenizer):
    runs = [
        unit * count + "x"
        for unit in (" ", "a", "-", "ab", "=\r\n")
        for count in range(70)
    ]
    texts = [*generate_texts_from_tokens(20_000), *runs, "a" * 5000, "漢字" * 5000]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_repetitive_words_are_encoded_in_few_strides(tokenizer, monkeypatch):
    calls = []
    original_advance = PieceVocabulary._advance
    monkeypatch.setattr(
        PieceVocabulary, "_advance", lambda *args: calls.append(original_advance(*args))
    )
    texts = [
        "a" * 200_001,
        "the" * 50_000 + "re" * 20_000,
        "x" + "-" * 100_000,
        " " * 99_999,
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )
    assert len(calls) < 50


def test_words_ending_near_stride_boundary_match_sentencepiece(tokenizer):
    rng = random.Random(3)
    lengths = [*range(235, 245), *range(475, 485)] * 2
    texts = [
        "".join(rng.choices(letters, k=n))
        for n in lengths
        for letters in ("a", "aents")
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text(" ▁\nthe"), min_size=1, max_size=5))
def test_arbitrary_text_matches_sentencepiece_and_round_trips(tokenizer, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == REFERENCE_TOKENIZER.encode(texts)
    assert tokenizer.decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_selects_highest_scoring_segmentation(tmp_path, byte_fallback):
    # Reuse the vocabulary with synthetic log probabilities. Multiples of 1/8 keep all sums exact.
    model = sentencepiece_model_pb2.ModelProto.FromString(MODEL_PATH.read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.trainer_spec.byte_fallback = byte_fallback
    if not byte_fallback:
        del model.pieces[3:259]
    rng = random.Random(2)
    for piece in model.pieces:
        piece.score = -rng.randrange(16, 120) / 8
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())

    reference = SentencePieceProcessor(model_file=str(path))
    unigram_tokenizer = Tokenizer(str(path))
    texts = [
        *generate_texts_from_tokens(2000),
        "a\n\n\nb \n ①②",
        "a" * 3001,
        "then" * 900,
    ]
    for ids, expected_ids in zip(
        unigram_tokenizer.encode(pa.array(texts)).to_pylist(), reference.encode(texts)
    ):
        assert sum(reference.get_score(ids)) == sum(reference.get_score(expected_ids))
        assert reference.decode(ids) == reference.decode(expected_ids)


def test_dataframe_round_trips_through_encode_and_decode(spark, tokenizer):
    rows = assign_doc_ids(EDGE_CASE_TEXTS)
    encoded = encode_texts(documents(spark, rows), tokenizer)
    assert bag(decode_tokens(encoded.drop("text"), tokenizer), "doc_id", "text") == bag(
        rows
    )
    assert bag(encoded.where("n_tokens = 0"), "text", "token_ids IS NULL") == bag(
        [(None, True), ("", False)]
    )


def test_lossy_encoding_is_flagged(spark, tokenizer):
    encoded = encode_texts(documents(spark, [(1, "a▁b"), (2, "a b")]), tokenizer)
    assert bag(encoded, "doc_id", "round_trip") == bag([(1, False), (2, True)])


def test_decode_skips_control_tokens_and_maps_invalid_ids_to_unknown(tokenizer):
    ids = pa.array(
        [[1, *REFERENCE_TOKENIZER.encode("hello"), 2], [None, -7, 10**6], None]
    )
    assert tokenizer.decode(ids).to_pylist() == ["hello", "⁇  ⁇  ⁇ ", None]
