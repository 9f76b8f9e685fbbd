"""Text encoding and decoding with a SentencePiece model, without a shuffle.

The sentencepiece library reads the model file and applies its normalisation rules. Subword
segmentation is done by ``flowfence.llm.pieces``, once for each distinct word in a batch.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from flowfence.llm.arrays import from_list_array, sizes_to_offsets, to_list_array
from flowfence.llm.columns import with_struct_fields
from flowfence.llm.pieces import UNKNOWN, PieceVocabulary
from flowfence.llm.words import chunk_slices, code_points

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece represents a space with this character.
SPACE = "▁"
# Each distinct word is encoded once per chunk, so larger chunks avoid more repeated work.
_CHUNK_BYTES = 2**22


class Tokenizer:
    """A unigram or BPE tokenizer whose pieces do not cross word boundaries (the default).

    Args:
        model_file: A local file that only the calling process needs to access. Defaults to
            ``piece_bpe_32k.model`` in the directory set by the ``TOKENIZER_DIR`` environment
            variable.
    """

    def __init__(self, model_file: str | None = None):
        path = Path(model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        model = sentencepiece_model_pb2.ModelProto.FromString(path.read_bytes())
        piece_type = model.SentencePiece
        trainer_spec = model.trainer_spec
        scores = {
            entry.piece: entry.score
            for entry in model.pieces
            if entry.type == piece_type.NORMAL
        }
        if trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE):
            raise ValueError(f"{path} is neither a unigram nor a BPE model")
        if any(
            entry.type in (piece_type.USER_DEFINED, piece_type.UNUSED)
            for entry in model.pieces
        ):
            raise ValueError(f"{path} has user-defined or unused pieces")
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError(f"{path} has pieces that span words")

        self._library = SentencePieceProcessor(model_proto=path.read_bytes())
        self._pieces = PieceVocabulary(
            scores, by_merges=trainer_spec.model_type == trainer_spec.BPE
        )
        self._ids = np.int32(
            [*self._library.piece_to_id(list(scores)), self._library.unk_id()]
        )
        byte_ids = self._library.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        self._byte_ids = np.int32(byte_ids) if trainer_spec.byte_fallback else None
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._surfaces = pa.array(
            [_surface_bytes(entry, trainer_spec.unk_surface) for entry in model.pieces]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or null for a null text."""
        words, word_offsets = _split(
            [self._library.normalize(text) for text in texts.fill_null("").to_pylist()]
        )
        dict_encoded = words.dictionary_encode()
        ids, offsets = from_list_array(
            self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets[word_offsets], pa.int32()), ids, mask=texts.is_null()
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and out-of-range ids map to the unknown piece."""
        ids, offsets = from_list_array(token_ids)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._library.unk_id()
        )
        text_bytes = pc.binary_join(
            to_list_array(self._surfaces.take(ids), offsets), b""
        ).to_pylist()
        prefix = b" " if self._adds_space else b""
        texts = [
            text.removeprefix(prefix).decode(errors="replace") for text in text_bytes
        ]
        return pc.if_else(token_ids.is_valid(), pa.array(texts, pa.string()), None)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        text = pc.binary_join(to_list_array(words, np.array([0, len(words)])), "")[
            0
        ].as_py()
        codes = code_points(text)
        word_offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        piece_starts, pieces = self._pieces.segment(codes, word_offsets)
        is_unknown = pieces == UNKNOWN
        token_counts = np.ones(len(pieces), np.int64)
        if self._byte_ids is None:
            token_counts[1:][
                is_unknown[1:]
                & is_unknown[:-1]
                & ~np.isin(piece_starts[1:], word_offsets)
            ] = 0
            ids = np.repeat(self._ids[pieces], token_counts)
        else:
            unknown_codes = codes[piece_starts[is_unknown]]
            token_counts[is_unknown] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], unknown_codes, side="right"
            )
            fallback_bytes = np.frombuffer(
                unknown_codes.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids = np.repeat(self._ids[pieces], token_counts)
            ids[np.repeat(is_unknown, token_counts)] = self._byte_ids[fallback_bytes]
        return to_list_array(
            ids,
            sizes_to_offsets(token_counts)[np.searchsorted(piece_starts, word_offsets)],
        )


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    The ids match those of the sentencepiece library, without BOS and EOS tokens. An empty text has
    no ids, and a null text has null ids and 0 tokens. The round trip fails when encoding is lossy:
    for text changed by normalisation, characters the model cannot represent, or a literal U+2581.
    """

    @arrow_udf("token_ids array<int>, n_tokens long, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in chunk_slices(batch, _CHUNK_BYTES):
                ids = tokenizer.encode(batch[row_slice])
                token_counts = ids.value_lengths().fill_null(0).cast(pa.int64())
                is_lossless = pc.equal(
                    tokenizer.decode(ids), batch[row_slice]
                ).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, token_counts, is_lossless],
                    ["token_ids", "n_tokens", "round_trip"],
                )

    return with_struct_fields(docs, encode("text"))


def decode_tokens(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode the ``token_ids`` column into ``text``; a null array gives a null text."""

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return tokenizer.decode(token_ids)

    return encoded.withColumn("text", decode("token_ids"))


def _surface_bytes(entry, unk_surface: str) -> bytes:
    """Return the bytes that a vocabulary entry decodes to."""
    if entry.type == entry.BYTE:
        return bytes([int(entry.piece[1:-1], 16)])
    special_surfaces = {entry.CONTROL: "", entry.UNKNOWN: unk_surface}
    return special_surfaces.get(entry.type, entry.piece.replace(SPACE, " ")).encode()


def _split(normalised_texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading spaces, and the index of each text's first word."""
    encoded = [text.encode() for text in normalised_texts]
    text_offsets = sizes_to_offsets([len(text) for text in encoded])
    data = np.frombuffer(b"".join([*encoded, bytes(3)]), np.uint8)
    space_bytes = SPACE.encode()
    is_space = (
        (data[:-2] == space_bytes[0])
        & (data[1:-1] == space_bytes[1])
        & (data[2:] == space_bytes[2])
    )
    is_word_start = is_space.copy()
    is_word_start[3:] &= ~is_space[:-3]
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)
