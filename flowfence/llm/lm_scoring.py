"""Score documents by the cross-entropy difference of two n-gram models (Moore and Lewis, 2010).

The target model is trained on the target documents and the background model on all documents. They
share a vocabulary, order and smoothing, so their losses differ only because of a text's domain.

The n-gram counts are exact, unpruned and distributed. Documents are partitioned into blocks, and
n-grams into shards. Each block sends every shard its distinct n-grams and their partial counts as
one packed row; the shard sums them and responds to each row with the totals. Even the most frequent
n-gram is thus sent once per block, and the shuffle costs a few bytes per n-gram instead of a row.

The vocabulary is also distributed. In a similar exchange, the shards first aggregate counts by word
hash and respond to each block with the token ids of its words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, size

from flowfence.llm.arrays import (
    append_columns,
    from_list_array,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    to_list_array,
)
from flowfence.llm.columns import shuffle_hash_join
from flowfence.llm.count_exchange import (
    MESSAGE,
    collect_responses,
    exchange_key_ids,
    exchange_totals,
    build_count_messages,
)
from flowfence.llm.words import Words, chunk_slices, iter_chunks
from flowfence.plans.scratch import materialize, materialized, release_materialized

# Token ids start at 1 so that packed n-grams of different orders cannot collide.
_BOUNDARY, _UNKNOWN = 1, 2
MAX_ORDER = 3
# N-grams that do not fit in this many bits are hashed; the higher bits encode their order.
_KEY_BITS = 61
_TOKENS_PER_SHARD = 2**21
_SPLIT_SCHEMA = "doc_id long, block long, n_tokens long, places array<int>, words array<long>, n array<long>"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, target_entropy double, background_entropy double"
)


def score_documents(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    prior_weight: float = 1000.0,
    min_word_share: float = 0.0,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, both cross-entropies and their difference ``score`` per row.

    Entropies are in bits per token, and ``score`` is background minus target entropy, so higher
    means more similar to the target. Tokens are the lowercased, whitespace-delimited words plus an
    end-of-document token, so a null or empty text has one token. Scoring is leave-one-out: each
    document's own counts are subtracted from both models to prevent memorization.
    Duplicate rows count as separate documents. Other columns are not returned.

    Words are identified by 64-bit hashes. Trigrams are identified by 61-bit hashes once the
    vocabulary exceeds about 1.3 million words, and bigrams once it exceeds 1.5 billion.

    Args:
        target: The ``doc_id`` of each target document; null ids are ignored. With no target
            documents, the target model is uniform.
        order: Maximum n-gram length, from 1 to 3.
        prior_weight: Pseudocount used to smooth each order with the next lower order.
        min_word_share: Minimum relative corpus frequency for a vocabulary word, which must also
            occur at least twice. Both models map all other words to a single unknown token.
        block_bytes: Bytes of text per block. Larger blocks need more memory and shuffle less.
    """
    if not 1 <= order <= MAX_ORDER or min_word_share < 0 or prior_weight <= 0:
        raise ValueError(
            f"the order must be from 1 to {MAX_ORDER}, the word share at least 0"
            " and the prior weight positive"
        )
    rows = docs.select(col("doc_id").cast("long"), "text")
    with materialized(
        rows.mapInArrow(partial(_split, block_bytes=block_bytes), _SPLIT_SCHEMA)
    ) as split_docs:
        n_docs, n_tokens = split_docs.selectExpr(
            "count(*)", "coalesce(sum(n_tokens), 0)"
        ).first()
        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        shards = max(n_tokens // _TOKENS_PER_SHARD, shuffle_partitions)
        min_count = max(2, min_word_share * (n_tokens - n_docs))
        tokenized, n_words, radix = _tokenize(split_docs, min_count, shards)
    try:
        with materialized(
            tokenized.drop("tokens").join(target, "doc_id", "left_semi")
        ) as target_docs:
            n_target_tokens = target_docs.agg(F.sum("n_tokens")).first()[0] or 0
            models = _Models(
                prior_weight, n_words + 2, np.array([n_target_tokens, n_tokens])
            )
            return materialize(
                _compute_scores(
                    _flag_target_documents(tokenized, target_docs),
                    models,
                    order,
                    radix,
                    shards,
                )
            )
    finally:
        release_materialized(tokenized)


def _compute_scores(
    encoded: DataFrame, models: "_Models", order: int, radix: int, shards: int
) -> DataFrame:
    def count_ngrams(rows: pa.Table) -> pa.Table:
        return build_count_messages(
            rows["block"][0].as_py(), *_NgramBlock(rows, order, radix).counts(), shards
        )

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _NgramBlock(rows, order, radix)
        return models.score(block, collect_responses(responses, block.keys, shards))

    responses = exchange_totals(
        encoded.groupBy("block").applyInArrow(count_ngrams, MESSAGE)
    )
    cogrouped = encoded.groupBy("block").cogroup(responses.groupBy("sender"))
    entropy_diff = col("background_entropy") - col("target_entropy")
    return cogrouped.applyInArrow(score_block, _SCORES_SCHEMA).withColumn(
        "score", entropy_diff
    )


def _flag_target_documents(tokenized: DataFrame, target_docs: DataFrame) -> DataFrame:
    """Add ``in_target``, joining target ids by block so that tokens are shuffled by block only."""
    ids_by_block = target_docs.groupBy("block").agg(collect_set("doc_id").alias("ids"))
    joined = shuffle_hash_join(tokenized, ids_by_block, "block", "left")
    in_target = "coalesce(array_contains(ids, doc_id), false) AS in_target"
    return joined.selectExpr("doc_id", "block", "tokens", in_target)


def _tokenize(
    split_docs: DataFrame, min_count: float, shards: int
) -> tuple[DataFrame, int, int]:
    """Return materialized ``tokens``, the vocabulary word count and a radix above all token ids."""
    word_counts = split_docs.where(size("words") > 0).select("block", "words", "n")
    messages = word_counts.mapInArrow(
        partial(_emit_word_counts, shards=shards), MESSAGE
    )
    with materialized(exchange_key_ids(messages, min_count, shards)) as word_ids:
        shard_sizes = word_ids.groupBy("shard").agg(F.max("n_numbered").alias("n"))
        n_words, max_shard_size = shard_sizes.selectExpr(
            "coalesce(sum(n), 0)", "coalesce(max(n), 0)"
        ).first()
        radix = _UNKNOWN + max_shard_size * shards + 1
        token_type, dtype = ("int", np.int32) if radix <= 2**31 else ("long", np.int64)

        def encode_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
            words = rows["words"].combine_chunks().flatten().to_numpy()
            token_ids = np.full(len(words) + 1, _BOUNDARY, dtype)
            if len(words):
                token_ids[:-1] = (
                    _UNKNOWN + collect_responses(responses, words, shards)[0]
                )
            word_indices, offsets = from_list_array(rows["places"].combine_chunks())
            encoded = to_list_array(token_ids[word_indices.to_numpy()], offsets)
            return rows.select(["doc_id", "block", "n_tokens"]).append_column(
                "tokens", encoded
            )

        cogrouped = (
            split_docs.drop("n").groupBy("block").cogroup(word_ids.groupBy("sender"))
        )
        schema = f"doc_id long, block long, n_tokens long, tokens array<{token_type}>"
        return materialize(cogrouped.applyInArrow(encode_block, schema)), n_words, radix


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased words and the word count of each text."""
    chunks = (
        Words.of(pc.utf8_lower(texts[chunk_slice]))
        for chunk_slice in chunk_slices(texts)
    )
    hashes, counts = zip(*((words.hashes(), words.counts) for words in chunks))
    return np.concatenate(hashes), np.concatenate(counts)


def _split(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each text as indices (``places``) into its block's distinct words.

    The index one past the last word marks the end of a text. The first row of each block stores
    the dictionary as sorted hashes in ``words``, with their counts in ``n``.
    """
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(iter_chunks(batches, block_bytes), first_block_id):
        hashes, doc_lengths = _hash_words(batch["text"])
        words, word_indices, word_counts = np.unique(
            hashes.view(np.int64), return_inverse=True, return_counts=True
        )
        terminated_indices = np.insert(
            word_indices.astype(np.int32), np.cumsum(doc_lengths), len(words)
        )
        dictionary_offsets = np.append(0, np.full(len(batch), len(words)))
        yield append_columns(
            batch.drop_columns("text"),
            block=np.full(len(batch), block_id),
            n_tokens=doc_lengths + 1,
            places=to_list_array(terminated_indices, sizes_to_offsets(doc_lengths + 1)),
            words=to_list_array(words, dictionary_offsets),
            n=to_list_array(word_counts, dictionary_offsets),
        )


def _emit_word_counts(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, words, counts in zip(*batch.columns):
            messages = build_count_messages(
                block_id.as_py(),
                words.values.to_numpy(),
                counts.values.to_numpy(),
                shards,
            )
            yield from messages.to_batches()


class _NgramBlock:
    """A block of documents, represented by the n-grams of each order ending at each token."""

    def __init__(self, rows: pa.Table, order: int, radix: int):
        tokens, self.offsets = from_list_array(rows["tokens"].combine_chunks())
        self.doc_ids, self.sizes = rows["doc_id"], np.diff(self.offsets)
        # Membership matrix: one row per model, with a 1 for each document in its training set.
        self.counted_in = np.stack(
            [rows["in_target"].to_numpy(), np.ones(len(rows), np.int8)]
        )
        self._weights = np.repeat(self.counted_in, self.sizes, axis=1)

        tokens = tokens.to_numpy().astype(np.int64)
        positions = concat_ranges(0, self.sizes)
        ngrams = [tokens]
        for lag in range(1, order):
            lagged_tokens = np.where(positions >= lag, np.roll(tokens, lag), _BOUNDARY)
            if radix ** (lag + 1) <= 2**_KEY_BITS:
                ngrams.append(lagged_tokens * radix**lag + ngrams[-1])
            else:
                hashes = (
                    mix64(mix64(ngrams[-1]) + lagged_tokens.view(np.uint64))
                    >> 64 - _KEY_BITS
                )
                ngrams.append(lag << _KEY_BITS | hashes.view(np.int64))
        self._grams = [np.unique(keys, return_inverse=True) for keys in ngrams]
        self.keys = np.concatenate([unique_keys for unique_keys, _ in self._grams])

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-grams of all orders and their counts in each model."""
        counts = [
            [np.bincount(key_indices, weights) for weights in self._weights]
            for _, key_indices in self._grams
        ]
        return self.keys, np.concatenate(counts, axis=1).astype(np.int64)

    def counts_elsewhere(self, totals: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per order, each model's leave-one-out count of the n-gram ending at each token.

        ``totals`` holds the corpus-wide counts of the n-grams returned by ``counts``.
        """
        for unique_keys, key_indices in self._grams:
            doc_ngram_keys = (
                sizes_to_parent_indices(self.sizes) * len(unique_keys) + key_indices
            )
            _, inverse, in_doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            yield totals.take(key_indices, axis=1) - self._weights * in_doc_counts[
                inverse
            ]
            totals = totals[:, len(unique_keys) :]


@dataclass(frozen=True)
class _Models:
    """Parameters of both models, excluding n-gram counts; ``n_tokens`` has one total per model."""

    prior_weight: float
    vocabulary_size: int
    n_tokens: np.ndarray

    def score(self, block: _NgramBlock, totals: np.ndarray) -> pa.Table:
        """Return each document's per-token cross-entropy under each model."""
        counts_by_order = block.counts_elsewhere(totals)
        lower_order_counts = next(counts_by_order)
        n_training_tokens = self.n_tokens[:, None] - block.counted_in * block.sizes
        # Use add-one smoothing for the background, scaled proportionally for the smaller target.
        n_training_tokens = np.repeat(n_training_tokens, block.sizes, axis=1)
        pseudocounts = (n_training_tokens + 1) / (n_training_tokens[-1] + 1)
        probs = (lower_order_counts + pseudocounts) / (
            n_training_tokens + pseudocounts * self.vocabulary_size
        )
        # Each document has one start and one end, so end token counts double as start counts.
        doc_starts = block.offsets[:-1]
        n_starts = lower_order_counts[:, block.offsets[1:] - 1]
        for counts in counts_by_order:
            context_counts = np.roll(lower_order_counts, 1, axis=1)
            context_counts[:, doc_starts] = n_starts
            probs = (counts + self.prior_weight * probs) / (
                context_counts + self.prior_weight
            )
            lower_order_counts = counts
        target_entropy, background_entropy = (
            np.add.reduceat(-np.log2(probs), doc_starts, axis=1) / block.sizes
        )
        column_names = ["doc_id", "n_tokens", "target_entropy", "background_entropy"]
        return pa.table(
            [block.doc_ids, block.sizes, target_entropy, background_entropy],
            column_names,
        )
