"""Detect benchmark contamination, even when an item's parts are reordered or scattered.

Texts are tokenized into lowercase alphanumeric runs, so matching ignores case, punctuation and
whitespace. Each Han character is a token, which covers Chinese and Japanese; other scripts without
spaces, such as Thai, must be word-segmented first. A *seed* is an n-gram of ``min_match`` tokens.

1. A Bloom filter of the benchmark's seeds prunes each document to the tokens that may be part of
   a match. This eliminates most documents, and no text is shuffled.
2. The remaining seeds are joined with the item seeds to generate candidate pairs that could reach
   the coverage threshold.
3. Greedy string tiling computes the item's coverage for each candidate pair.

The Bloom filter's size is capped. A benchmark that saturates it sends more false positives to the
join, but the result is the same.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
)

from flowfence.llm.arrays import (
    span_coverage_mask,
    iter_lists,
    sizes_to_offsets,
    to_list_array,
)
from flowfence.llm.columns import (
    KEY_TYPE,
    select_keyed_texts,
    filter_by_keys,
    join_results,
)
from flowfence.llm.tiling import find_greedy_tiles
from flowfence.llm.words import (
    Words,
    chunk_slices,
    ngram_hashes,
    ngram_starts,
    iter_chunks,
)
from flowfence.plans.joins import aggregate_for_join, join_group_aggregates
from flowfence.plans.scratch import materialize, release_materialized

# The Bloom filter uses a few 64-bit words per seed, capped at 2**22 words (32 MB).
_MAX_FILTER_BITS = 22
# Offsets of the six-bit hash fields that select which bits a seed sets in its filter word.
_BIT_FIELDS = (40, 46, 52, 58)
# Seeds that occur more often than this in the benchmark are treated as template text.
_TEMPLATE_COUNT = 16
_TILE_FIELDS = ("item_start", "doc_start", "length")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_match: int = 4
) -> DataFrame:
    """Return one row per document-item pair whose coverage is at least ``min_coverage``.

    The columns are ``doc_id``, the document key ``doc``, ``item_id``, ``coverage`` (the fraction of
    the item's tokens covered by tiles) and ``tiles`` (start offsets in the item and document, and
    length, all in tokens). Duplicate rows in either input count once. Items with null text or fewer
    than ``min_match`` tokens never match.

    Args:
        benchmark: DataFrame with the columns ``item_id`` and ``text``.
        min_match: Minimum tile length, in tokens.
    """
    if not 0 < min_coverage <= 1 or min_match < 1:
        raise ValueError(
            "the coverage must lie above 0 and up to 1, and the match be positive"
        )
    items = materialize(_tokenize_benchmark(benchmark, min_match))
    item_seeds = materialize(_select_join_seeds(items, min_coverage, min_match))
    prefilter = partial(
        _apply_bloom_filter, bloom=_build_bloom_filter(items), width=min_match
    )
    schema = (
        f"doc {KEY_TYPE}, seeds array<long>, places array<long>, doc_tokens array<long>"
    )
    pruned_docs = materialize(
        select_keyed_texts(docs).mapInArrow(prefilter, schema).distinct()
    )

    doc_seeds = pruned_docs.select(
        "doc", explode(array_distinct("seeds")).alias("seed")
    )
    pair_counts = (
        doc_seeds.join(item_seeds, "seed").groupBy("doc", "item", "missing").count()
    )
    candidates = pair_counts.where(col("count") * min_match >= col("missing"))
    with_tokens = candidates.join(pruned_docs, "doc").join(items, "item")
    with_tiles = with_tokens.select(
        "doc", "item_id", size("tokens").alias("size"), _match_tiles(min_match)
    )
    coverage_expr = (
        "aggregate(tiles, 0L, (total, tile) -> total + tile.length) / size AS coverage"
    )
    with_coverage = with_tiles.selectExpr(
        "doc.id AS doc_id", "doc", "item_id", coverage_expr, "tiles"
    )
    matches = materialize(with_coverage.where(col("coverage") >= min_coverage))
    release_materialized(items, item_seeds, pruned_docs)
    return matches


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_match: int = 4
) -> DataFrame:
    """Add a ``contaminated`` flag and a per-document summary of ``find_contamination``.

    The summary is ``n_items`` plus the ``item_id`` and ``coverage`` of the item with the highest
    coverage, with ties broken by lowest id. For a clean document they are 0, null and 0.
    """
    matches_by_doc = find_contamination(
        docs, benchmark, min_coverage, min_match
    ).groupBy("doc")
    summary = matches_by_doc.agg(
        count("*").alias("n_items"),
        expr("min(struct(-coverage, item_id)).item_id AS item_id"),
        F.max("coverage").alias("coverage"),
    )
    defaults = {
        "n_items": coalesce("n_items", lit(0)),
        "coverage": coalesce("coverage", lit(0.0)),
        "contaminated": col("n_items").isNotNull(),
    }
    return join_results(docs, summary).withColumns(defaults)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_match: int = 4
) -> DataFrame:
    """Return the documents that have no ``find_contamination`` match."""
    return filter_by_keys(
        docs, find_contamination(docs, benchmark, min_coverage, min_match), "left_anti"
    )


def _tokenize_benchmark(benchmark: DataFrame, width: int) -> DataFrame:
    """Return distinct items with a surrogate key ``item`` and ordered ``tokens`` and ``seeds``."""

    @arrow_udf("tokens array<long>, seeds array<long>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in chunk_slices(texts):
                words = Words.normalised(texts[chunk_slice])
                hashes, (starts, counts) = words.hashes(), ngram_starts(
                    words.offsets, width
                )
                seeds = ngram_hashes(hashes, width)[starts].view(np.int64)
                tokens = to_list_array(hashes.view(np.int64), words.offsets)
                yield pa.StructArray.from_arrays(
                    [tokens, to_list_array(seeds, sizes_to_offsets(counts))],
                    ["tokens", "seeds"],
                )

    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("parts", tokenize("text"))
    )
    return items.select(
        monotonically_increasing_id().alias("item"), "item_id", "parts.*"
    )


def _select_join_seeds(items: DataFrame, min_coverage: float, width: int) -> DataFrame:
    """Return each item's seeds to join on, with the number of tokens they must cover to match.

    A prefix shared by all questions would pair each document containing it with every item. To
    avoid this, template seeds are excluded and assumed to match, unless they alone would reach the
    coverage threshold.
    """
    # Round down so that floating-point error in the product can only add candidates.
    required_tokens = greatest(floor(size("tokens") * min_coverage), lit(1)).alias(
        "needed"
    )
    seeds = items.select(
        "item", required_tokens, posexplode("seeds").alias("place", "seed")
    )
    seeds = join_group_aggregates(
        seeds, ["seed"], f"count(*) > {_TEMPLATE_COUNT} AS in_template"
    )
    template_spans = (
        f"collect_list(IF(in_template, sequence(place, place + {width - 1}), NULL))"
    )
    template_coverage = aggregate_for_join(
        seeds, ["item"], f"size(array_distinct(flatten({template_spans}))) AS free"
    )
    return (
        seeds.join(template_coverage, "item")
        .where("NOT in_template OR free >= needed")
        .selectExpr(
            "seed", "item", "IF(free < needed, needed - free, needed) AS missing"
        )
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    seeds = items.select(explode("seeds").alias("seed"))
    n_words = 2 ** min(seeds.count().bit_length() + 1, _MAX_FILTER_BITS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_FIELDS
    )
    by_word = seeds.groupBy(expr(f"seed & {n_words - 1} AS word"))
    word_masks = by_word.agg(expr(f"bit_or({mask_expr}) AS bits")).toArrow()
    bloom = np.zeros(n_words, np.int64)
    bloom[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bloom


def _apply_bloom_filter(
    batches: Iterator[pa.RecordBatch], bloom: np.ndarray, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's seeds that pass the filter, with their tokens and token positions."""
    for batch in iter_chunks(batches):
        words = Words.normalised(batch["text"])
        hashes = words.hashes()
        starts = ngram_starts(words.offsets, width)[0]
        seeds = ngram_hashes(hashes, width).view(np.int64)[starts]
        for shift in _BIT_FIELDS:
            is_hit = (
                bloom[seeds & (len(bloom) - 1)] >> ((seeds >> shift) & 63)
            ) & 1 == 1
            starts, seeds = starts[is_hit], seeds[is_hit]

        covered_indices = np.flatnonzero(
            span_coverage_mask(starts, starts + width, len(hashes))
        )
        offsets = np.searchsorted(covered_indices, words.offsets)
        positions = covered_indices - np.repeat(words.offsets[:-1], np.diff(offsets))
        columns = {
            "doc": batch["doc"],
            "seeds": to_list_array(seeds, np.searchsorted(starts, words.offsets)),
            "places": to_list_array(positions, offsets),
            "doc_tokens": to_list_array(
                hashes[covered_indices].view(np.int64), offsets
            ),
        }
        yield pa.record_batch(columns).filter(np.diff(offsets) > 0)


def _match_tiles(min_match: int) -> Column:
    """Return a column of the tiles matching an item's ``tokens`` to a pruned document."""

    def tile_pair(
        item_tokens: np.ndarray, doc_tokens: np.ndarray, positions: np.ndarray
    ) -> list[tuple]:
        # Insert a non-matching sentinel token at each gap so that no tile spans it.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        doc_tokens, positions = np.insert(doc_tokens, gaps, 0), np.insert(
            positions, gaps, 0
        )
        tiles = find_greedy_tiles(
            item_tokens.view(np.uint64), doc_tokens.view(np.uint64), min_match
        )
        return [
            (item_start, int(positions[index]), length)
            for item_start, index, length in sorted(tiles)
        ]

    @arrow_udf(f"array<struct<{', '.join(f'{name}: long' for name in _TILE_FIELDS)}>>")
    def tile_batch(
        item_tokens: pa.Array, doc_tokens: pa.Array, positions: pa.Array
    ) -> pa.Array:
        result_type = pa.list_(pa.struct([(name, pa.int64()) for name in _TILE_FIELDS]))
        return pa.array(
            map(
                tile_pair,
                iter_lists(item_tokens),
                iter_lists(doc_tokens),
                iter_lists(positions),
            ),
            result_type,
        )

    # Marked nondeterministic only to stop Spark from re-evaluating it for the downstream filter.
    return tile_batch.asNondeterministic()("tokens", "doc_tokens", "places").alias(
        "tiles"
    )
