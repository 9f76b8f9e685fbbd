"""Substring deduplication using relative Lempel-Ziv parsing.

Documents are factorized against reference blocks built from the corpus itself, and every factor of
at least ``min_words`` words is a duplicate span. Parsing each document against each block would be
quadratic, so blocks are partitioned such that only one can hold a long match for a given segment:

1. Every window of ``min_words`` words has an *anchor* (a minimizer): the minimum hash of its word
   n-grams. Equal windows have equal anchors. Consecutive windows with the same anchor form a
   *segment*. Most anchors occur once; their segments are literals and need no parsing.
2. The remaining segments are deduplicated, counted and grouped by anchor into blocks.
3. Each block is indexed by a suffix array, and each of its segments is factorized greedily against
   the rest of the block, comparing the actual words.

If an anchor has too many distinct segments for one block, they are processed recursively with
longer anchors. At the last level the anchor is the whole window, so its segments are alike.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    struct,
)

from flowfence.llm.arrays import (
    span_coverage_mask,
    append_columns,
    from_list_array,
    segment_sums,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    run_starts,
    to_list_array,
)
from flowfence.llm.columns import (
    KEY_TYPE,
    shuffle_hash_join,
    select_keyed_texts,
    with_struct_fields,
    join_results,
)
from flowfence.llm.factors import find_long_factors
from flowfence.llm.words import (
    Words,
    chunk_slices,
    ngram_hashes,
    ngram_starts,
    iter_chunks,
)
from flowfence.plans.joins import aggregate_for_join, join_group_aggregates
from flowfence.plans.scratch import materialize, materialized, release_materialized

# Long enough that an n-gram rarely repeats by chance, short enough to anchor many windows.
_ANCHOR_WORDS = 8
# Maximum windows per segment, since periodic text could keep the same anchor indefinitely.
_SEGMENT_WINDOWS = 64
_SEGMENT_KEY_COLUMNS = ["anchor", "content"]


def find_repeated_spans(
    docs: DataFrame, min_words: int = 35, max_segments_per_anchor: int = 256
) -> DataFrame:
    """Add ``spans``: the maximal word ranges covered by windows that occur more than once.

    A window is ``min_words`` consecutive words, split on ASCII whitespace. It may repeat anywhere,
    including in the same document or in a duplicate row, and all occurrences are reported. Each
    span is a zero-based, half-open range of word offsets from ``start`` to ``end``. A null text or
    one with fewer than ``min_words`` words has no spans.

    Args:
        max_segments_per_anchor: An anchor with more distinct segments is split further. This
            bounds the block size and does not affect the result.
    """
    if min_words < 1:
        raise ValueError(f"a window needs at least one word, not {min_words}")
    min_anchor_words = min(_ANCHOR_WORDS, (min_words + 1) // 2)
    anchor_lengths = sorted(
        {min_anchor_words, (min_anchor_words + min_words + 1) // 2, min_words}
    )
    spans = _compute_spans(
        select_keyed_texts(docs), min_words, anchor_lengths, max_segments_per_anchor
    )
    return join_results(docs, spans).withColumn("spans", coalesce("spans", array()))


def remove_repeated_spans(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove the ``spans`` found by ``find_repeated_spans``, and add ``n_words`` and ``n_removed``.

    ``text`` becomes the remaining words joined by single spaces; a null text stays null.
    Duplicates are detected in the input only, and the remaining text is not rescanned.
    """

    @arrow_udf("text string, n_words long, n_removed long")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for row_slice in chunk_slices(texts):
                yield _remove_spans(texts[row_slice], spans[row_slice])

    return with_struct_fields(
        find_repeated_spans(docs, min_words), remove_spans_udf("text", "spans")
    )


def _compute_spans(
    texts: DataFrame, min_words: int, anchor_lengths: list[int], max_segments: int
) -> DataFrame:
    """Materialize the ``spans`` of each ``doc`` that has any, starting at the first anchor length."""
    anchor_words, *remaining_lengths = anchor_lengths
    segments = _find_segments_with_shared_anchor(texts, min_words, anchor_words)
    references = materialize(_build_reference_segments(texts, segments))
    intermediates = [segments, references]

    is_skewed = col("variants") > max_segments if remaining_lengths else lit(False)
    factors = _factorize_blocks(references.where(~is_skewed), min_words)
    if not (skewed := references.where(is_skewed)).isEmpty():
        # Treat each segment as a document, emitted twice if it has duplicates.
        segment_texts = skewed.selectExpr(
            "struct(anchor AS id, content AS digest) AS doc",
            "explode(array_repeat(text, int(least(copies, 2)))) AS text",
        )
        segment_spans = _compute_spans(
            segment_texts, min_words, remaining_lengths, max_segments
        )
        factors = factors.union(segment_spans.selectExpr("doc.*", "inline(spans)"))
        intermediates.append(segment_spans)

    segment_factors = aggregate_for_join(
        factors, _SEGMENT_KEY_COLUMNS, "collect_list(struct(low, high)) AS factors"
    )
    doc_factors = segments.join(segment_factors, _SEGMENT_KEY_COLUMNS).selectExpr(
        "doc", "start", "inline(factors)"
    )
    span = expr("struct(start + low AS start, start + high AS end)")
    by_doc = doc_factors.groupBy("doc").agg(collect_set(span).alias("spans"))
    merged = materialize(by_doc.mapInArrow(_merge_spans, by_doc.schema.toNullable()))
    release_materialized(*intermediates)
    return merged


def _find_segments_with_shared_anchor(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    extract_segments = partial(
        _extract_segments, width=min_words, anchor_words=anchor_words
    )
    schema = f"doc {KEY_TYPE}, start long, n_words long, anchor long, content long, hits long"
    with materialized(texts.mapInArrow(extract_segments, schema)) as all_segments:
        shared = join_group_aggregates(
            all_segments, ["anchor"], "sum(hits) AS n", having="n > 1"
        )
        return materialize(shared.drop("hits", "n"))


def _build_reference_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Deduplicate segments and attach their ``text``.

    ``copies`` counts a segment's occurrences, and ``variants`` its anchor's distinct segments.
    """
    distinct_segments = segments.groupBy(*_SEGMENT_KEY_COLUMNS).agg(
        count("*").alias("copies"),
        F.min(struct("doc", "start", "n_words")).alias("first"),
    )
    with_variant_counts = join_group_aggregates(
        distinct_segments, ["anchor"], "count(*) AS variants"
    )
    request = struct(
        *_SEGMENT_KEY_COLUMNS, "copies", "variants", "first.start", "first.n_words"
    )
    by_doc = with_variant_counts.groupBy("first.doc").agg(
        collect_list(request).alias("requests")
    )
    schema = "anchor long, content long, copies long, variants long, text string"
    return (
        shuffle_hash_join(texts, by_doc, "doc")
        .drop("doc")
        .mapInArrow(_extract_excerpts, schema)
    )


def _factorize_blocks(references: DataFrame, min_words: int) -> DataFrame:
    by_anchor = references.repartition("anchor").sortWithinPartitions("anchor")
    schema = "anchor long, content long, low long, high long"
    return by_anchor.mapInArrow(
        partial(_factorize_batches, min_words=min_words), schema
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], width: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Split each text into segments of consecutive windows with the same anchor.

    ``hits`` counts the anchor's occurrences in a segment; with several, it may repeat internally.
    """
    for batch in iter_chunks(batches):
        words = Words.of(batch["text"])
        word_hashes = words.hashes()
        window_starts, window_counts = ngram_starts(words.offsets, width)
        row_indices = sizes_to_parent_indices(window_counts)
        ngrams = ngram_hashes(word_hashes, anchor_words)
        anchors = _sliding_minima(ngrams, width - anchor_words + 1)[window_starts]

        run_offsets = run_starts(row_indices, anchors)
        positions = (
            concat_ranges(0, np.diff(run_offsets, append=len(window_starts)))
            % _SEGMENT_WINDOWS
        )
        first_windows = np.flatnonzero(positions == 0)
        segment_offsets = np.append(first_windows, len(window_starts))
        positional_hashes = mix64(
            ngram_hashes(word_hashes, width)[window_starts] + positions.view(np.uint64)
        )
        n_words = np.diff(segment_offsets) + width - 1
        ngram_counts = n_words - anchor_words + 1
        is_anchor = ngrams[
            concat_ranges(window_starts[first_windows], ngram_counts)
        ] == np.repeat(anchors[first_windows], ngram_counts)
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row_indices[first_windows]),
                "start": window_starts[first_windows]
                - words.offsets[row_indices[first_windows]],
                "n_words": n_words,
                "anchor": anchors[first_windows].view(np.int64),
                "content": segment_sums(positional_hashes, segment_offsets).view(
                    np.int64
                ),
                "hits": segment_sums(is_anchor, sizes_to_offsets(ngram_counts)),
            }
        )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of the ``width`` values starting at each position, by window doubling."""
    minima, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        words = Words.of(batch["text"])
        flat_requests, offsets = from_list_array(batch["requests"])
        requests = pa.RecordBatch.from_struct_array(flat_requests)
        starts = (
            np.repeat(words.offsets[:-1], np.diff(offsets))
            + requests["start"].to_numpy()
        )
        texts = words.excerpts(starts, requests["n_words"].to_numpy())
        yield append_columns(requests.drop_columns(["start", "n_words"]), text=texts)


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches, keeping each anchor's rows together."""
    pending = []
    for chunk in iter_chunks(batches):
        rows = pa.concat_batches([*pending, chunk])
        last_anchor_start = run_starts(rows["anchor"].to_numpy())[-1]
        if last_anchor_start:
            yield rows[:last_anchor_start]
        pending = [rows[last_anchor_start:]]
    yield from pending


def _factorize_batches(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for block in _rebatch_by_anchor(batches):
        words, offsets = from_list_array(pc.ascii_split_whitespace(block["text"]))
        symbols = words.dictionary_encode().indices.to_numpy()
        has_duplicate = block["copies"].to_numpy() > 1
        row_indices, starts, lengths = find_long_factors(
            symbols, offsets, has_duplicate, min_words
        )
        yield append_columns(
            block.select(_SEGMENT_KEY_COLUMNS).take(row_indices),
            low=starts,
            high=starts + lengths,
        )


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent spans within each document."""
    for batch in batches:
        spans, offsets = from_list_array(batch["spans"])
        # Pack the row index into the upper 32 bits so that positions sort by document first.
        row_prefix = sizes_to_parent_indices(np.diff(offsets)) << 32
        starts, ends = (
            np.sort(row_prefix + spans.field(name).to_numpy())
            for name in ("start", "end")
        )
        is_gap = starts[1:] > ends[:-1]
        starts = starts[np.append(True, is_gap)]
        ends = ends[np.append(is_gap, True)]
        merged = pa.StructArray.from_arrays(
            [starts % 2**32, ends % 2**32], ["start", "end"]
        )
        offsets = np.searchsorted(starts >> 32, np.arange(len(batch) + 1))
        yield pa.record_batch(
            {"doc": batch["doc"], "spans": to_list_array(merged, offsets)}
        )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words.of(texts)
    flat_spans, offsets = from_list_array(spans)
    doc_offsets = np.repeat(words.offsets[:-1], np.diff(offsets))
    starts, ends = (
        doc_offsets + flat_spans.field(name).to_numpy() for name in ("start", "end")
    )
    is_removed = span_coverage_mask(starts, ends, len(words.starts))
    cleaned_texts = pc.if_else(texts.is_valid(), words.joined(~is_removed), None)
    return pa.StructArray.from_arrays(
        [cleaned_texts, words.counts, segment_sums(is_removed, words.offsets)],
        ["text", "n_words", "n_removed"],
    )
