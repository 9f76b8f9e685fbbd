"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Documents with identical shingle sets are deduplicated before the join. A set with too many
shingles that appear in no other set cannot meet the threshold. This applies to most sets, so they
are pruned first. The remaining candidates go through the partition-based join in
``flowfence.llm.set_join``.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, monotonically_increasing_id

from flowfence.llm.arrays import append_columns, to_hash_list_array, run_starts
from flowfence.llm.columns import (
    shuffle_hash_join,
    select_keyed_texts,
    filter_by_keys,
    join_results,
)
from flowfence.llm.set_join import find_similar_components
from flowfence.llm.words import Words, ngram_hashes, iter_chunks
from flowfence.plans.joins import join_group_aggregates
from flowfence.plans.scratch import materialize, materialized, release_materialized

# At most 1 - threshold of a matching set's shingles can be unique to it. The prefilter samples that
# fraction of the hash range times this margin, which is enough to prune a typical document.
_PREFILTER_MARGIN = Fraction(7, 5)


def group_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Group near duplicates, adding ``n_shingles``, ``component_id`` and ``component_size``.

    Each document is represented by its set of ``width``-word shingles, with A-Z lowercased; a
    shorter text forms a single shingle. Two documents are linked if the Jaccard similarity of their
    sets is at least ``threshold``. Each connected component is identified by its minimum document
    id, and its size counts duplicate rows once. Shingles are compared by 64-bit hashes.

    A text with no words is never linked. A document with a null id is linked as usual but never
    supplies the component id, so ``component_id`` is null if no member has an id.
    """
    return join_results(
        docs, _find_duplicate_groups(docs, threshold, width).drop("is_first", "n_rows")
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the document with the minimum id in each ``group_near_duplicates`` component.

    Ties are broken by a hash of the text. If that document has duplicate rows, only one is kept.
    """
    groups = _find_duplicate_groups(docs, threshold, width)
    unique_docs = filter_by_keys(
        docs, groups.where("NOT is_first OR n_rows > 1"), "left_anti"
    )
    duplicate_keys = groups.where("is_first AND n_rows > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_keys(docs, duplicate_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _find_duplicate_groups(
    docs: DataFrame, min_similarity: float, width: int
) -> DataFrame:
    if not 0 < min_similarity <= 1 or width < 1:
        raise ValueError(
            "the threshold must lie above 0 and up to 1, and the width be positive"
        )
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    texts = select_keyed_texts(docs)
    doc_nodes, candidates = _prefilter_candidates(texts, threshold, width)

    candidate_texts = shuffle_hash_join(texts, candidates, "doc").distinct().drop("doc")
    with materialized(
        _with_shingles(candidate_texts, width, share=Fraction(1)).drop("digest")
    ) as full_sets:
        sets = materialize(_filter_by_shared_tokens(full_sets, threshold))
    components = find_similar_components(sets, threshold)

    doc_components = doc_nodes.join(components, "node", "left").selectExpr(
        "doc", "size", "n_rows", "coalesce(component, node) AS component"
    )
    first_doc_expr = "min(struct(doc.id IS NULL AS has_no_id, doc)).doc AS first"
    groups = materialize(
        join_group_aggregates(
            doc_components, ["component"], first_doc_expr, "count(*) AS n"
        ).selectExpr(
            "doc",
            "size AS n_shingles",
            "first.id AS component_id",
            "n AS component_size",
            "doc = first AS is_first",
            "n_rows",
        )
    )
    release_materialized(doc_nodes, candidates, sets, components)
    return groups


def _prefilter_candidates(
    texts: DataFrame, threshold: Fraction, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document with its set's ``node``, and one document per candidate set."""
    share = min(_PREFILTER_MARGIN * (1 - threshold), Fraction(1))
    shingled = _with_shingles(texts, width, share).withColumn(
        "node", monotonically_increasing_id()
    )
    with materialized(shingled) as sampled_sets:
        # Empty sets have the same digest but must not be grouped together.
        keyed = sampled_sets.withColumn(
            "set", expr("struct(digest, IF(size = 0, doc, NULL) AS doc)")
        )
        with_min_node = join_group_aggregates(keyed, ["set"], "min(node) AS least")
        by_doc = with_min_node.groupBy("doc", "size", col("least").alias("node"))
        doc_nodes = materialize(by_doc.agg(count("*").alias("n_rows")))
        # Identical sets pass by sharing each other's tokens. They are rechecked once deduplicated.
        candidates = _filter_by_shared_tokens(sampled_sets, threshold).select(
            "doc", "node"
        )
        return doc_nodes, materialize(
            candidates.join(doc_nodes, ["doc", "node"], "left_semi")
        )


def _filter_by_shared_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add ``n_shared`` (size minus tokens unique to the row) and keep sets that could match."""
    by_token = sets.select("node", explode("tokens").alias("token")).groupBy("token")
    unique_tokens = by_token.agg(
        F.min("node").alias("node"), count("*").alias("n")
    ).where("n = 1")
    with_unique_counts = sets.join(
        unique_tokens.groupBy("node").count(), "node", "left"
    )
    with_shared_counts = with_unique_counts.selectExpr(
        *sets.columns, "size - coalesce(count, 0) AS n_shared"
    )
    p, q = threshold.as_integer_ratio()
    return with_shared_counts.where(f"size > 0 AND {q} * n_shared >= {p} * size")


def _with_shingles(texts: DataFrame, width: int, share: Fraction) -> DataFrame:
    """Replace ``text`` with the ``size``, ``digest`` and ``tokens`` of its shingle set.

    ``tokens`` only includes hashes in the lowest ``share`` of the hash range.
    """
    passthrough_ddl = texts.drop("text").schema.toNullable().toDDL()
    shingle_fn = partial(
        _shingle_batches, width=width, highest=int(share * (2**64 - 1))
    )
    return texts.mapInArrow(
        shingle_fn, f"{passthrough_ddl}, size long, digest binary, tokens array<long>"
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int, highest: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        sets = list(_shingle_sets(batch["text"], width))
        yield append_columns(
            batch.drop_columns("text"),
            size=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            tokens=to_hash_list_array(
                [shingles[shingles <= highest] for shingles in sets]
            ),
        )


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, width)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < width:
            yield ngram_hashes(hashes[start:end], end - start)[:1]
        else:
            sorted_hashes = np.sort(ngrams[start : end - width + 1])
            yield sorted_hashes[run_starts(sorted_hashes)]
