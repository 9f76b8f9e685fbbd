"""Connected components of an exact Jaccard self-join, without enumerating all pairs in a cluster.

Candidates come from the signatures of ``flowfence.llm.pigeonhole`` and are verified on the sets.
An edge between two sets that are already connected is redundant, so such pairs are skipped:

1. Sets on long posting lists are compared with a few pivots from those lists. This connects a large
   cluster of near-duplicates with linear work.
2. Every set probes its cheapest signatures. Posting lists are first aggregated by component, so a
   set is paired with each other component once and compared with one representative (``witness``).
3. If the two are still disconnected, the set is compared with all members of that component, in
   tiles.

Pivots and representatives are only optimizations: whichever are chosen, the last step finds the
missing edges.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, desc, expr, row_number, struct

from flowfence.llm.arrays import iter_lists, append_columns, to_hash_list_array
from flowfence.llm.pigeonhole import SignatureGenerator
from flowfence.plans.components import connected_components
from flowfence.plans.joins import aggregate_for_join, join_group_aggregates
from flowfence.plans.scratch import materialize, materialized, release_materialized

# Posting lists up to this length are too short to be worth joining their lengths to probing sets.
_SHORT_LIST = 4
_PIVOTS_PER_SET = 3
_TILE_SETS = 256
_SETS_PER_BATCH = 128


def find_similar_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component, as ``component``.

    Args:
        sets: A materialized DataFrame with a unique long ``node``, its distinct 64-bit ``tokens``,
            their count ``size``, and ``n_shared``, an upper bound on how many occur in other sets.
        threshold: The minimum Jaccard similarity for an edge between two sets.
    """
    p, q = threshold.as_integer_ratio()
    # The size of the largest set for which an overlap of n_shared meets the threshold.
    sets = sets.withColumn("reach", expr(f"{p + q} * n_shared DIV {p} - size"))
    verify_pairs = partial(_links, sets=sets, threshold=threshold)

    with materialized(_find_long_posting_lists(sets, threshold)) as long_lists:
        singletons = sets.selectExpr("node", "node AS component")
        pivot_components = _merge_components(
            singletons, verify_pairs(_find_pivot_candidates(long_lists))
        )
        members = materialize(
            join_group_aggregates(pivot_components, ["component"], "count(*) AS weight")
        )
        with materialized(
            _build_signatures(sets, members, long_lists, threshold)
        ) as signatures:
            candidates = materialize(_find_candidate_components(signatures))

    partial_components = _merge_components(
        pivot_components,
        verify_pairs(candidates.selectExpr("node", "witness AS other")),
    )
    components = _merge_components(
        partial_components,
        _find_remaining_edges(candidates, partial_components, members, sets, threshold),
    )
    release_materialized(pivot_components, members, candidates, partial_components)
    return components


def _find_long_posting_lists(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the long posting lists each node may probe, with their lengths and two pivots each."""

    def explode_signatures(
        signature_fn: Callable[[SignatureGenerator], np.ndarray],
    ) -> DataFrame:
        signatures = _with_signatures(sets, threshold, signatures=signature_fn)
        return signatures.selectExpr(
            "node", "size", "n_shared", "explode(signatures) AS signature"
        )

    posting_stats = aggregate_for_join(
        explode_signatures(SignatureGenerator.entries),
        ["signature"],
        "count(*) AS length",
        # The set with the fewest unshared tokens is likely to be the original.
        "min_by(node, shiftleft(size - n_shared, 32) + hash(node)) AS central",
        "min_by(node, xxhash64(node)) AS typical",
    )
    probe_options = explode_signatures(SignatureGenerator.options).select(
        "node", "signature"
    )
    long_lists = probe_options.join(
        posting_stats.where(col("length") > _SHORT_LIST), "signature"
    )
    entry = struct("signature", "length", "central", "typical")
    return long_lists.groupBy("node").agg(collect_list(entry).alias("lists"))


def _find_pivot_candidates(long_lists: DataFrame) -> DataFrame:
    """Pair each node with the most frequent pivots of its long posting lists, as ``other``."""
    pairs = long_lists.selectExpr(
        "node", "explode(concat(lists.central, lists.typical)) AS other"
    )
    pair_counts = pairs.where("node <> other").groupBy("node", "other").count()
    rank = row_number().over(Window.partitionBy("node").orderBy(desc("count"), "other"))
    return pair_counts.withColumn("place", rank).where(col("place") <= _PIVOTS_PER_SET)


def _build_signatures(
    sets: DataFrame, members: DataFrame, long_lists: DataFrame, threshold: Fraction
) -> DataFrame:
    probe_costs = long_lists.selectExpr(
        "node", "lists.signature AS lists", "lists.length AS lengths"
    )
    sets_with_costs = sets.join(members, "node").join(probe_costs, "node", "left")
    return _with_signatures(
        sets_with_costs,
        threshold,
        "lists",
        "lengths",
        entries=lambda generator, *_: generator.entries(),
        probes=lambda generator, signatures, lengths: generator.probes(
            signatures.view(np.uint64), lengths
        ),
    )


def _find_candidate_components(signatures: DataFrame) -> DataFrame:
    """Pair each node with the other components that contain a candidate match for it.

    The node in the smaller component is always paired with the larger component (``host``) and one
    of its representatives (``witness``), regardless of which side probed. This avoids generating
    candidate rows for every member of a large cluster.
    """
    postings = signatures.selectExpr(
        "* EXCEPT (entries, probes)",
        "stack(2, false, entries, true, probes) AS (is_probe, held)",
    ).selectExpr("* EXCEPT (held)", "explode(held) AS signature")
    component_postings = aggregate_for_join(
        postings,
        ["signature", "is_probe", "component", "weight"],
        "min(size) AS least_size",
        "max(reach) AS most_reach",
        "max_by(node, reach - size) AS witness",
    ).withColumnsRenamed({"component": "host", "weight": "host_weight"})
    matches = postings.join(
        component_postings.withColumn("is_probe", ~col("is_probe")),
        ["signature", "is_probe"],
    )
    candidates = matches.where(
        "(weight < host_weight OR weight = host_weight AND component < host)"
        " AND least_size <= reach AND size <= most_reach"
    )
    representative = expr("max_by(witness, most_reach - least_size) AS witness")
    return candidates.groupBy("node", "host", "host_weight").agg(representative)


def _find_remaining_edges(
    candidates: DataFrame,
    components: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Compare each node with all members of the candidate components it is not yet connected to.

    Singleton components are skipped: their only member was already checked as the representative.
    """
    disconnected = (
        candidates.where("host_weight > 1")
        .join(components, "node")
        .join(components.toDF("host", "host_component"), "host")
        .where("component <> host_component")
    )
    replicated_sets = disconnected.join(sets, "node").selectExpr(
        "host",
        f"explode(sequence(0, host_weight DIV {_TILE_SETS})) AS tile",
        "struct(node, size, reach, tokens) AS a",
    )
    salted_members = members.join(sets, "node").selectExpr(
        "component AS host",
        f"pmod(xxhash64(node), weight DIV {_TILE_SETS} + 1) AS tile",
        "struct(node, size, reach, tokens) AS b",
    )
    similar_pairs = replicated_sets.join(salted_members, ["host", "tile"]).where(
        _is_similar(threshold)
    )
    return similar_pairs.select("a.node", col("host").alias("other")).distinct()


def _links(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose sets meet the similarity threshold."""
    set_structs = sets.select("node", struct("size", "reach", "tokens"))
    joined = pairs.join(set_structs.toDF("node", "a"), "node").join(
        set_structs.toDF("other", "b"), "other"
    )
    return joined.where(_is_similar(threshold)).select("node", "other")


def _is_similar(threshold: Fraction) -> Column:
    """Build the exact Jaccard predicate for sets ``a`` and ``b``, using integer arithmetic."""
    p, q = threshold.as_integer_ratio()
    return expr(
        "a.size <= b.reach AND b.size <= a.reach AND"
        f" {p + q}L * size(array_intersect(a.tokens, b.tokens)) >= {p}L * (a.size + b.size)"
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components connected by ``edges`` and materialize each node's new ``component``."""
    component_edges = edges.join(components, "node").join(
        components.toDF("other", "linked"), "other"
    )
    roots = connected_components(component_edges.select("component", "linked"))
    with_roots = components.join(roots.toDF("component", "root"), "component", "left")
    merged = materialize(
        with_roots.selectExpr("node", "coalesce(root, component) AS component")
    )
    release_materialized(roots)
    return merged


def _with_signatures(
    sets: DataFrame,
    threshold: Fraction,
    *input_cols: str,
    **signature_fns: Callable[..., np.ndarray],
) -> DataFrame:
    """Replace ``tokens`` and the array columns ``input_cols`` with signatures computed from them."""
    passthrough_schema = sets.drop("tokens", *input_cols).schema
    passthrough_cols = passthrough_schema.names

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _SETS_PER_BATCH):
                chunk = batch.slice(offset, _SETS_PER_BATCH)
                generators = [
                    SignatureGenerator(
                        tokens.view(np.uint64), max_match_size, threshold
                    )
                    for tokens, max_match_size in zip(
                        iter_lists(chunk["tokens"]), chunk["reach"].to_pylist()
                    )
                ]
                arguments = [list(iter_lists(chunk[name])) for name in input_cols]
                signature_arrays = {
                    name: to_hash_list_array(
                        list(map(signature_fn, generators, *arguments))
                    )
                    for name, signature_fn in signature_fns.items()
                }
                yield append_columns(chunk.select(passthrough_cols), **signature_arrays)

    signature_fields = [f"{name} array<long>" for name in signature_fns]
    return sets.mapInArrow(
        compute_signatures,
        ", ".join([passthrough_schema.toNullable().toDDL(), *signature_fields]),
    )
