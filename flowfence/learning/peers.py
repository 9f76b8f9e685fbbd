"""Approximate nearest-neighbour search over detectors' daily shapes, without a cross join.

Shapes are sorted by a random-projection LSH code and compared with those nearby in sort order to
build an initial k-NN graph. NN-Descent then refines the graph by repeatedly comparing each shape's
neighbours with one another, since a neighbour of a neighbour is also likely to be close (Dong,
Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures",
2011). All comparisons happen within small groups. The group size and the number of iterations grow
only logarithmically with the number of detectors.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, posexplode, row_number

from flowfence.plans.scratch import materialize, materialized, replace_materialized
from flowfence.plans.slices import split_into_slices

# Number of LSH sort orders. Each is split into groups twice, offset by half a group.
NUM_ORDERINGS = 3
CODE_BITS = 48
GROUP_SIZE = 64
# Stop iterating once the fraction of new edges is at or below this threshold.
CONVERGENCE_THRESHOLD = 0.02


def find_nearest_neighbours(
    shapes: DataFrame, k: int = 3, search_factor: float = 1.5
) -> DataFrame:
    """Return ``k`` neighbours per shape: ``place``, ``peer_id`` and exact Euclidean ``distance``.

    Args:
        search_factor: Extra candidates kept per shape for each doubling of the number of shapes.
            Higher values improve recall, but cost is quadratic in the number of candidates.
    """
    if not 0 < k < GROUP_SIZE // 2:
        raise ValueError(f"count must be from 1 to {GROUP_SIZE // 2 - 1}")
    with materialized(shapes.select("detector_id", "shape")) as shapes:
        search_k = k + round(search_factor * math.log2(1 + shapes.count()))
        with materialized(_compute_lsh_codes(shapes)) as codes:
            initial_edges = _compare_in_groups(
                _group_by_sort_order(codes), shapes, search_k
            )
            graph = materialize(_keep_nearest_neighbours(initial_edges, search_k))
        while _new_edge_fraction(graph) > CONVERGENCE_THRESHOLD:
            candidates = _compare_in_groups(
                _build_neighbourhoods(graph, search_k), shapes, search_k
            )
            edges = _explode_edges(graph).withColumn("is_new", lit(False))
            graph = replace_materialized(
                graph, _keep_nearest_neighbours(edges.unionByName(candidates), search_k)
            )

    ranked = graph.selectExpr(
        "detector_id", f"posexplode(slice(near, 1, {k})) AS (pos, peer)"
    )
    peers = ranked.selectExpr(
        "detector_id", "pos + 1 AS place", "peer.peer_id", "peer.distance"
    )
    return replace_materialized(graph, peers)


def _compute_lsh_codes(shapes: DataFrame) -> DataFrame:
    """Hash each shape to a ``code`` per ``ordering``, using random hyperplanes through the mean."""
    hourly_means = (
        shapes.selectExpr("posexplode(shape)").groupBy("pos").avg("col").collect()
    )
    centroid = np.round([mean for _, mean in sorted(hourly_means)], 9)
    planes = np.random.default_rng(0).normal(
        size=(len(centroid), NUM_ORDERINGS * CODE_BITS)
    )

    @arrow_udf("array<long>")
    def encode(column: pa.Array) -> pa.Array:
        sign_bits = (
            column.flatten().to_numpy().reshape(len(column), -1) - centroid
        ) @ planes > 0
        codes = sign_bits.reshape(-1, CODE_BITS) @ 2 ** np.arange(CODE_BITS)
        return pa.ListArray.from_arrays(
            NUM_ORDERINGS * np.arange(len(column) + 1, dtype=np.int32), codes
        )

    return shapes.select(
        "detector_id", posexplode(encode("shape")).alias("ordering", "code")
    )


def _group_by_sort_order(codes: DataFrame) -> DataFrame:
    """Group consecutive shapes in code order. Groups stay bounded even with many duplicates."""
    sliced = split_into_slices(codes, ["ordering"], ["code", "detector_id"])
    numbered = sliced.running_sums(place=lit(1)).result()
    bucket_sql = f"(place - 1 + stagger * {GROUP_SIZE // 2}) DIV {GROUP_SIZE}"
    return numbered.selectExpr("*", "explode(array(0, 1)) AS stagger").selectExpr(
        f"(({bucket_sql}) * 2 + stagger) * {NUM_ORDERINGS} + ordering AS group_no",
        "detector_id",
        "true AS is_new",
        "double('infinity') AS radius",
    )


def _build_neighbourhoods(graph: DataFrame, search_k: int) -> DataFrame:
    """Group each shape's nearest forward and reverse neighbours, if any of them is new."""
    symmetric_edges = _explode_edges(graph).selectExpr(
        "stack(2, detector_id, peer_id, peer_id, detector_id) AS (detector_id, peer_id)",
        "distance",
        "is_new",
    )
    neighbourhoods = _keep_nearest_neighbours(symmetric_edges, 2 * search_k).where(
        "exists(near, peer -> peer.is_new)"
    )
    members = _explode_edges(neighbourhoods).selectExpr(
        "detector_id AS group_no", "peer_id AS detector_id", "is_new"
    )
    radius_sql = (
        f"coalesce(get(near, {search_k - 1}).distance, double('infinity')) AS radius"
    )
    return members.join(graph.selectExpr("detector_id", radius_sql), "detector_id")


def _compare_in_groups(
    members: DataFrame, shapes: DataFrame, search_k: int
) -> DataFrame:
    """Return candidate edges from each member to its group's nearest shapes within ``radius``.

    Pairs in which neither member is new are skipped.
    """

    def find_candidates(groups: pa.RecordBatch) -> pa.RecordBatch:
        points = groups["shape"].flatten().to_numpy().reshape(len(groups), -1)
        group_ids, ids, is_new, radii = (
            groups[name].to_numpy(zero_copy_only=False)
            for name in ("group_no", "detector_id", "is_new", "radius")
        )
        edges = []
        for start, end in pairwise(
            [*np.unique(group_ids, return_index=True)[1], len(groups)]
        ):
            group_points = points[start:end]
            new_mask = is_new[start:end]
            deltas = group_points[:, None] - group_points
            distances = np.sqrt(np.einsum("abh,abh->ab", deltas, deltas))
            distances[
                ~(new_mask[:, None] | new_mask) | np.eye(len(group_points), dtype=bool)
            ] = np.inf
            ranks = distances.argsort(kind="stable").argsort()
            src, dst = np.nonzero(
                (ranks < search_k) & (distances < radii[start:end, None])
            )
            edges.append((ids[start + src], ids[start + dst], distances[src, dst]))
        columns = [np.concatenate(column) for column in zip(*edges)]
        return pa.record_batch(columns, ["detector_id", "peer_id", "distance"])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            group_ids = rows["group_no"].to_numpy()
            if last_group_start := np.searchsorted(group_ids, group_ids[-1]):
                yield find_candidates(rows[:last_group_start])
            pending = [rows[last_group_start:]]
        yield from map(find_candidates, pending)

    grouped = members.join(shapes, "detector_id").repartition("group_no")
    schema = "detector_id BIGINT, peer_id BIGINT, distance DOUBLE"
    candidates = grouped.sortWithinPartitions("group_no", "detector_id").mapInArrow(
        process_partition, schema
    )
    return candidates.withColumn("is_new", lit(True))


def _keep_nearest_neighbours(edges: DataFrame, k: int) -> DataFrame:
    """Deduplicate edges and collect each shape's ``k`` nearest peers, in order, into ``near``."""
    unique_edges = edges.groupBy("detector_id", "peer_id").agg(
        F.min("distance").alias("distance"), F.min("is_new").alias("is_new")
    )
    rank = row_number().over(
        Window.partitionBy("detector_id").orderBy("distance", "peer_id")
    )
    nearest = unique_edges.withColumn("place", rank).where(col("place") <= k)
    neighbours = expr(
        "sort_array(collect_list(struct(distance, peer_id, is_new))) AS near"
    )
    return nearest.groupBy("detector_id").agg(neighbours)


def _explode_edges(graph: DataFrame) -> DataFrame:
    return graph.selectExpr("detector_id", "inline(near)")


def _new_edge_fraction(graph: DataFrame) -> float:
    return _explode_edges(graph).selectExpr("avg(int(is_new))").first()[0] or 0.0
