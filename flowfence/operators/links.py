"""Group detectors whose findings repeatedly co-occur, such as detectors on the same road.

Enumerating pairs per timestamp would be quadratic for a network-wide event, and enumerating pairs
per detector would be quadratic for a noisy detector. Links are found in two exact steps instead.

1. Pair each detector only with the *hub* of each of its timestamps, the lowest detector ID there.
   A timestamp whose detectors are all linked to its hub adds no connectivity and is pruned.
   This resolves large groups with many shared events in linear time.
2. Two detectors that share two of the remaining timestamps form a 4-cycle in the bipartite graph
   of detectors and timestamps. Each cycle is enumerated only from its highest-degree node, so the
   cost per edge is the smaller of its endpoint degrees (Chiba and Nishizeki, "Arboricity and
   Subgraph Listing Algorithms", 1985).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowfence.plans.components import connected_components
from flowfence.plans.joins import aggregate_for_join, join_group_aggregates
from flowfence.plans.scratch import (
    materialize,
    materialized,
    release_materialized,
    replace_materialized,
)


def group_linked_detectors(findings: DataFrame) -> DataFrame:
    """Assign each detector a ``group_id`` (the lowest member ID) and ``group_size``.

    Two detectors are linked if their confirmed findings share at least two timestamps. Groups are
    the connected components of the resulting graph.
    """
    links = _links(findings)
    roots = connected_components(links)
    release_materialized(links)
    members = (
        findings.select("checked_detector_id")
        .distinct()
        .join(roots, expr("checked_detector_id = node"), "left")
        .selectExpr(
            "checked_detector_id", "coalesce(root, checked_detector_id) AS group_id"
        )
    )
    sizes = aggregate_for_join(roots, ["root"], "count(*) + 1 AS size")
    return members.join(sizes, expr("group_id = root"), "left").selectExpr(
        "checked_detector_id", "group_id", "coalesce(size, 1) AS group_size"
    )


def _links(findings: DataFrame) -> DataFrame:
    """Return a subset of the linked detector pairs that preserves the connected components."""
    occurrences = materialize(
        findings.where(
            "measurement_start_time IS NOT NULL AND is_potential IS NOT TRUE"
        )
        .selectExpr(
            "checked_detector_id AS detector", "measurement_start_time AS instant"
        )
        .distinct()
    )
    with_hubs = join_group_aggregates(
        occurrences,
        ["instant"],
        "count(*) AS instant_degree",
        "min(detector) AS hub",
        having="instant_degree > 1",
    )
    with_link_flags = join_group_aggregates(
        with_hubs, ["detector", "hub"], "count(*) > 1 AS is_linked"
    )
    hub_pairs = replace_materialized(occurrences, with_link_flags)
    unresolved = join_group_aggregates(
        hub_pairs,
        ["instant"],
        "every(is_linked) AS is_settled",
        having="NOT is_settled",
    )
    with materialized(unresolved) as remaining:
        degree = "count(*) AS detector_degree"
        edges = materialize(
            join_group_aggregates(
                remaining, ["detector"], degree, having="detector_degree > 1"
            )
        )
    hub_links = hub_pairs.where("is_linked").select("detector", "hub")
    links = materialize(hub_links.union(_find_cycle_edges(edges)))
    release_materialized(hub_pairs, edges)
    return links


def _find_cycle_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = ["busiest", "other"]
    from_detectors = (
        _find_wedges(edges, "detector", "instant", "detector_degree >= instant_degree")
        .groupBy(*endpoint_cols)
        .agg(expr("count(*) AS shared"))
        .where("shared > 1")
        .select(*endpoint_cols)
    )
    # Detectors sharing two timestamps form a clique; a star around the lowest ID connects them.
    wedges = _find_wedges(
        edges, "instant", "detector", "instant_degree > detector_degree"
    )
    from_timestamps = join_group_aggregates(
        wedges,
        endpoint_cols,
        "min(detector) AS lowest",
        "count(*) AS shared",
        having="shared > 1",
    )
    return from_detectors.union(from_timestamps.select("detector", "lowest"))


def _find_wedges(
    edges: DataFrame, endpoint_col: str, center_col: str, degree_condition: str
) -> DataFrame:
    """Find two-edge paths ``busiest - center - other`` whose first node ranks highest by degree."""
    first_hop = edges.where(degree_condition).selectExpr(
        center_col,
        f"{endpoint_col} AS busiest",
        f"{endpoint_col}_degree AS busiest_degree",
    )
    second_hop = edges.selectExpr(
        center_col, f"{endpoint_col} AS other", f"{endpoint_col}_degree AS other_degree"
    )
    return first_hop.join(second_hop, center_col).where(
        "busiest_degree > other_degree OR (busiest_degree = other_degree AND busiest > other)"
    )
