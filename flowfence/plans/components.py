"""Connected components by star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowfence.plans.joins import join_group_aggregates
from flowfence.plans.scratch import materialize, replace_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own. The result is a scratch table.
    """
    stars = materialize(
        edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _has_converged(stars):
        stars = replace_materialized(stars, _small_star(_large_star(stars)))
    return stars


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = join_group_aggregates(
        _symmetrize_edges(edges), ["node"], "min(least(node, other)) AS lowest"
    )
    return neighbours.where("other > node").selectExpr(
        "other AS node", "lowest AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = join_group_aggregates(edges, ["node"], "min(root) AS lowest")
    return with_min.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_status = by_node.agg(expr("min(other) < node AND count(*) > 1 AS unsettled"))
    return node_status.where("unsettled").isEmpty()
