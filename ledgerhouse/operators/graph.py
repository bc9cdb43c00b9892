"""Graph algorithms using iterative joins. Each iteration is materialized, so executor loss recomputes only one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ledgerhouse.functions.columns import derive, summarize, union_all
from ledgerhouse.operators.joins import broadcast_if_small, with_group_minimum
from ledgerhouse.operators.slicing import get_large_group_threshold
from ledgerhouse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node in its ``component``, given undirected edges between ``a`` and ``b``.

    The minimum nodes themselves are omitted. Alternates the small-star and large-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
    never grows, and a path of length n converges in O(log n) iterations.
    """
    current_edges = edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS component"
    )
    while True:
        current_edges = materialize(_small_star(current_edges))
        if _is_star_forest(current_edges):
            return current_edges
        current_edges = _large_star(current_edges)


def bipartite_page_rank(
    edges: DataFrame, sources: DataFrame, iterations: int, restart_prob: float
) -> DataFrame:
    """Compute personalized PageRank on a bipartite graph, given distinct edges with one column per node type.

    ``sources`` must have the first edge column. Source nodes present in the graph split a total weight of 1.
    Returns ``node_type`` (the edge column name), ``node_id``, ``degree``, ``is_source`` and ``score``.

    The score after n iterations is a weighted sum of the distributions of a random walk from the sources after
    0 to n steps. The walk is on one side of the graph at a time, so each step traverses edges in one direction only.
    """
    node_types = edges.columns
    edges = materialize(edges)
    source_nodes = sources.selectExpr(
        f"{node_types[0]} AS node_id", "true AS is_source"
    ).distinct()
    initial_nodes = materialize(
        _degrees(edges, node_types[0]).join(source_nodes, "node_id", "left")
    )
    source_count = initial_nodes.where("is_source").count()
    distributions = [
        derive(
            initial_nodes,
            mass=when(col("is_source"), 1 / max(source_count, 1)).otherwise(0.0),
        )
    ]

    num_salts_sql = f"ceil(degree / {get_large_group_threshold(edges.sparkSession)})"
    salted_edges = [
        _salt_edges(edges, src, dst, num_salts_sql).persist()
        for src, dst in (node_types, node_types[::-1])
    ]
    try:
        for step in range(iterations):
            explode_salts_sql = f"explode(sequence(1, {num_salts_sql})) AS piece"
            contributions = distributions[-1].selectExpr(
                "node_id", "mass / degree AS share", explode_salts_sql
            )
            messages = (
                salted_edges[step % 2]
                .join(contributions, ["node_id", "piece"])
                .selectExpr("target AS node_id", "share")
            )
            distributions.append(
                materialize(
                    summarize(
                        messages, ["node_id"], degree="count(*)", mass="sum(share)"
                    )
                )
            )
    finally:
        for cached_edges in salted_edges:
            cached_edges.unpersist()

    weighted_distributions = union_all(
        derive(
            distribution,
            node_type=lit(node_types[step % 2]),
            is_source="is_source IS TRUE" if step == 0 else "false",
            mass=col("mass")
            * ((1 - restart_prob) ** step * (restart_prob if step < iterations else 1)),
        )
        for step, distribution in enumerate(distributions)
    )
    return summarize(
        weighted_distributions,
        ["node_type", "node_id", "degree"],
        is_source="any(is_source)",
        score="sum(mass)",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    neighborhoods = with_group_minimum(edges, "node", "component", "least")
    return neighborhoods.selectExpr(
        "if(component = least, node, component) AS node", "least AS component"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    neighborhoods = with_group_minimum(
        _symmetrize_edges(edges), "node", "neighbour", "least"
    ).where("neighbour > node")
    return neighborhoods.selectExpr(
        "neighbour AS node", "least(node, least) AS component"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one neighbor."""
    nodes = summarize(
        _symmetrize_edges(edges),
        ["node"],
        unsettled="any(neighbour < node) AND count(*) > 1",
    )
    return nodes.where("unsettled").isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, component, component, node) AS (node, neighbour)"
    )


def _degrees(edges: DataFrame, node_column: str) -> DataFrame:
    return summarize(
        edges.selectExpr(f"{node_column} AS node_id"), ["node_id"], degree="count(*)"
    )


def _salt_edges(
    edges: DataFrame, src_column: str, dst_column: str, num_salts_sql: str
) -> DataFrame:
    """Partition edges by ``src_column`` for reuse across iterations, salting high-degree nodes to reduce skew."""
    high_degree_nodes = (
        _degrees(edges, src_column)
        .selectExpr("node_id", f"{num_salts_sql} AS pieces")
        .where("pieces > 1")
    )
    directed_edges = edges.selectExpr(
        f"{src_column} AS node_id", f"{dst_column} AS target"
    )
    with_salt_counts = directed_edges.join(
        broadcast_if_small(high_degree_nodes), "node_id", "left"
    )
    salted = with_salt_counts.selectExpr(
        "node_id", "target", "1 + pmod(hash(target), coalesce(pieces, 1)) AS piece"
    )
    return salted.repartition("node_id", "piece").sortWithinPartitions(
        "node_id", "piece"
    )
