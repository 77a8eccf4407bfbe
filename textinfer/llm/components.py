"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textinfer.llm.tables import Workspace, salted_join


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, doc_id, true, component_id, false) AS (node, points)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("doc_id").agg(F.min("component_id").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed(
        "doc_id", "component_id"
    )
    joined = salted_join(edges, min_neighbours, "component_id", how="left")
    return joined.selectExpr("doc_id", "coalesce(lowest, component_id) AS component_id")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _get_min_neighbours(edges), "doc_id", "component_id")
    source_expr = "if(component_id = lowest, doc_id, component_id) AS doc_id"
    return joined.selectExpr(source_expr, "lowest AS component_id").distinct()


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``doc_id, component_id``, mapping each node to the minimum id in its component.

    Root nodes, whose own id is the minimum, are omitted. ``links`` is an undirected edge list
    with two id columns, in either order.
    """
    oriented = links.toDF("a", "b").filter("a != b")
    oriented = oriented.selectExpr(
        "greatest(a, b) AS doc_id", "least(a, b) AS component_id"
    )
    edges = workspace.store(oriented.distinct())
    while not _is_star_forest(edges):
        edges = workspace.store(_small_star(workspace.store(_large_star(edges))))
    return edges
