"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatgauge.llm.skew import with_group_aggregates
from flatgauge.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each `node` with its `component_id`, the smallest id in its component. That root node is omitted.

    `pairs` is an edge list with two id columns. No step increases the edge count, and the number of steps grows
    logarithmically with the longest path. Each step is materialized in the shared scratch directory.
    """
    endpoints = pairs.toDF("one", "other")
    edges = endpoints.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("parent"),
    )
    edges = materialize(edges.filter("node > parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("parent", "component_id")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "parent", "parent", "node").alias("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.filter("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], "neighbour", least=F.min("neighbour")
    )
    larger_neighbours = with_min_neighbour.filter("neighbour > node")
    return larger_neighbours.select(
        F.col("neighbour").alias("node"), F.least("node", "least").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    with_min_parent = with_group_aggregates(
        edges, ["node"], "parent", least=F.min("parent")
    )
    source_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return with_min_parent.select(
        source_node.alias("node"), F.col("least").alias("parent")
    ).distinct()
