"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchspectra.sources.scratch import stage


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, parent`` rows mapping each non-root node to its component's smallest node.

    The first two columns of ``input_edges`` are the endpoints of undirected edges. The iteration
    count is logarithmic in component size, and no step collects a node's neighbours in one task.
    """
    endpoint_cols = input_edges.columns[:2]
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    edges = stage(edges.where("node > parent").distinct())
    while not _is_star_forest(edges):
        grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
        edges = edges.join(grandparents, "parent", "left")
        edges = stage(edges.selectExpr("node", "coalesce(lowest, parent) AS parent"))
        edges = edges.join(_find_min_parents(edges), "node")
        edges = edges.selectExpr(
            "if(parent = lowest, node, parent) AS node", "lowest AS parent"
        )
        edges = stage(edges.distinct())
    return edges


def _find_min_parents(edges: DataFrame) -> DataFrame:
    # Spark's skew join optimization applies only if neither side comes directly from an aggregate.
    return stage(edges.groupBy("node").agg(F.min("parent").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n"), F.max("has_parent").alias("child")
    )
    return degrees.where("child AND n > 1").isEmpty()
