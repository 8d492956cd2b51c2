"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step computes a minimum per node, partially aggregated before the shuffle, and then joins
against one row per node, which Spark can split when a high-degree node causes skew. No node's
adjacency list is ever collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between `node` and `root`, map each node to the smallest node in its component.

    The smallest node of a component has no row. The number of iterations grows with the logarithm
    of the longest path, and each iteration is materialized to shared storage.
    """
    endpoints = (
        F.greatest("node", "root").alias("node"),
        F.least("node", "root").alias("root"),
    )
    edges = materialize(
        edges.select(*endpoints).filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_large_star(_small_star(edges)).distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    with_min_neighbour = edges.join(_min_neighbours(edges), "node")
    return with_min_neighbour.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    # Spark splits a skewed join only if there is no aggregation between the shuffle and the join.
    min_by_root = materialize(_min_neighbours(edges).withColumnRenamed("node", "root"))
    with_min_neighbour = edges.join(min_by_root, "root", "left")
    return with_min_neighbour.select("node", F.coalesce("lowest", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_higher", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_higher").alias("led"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("led") == 1) & (F.col("links") > 1)).isEmpty()
