"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from tallyflow.storage import spill


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for each node in the edges (`a`, `b`); `root` is the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al.) until the graph converges to a set of stars, which takes
    a logarithmic number of iterations in practice. Uses aggregations and joins, never materializing adjacency lists.
    """
    while True:
        edges = spill(
            edges.where("a != b")
            .select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
            .distinct()
        )
        symmetric_edges = edges.toDF("node", "other").union(edges.select("b", "a"))
        neighbour_bounds = spill(
            symmetric_edges.groupBy("node").agg(
                F.min("other").alias("low"), F.max("other").alias("high")
            )
        )
        roots = neighbour_bounds.select("node", least("node", "low").alias("root"))
        if neighbour_bounds.where("low < node AND low < high").isEmpty():
            return roots
        large_star = spill(
            edges.join(roots, col("b") == col("node")).select(
                "a", col("root").alias("b")
            )
        )
        min_neighbours = spill(large_star.groupBy("a").agg(F.min("b").alias("low")))
        edges = (
            large_star.join(min_neighbours, "a")
            .select("b", "low")
            .union(min_neighbours)
            .toDF("a", "b")
        )
