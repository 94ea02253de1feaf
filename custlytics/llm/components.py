"""Connected components of a graph kept in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlytics.llm.frames import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (a long, b long) to its component's root.

    Returns node, root for every node that has an edge to another one; the root
    is one of the component's nodes.  Each turn maps every node to its smallest
    neighbour, itself included, and draws the edges anew between these, which
    at least halves the nodes that still have edges.  A node's group is never
    gathered: only minima are, and they add up before the shuffle.
    """
    edges = checkpoint(edges.where("a != b").select("a", "b").distinct())
    turns: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = checkpoint(
            both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root"))
        )
        turns.append(smallest)
        of_a, of_b = smallest.toDF("a", "root_a"), smallest.toDF("b", "root_b")
        edges = checkpoint(
            edges.join(of_a, "a")
            .join(of_b, "b")
            .where("root_a != root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
            .distinct()
        )
    if not turns:
        return edges.toDF("node", "root")
    found = turns[-1]
    for earlier in reversed(turns[:-1]):
        later = found.toDF("root", "new_root")
        found = checkpoint(
            earlier.join(later, "root", "left").select("node", F.coalesce("new_root", "root").alias("root"))
        )
    return found
