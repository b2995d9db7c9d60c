"""Connected components of a graph given as a table of edges.

Every round links each node's larger neighbours to its least neighbour, then its smaller neighbours and
itself to the least of them. Edges so turn into stars around the least node of each component, in a
number of rounds that grows with the logarithm of the longest chain. A node with very many neighbours is
an ordinary skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("least"))


def _round(edges: DataFrame) -> DataFrame:
    """One round over edges (a, b) with a > b."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = (both.join(_least_neighbour(both).withColumn("least", F.least("least", "a")), "a")
              .filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
              .unionByName(edges.join(_least_neighbour(edges), "a").select("a", F.col("least").alias("b")))
              .distinct())
    least = _least_neighbour(larger)
    smaller = larger.join(least, "a")
    return (smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b")))
            .filter(F.col("a") > F.col("b")).distinct())


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def component_labels(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the least node that its edges reach, for each node with an edge to
    another one. Nodes are of any ordered type; null ones and edges to oneself are ignored."""
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).alias("_a"), F.col(b).alias("_b"))
    edges = edges.filter("_a is not null and _b is not null and a > b").select("a", "b").distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        following = _round(edges).checkpoint()
        moved = _state(following)
        edges = following
        if moved == state:
            break
        state = moved
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
