"""Connected components of a graph whose edges never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """`node`, `component`: the smallest node reachable from each node of `edges` (`a`, `b`: long).

    Every round links the larger neighbours of each node, then its smaller ones, to the smallest of
    them, which leaves the components as they are and turns each into a star in about log(nodes)
    rounds. Minima combine before the shuffle, so a node with very many edges costs no more than
    its edges. Rounds are cut from one another by `checkpoint`. No edges give no rows.
    """
    edges = _directed(edges, "a", "b").checkpoint()
    before = None
    while before != (now := _state(edges)):
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()
    stars = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.unionByName(edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def _directed(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct edges as (`hi`, `lo`), without loops."""
    return (edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
            .filter("hi > lo").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    least = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
    joined = edges.join(least, edges["lo"] == least["node"], "left")
    return _directed(joined.select("hi", F.coalesce("least", "lo").alias("to")), "hi", "to")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of these."""
    least = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
    joined = edges.join(least, edges["hi"] == least["node"])
    return _directed(joined.select("lo", "least").unionByName(least.select(F.col("node").alias("lo"), "least")),
                     "lo", "least")
