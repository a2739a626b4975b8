"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: (node, component) from links (a, b).

    Stars are drawn towards smaller nodes in turns until nothing moves, which
    takes a logarithmic number of turns also for long chains.  Minima are
    aggregated before the shuffle, so a node with very many links is no
    single task's work.
    """

    def towards_least(edges: DataFrame, larger: bool) -> DataFrame:
        """Link neighbours (larger: the larger ones; else the smaller ones and the node) to the least one."""
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.join(least, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                least.select("a", F.col("least").alias("b")))
        return moved.where("a != b").distinct()

    def mark(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = materialize(links.select("a", "b").where("a != b").distinct())
    before = None
    while (now := mark(edges)) != before:
        before = now
        edges = materialize(towards_least(towards_least(edges, True), False))
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
