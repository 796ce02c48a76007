"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.llm.frames import checkpoint


def _has_chains(edges: DataFrame) -> bool:
    """Whether some node of ``edges(a, b)`` has two smaller neighbours, or a smaller and a larger one."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    counts = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return not counts.where("ups > 1 or ups = 1 and least = 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``: root is the smallest node it is connected to.

    Alternates two steps until every component is a star around its smallest
    node, which takes about log(n) of them: each node hands its larger
    neighbours (large star), then its smaller ones (small star), to the
    smallest node it knows. Links that are such stars already need no step.
    Only minima are aggregated, so a node with very many links costs one
    partial row a task; no neighbour list is built. Every step is written to
    the shared checkpoint folder. Links from a node to itself keep the node
    in the result; null ends are ignored.
    """
    ends = links.select(F.col("a").cast("bigint").alias("a"), F.col("b").cast("bigint").alias("b")).dropna()
    given = checkpoint(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges = given.where("a <> b")
    while _has_chains(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = checkpoint(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    stars = edges.unionByName(edges.select(F.col("b").alias("a"), "b")).unionByName(given.where("a = b"))
    return stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
