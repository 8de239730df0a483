"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgspark.session import materialize_counted


def connected_components(edges: DataFrame) -> DataFrame:
    """Returns (node, root) for every node of ``edges`` (columns a, b, of one orderable type); root is its smallest member.

    Alternates two steps until nothing changes: neighbours above a node are linked to the smallest node
    around it, then neighbours below it are. Both keep components whole, shrink every one to a star around
    its smallest node and need a logarithmic number of rounds. Each round is written to shared storage, so
    that a lost executor costs one round. No component is ever gathered in one task. NULL ends are ignored;
    a node linked only to itself is its own root.
    """
    start = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b")
    loops = start.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("root"))
    current = start.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    marks = {"n": F.count(F.lit(1)), "mark": F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))}
    current, seen = materialize_counted(current, "edges", marks)
    while seen["n"]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(lowest, "a").select(
            F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        )
        current, now = materialize_counted(below.select("e.*").where("a <> b").distinct(), "edges", marks)
        if now == seen:
            break
        seen = now
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root")).unionByName(loops).groupBy("node").agg(F.min("root").alias("root"))
