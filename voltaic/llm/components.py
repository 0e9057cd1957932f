"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.common import stored


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for the nodes of ``edges`` (``a, b``); a component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    the smallest node it knows, then its smaller ones.  Paths shrink by a constant factor each time,
    the number of edges never grows, and each step is a join and an aggregate.
    """

    def handed_on(e: DataFrame, larger: bool) -> DataFrame:
        if larger:
            e = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = e.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("least"))
        joined = e.join(least, "a")
        if larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return (joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                .where("a != b"))

    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), folder, "edges0")
    turn, before = 0, None
    while True:
        turn += 1
        edges = stored(handed_on(handed_on(edges, True).distinct(), False).distinct(), folder, f"edges{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
