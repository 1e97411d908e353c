"""Connected components of an edge table of any size, found by repeated joins on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomgrid.llm.storage import release, stored


def _settled(links: DataFrame) -> bool:
    """Whether each node has at most one smaller neighbour, and then no larger one."""
    ends = F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                             F.struct(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    return (links.select(ends.alias("end")).groupBy("end.node").agg(F.sum("end.up").alias("up"), F.sum("end.down").alias("down"))
            .where("up > 1 OR up > 0 AND down > 0").isEmpty())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of edges ``(a, b)``.

    Alternating star contraction: each node's larger neighbours, then its
    smaller ones, move to its smallest neighbour, until every component is one
    star around its smallest node. Groups are only ever aggregated to their
    minimum, so a node with very many neighbours needs no large task.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct())
    while not _settled(links):
        both = links.select(F.col("high").alias("hub"), F.col("low").alias("other")).union(
            links.select(F.col("low").alias("hub"), F.col("high").alias("other")))
        least = both.groupBy("hub").agg(F.least("hub", F.min("other")).alias("least"))
        larger = (both.where("other > hub").join(least, "hub")
                  .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(lowest, "high")
        old, links = links, stored(smaller.where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                       .union(lowest.select("high", F.col("least").alias("low"))).distinct())
        release(old)
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
