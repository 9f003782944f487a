"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ourives.llm.storage import discard, materialize


def components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (``a``, ``b``) with the smallest node it can reach.

    Returns ``node`` and ``label``; self-links and repeated links do no harm. Nodes hook
    onto the smallest neighbour and links then move up to it, first from the larger
    ends and then from the smaller, until only stars are left: about log(size) rounds,
    also for long chains. No task holds the neighbours of a node.
    """
    links = materialize(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        large = materialize(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        hooked = large.join(least, "u").select(F.greatest("v", "m").alias("u"), F.col("m").alias("v")).where("u <> v")
        new = materialize(hooked.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        # done once every node has one link and no node is both hooked and hooked onto
        state = new.agg(F.count("*").alias("n"), F.count_distinct("u").alias("nodes")).first()
        discard(large)
        discard(links)
        links = new
        if state.n == state.nodes and new.join(new.select(F.col("v").alias("u")).distinct(), "u", "left_semi").isEmpty():
            break
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("label"))
    return stars.unionByName(stars.select(F.col("label").alias("node"), "label").distinct())
