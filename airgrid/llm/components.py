"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.llm.tables import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """`id` and `component`, the smallest id it is connected to, of every node that is not that smallest id.

    `edges` has two id columns, `a` and `b`; loops and repeated edges do not matter.
    Alternates two steps until nothing changes: link a node's larger neighbours to
    the smallest one, then its smaller neighbours. Every step keeps at most as many
    edges as there were, in the end one for each node, and no step gathers a node's
    neighbours in one place."""
    links = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a <> b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        up = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = stage(down.filter("a <> b").distinct(), "links")
