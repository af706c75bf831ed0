"""Connected components of a graph of links, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``: the smallest node it is linked to.

    Links are turned into stars. Each round hangs a node's larger neighbours, then its smaller
    ones, on the smallest node it knows, so the rounds grow with the logarithm of a
    component's length. Rounds are checkpointed; only whether one changed anything is counted.
    """
    down = lambda df: df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = down(links.select("a", "b")).checkpoint()
    while True:
        known = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = known.groupBy("a").agg(F.least(F.min("b"), "a").alias("root"))
        larger = known.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        first = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(first, "a").select("b", "root").unionByName(first.select(F.col("a").alias("b"), "root"))
        after = down(smaller.select(F.col("b").alias("a"), F.col("root").alias("b"))).checkpoint()
        # Done when every node hangs on one root, and no root hangs on another node.
        hanging = after.groupBy("a").count()
        if hanging.where("count > 1").isEmpty() and after.join(hanging.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        stars = after
