"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is joined to, for every node in ``links``.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and loops do not matter.
    Each pass ties the larger neighbours of every node to its smallest one, then does the same
    with the smaller neighbours, until only stars around the smallest nodes are left. Every pass
    is written out, and only a count and a checksum reach the driver. Minima are taken before
    the shuffle, and the joins may be split, so a node with very many links is no bottleneck."""
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = materialize(links.where("a <> b").select(low.alias("a"), high.alias("b")).distinct())
    mark = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == mark:
            break
        mark = tuple(found)
        # Larger neighbours of a node go to the smallest of its neighbours and itself.
        least = links.groupBy("b").agg(F.min("a").alias("least")).withColumnRenamed("b", "a")
        links = materialize(links.join(least, "a", "left").select(F.coalesce("least", "a").alias("a"), "b"))
        # Of the smaller neighbours of b, all but the smallest are tied to that one, and so is b.
        least = links.groupBy("b").agg(F.min("a").alias("least"))
        moved = links.join(least, "b").select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        links = materialize(moved.where("a <> b").distinct())
    stars = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.union(links.select("a", "a").distinct())
