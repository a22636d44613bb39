"""Connected components of a large graph, by joins that shrink every component to a star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sinks.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``links`` (a, b) but the roots.

    In turn, each node's larger neighbours and then its smaller ones are moved
    to its smallest neighbour, until nothing moves. That takes about as many
    rounds as the logarithm of the longest path. Each round's links are stored
    in the shared folder. A node's neighbours never have to meet in one task:
    only their minimum does, most of it computed before the shuffle.
    """
    stars, turn, before = scratch.save(_down(links).distinct(), "links_0"), 0, None
    while (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before, turn = now, turn + 1
        stars = scratch.save(_small_star(_large_star(stars)), f"links_{turn}")
        scratch.drop(f"links_{turn - 1}")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _down(links: DataFrame) -> DataFrame:
    """Each link from its larger to its smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest among the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()
