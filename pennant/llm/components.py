"""Connected components of a link table by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.session import materialize


def _nearest(links: DataFrame) -> DataFrame:
    """Each ``a`` with the smallest ``b`` it is linked to; counted partly before the shuffle."""
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    joined = both.join(_nearest(both), F.col("a") == F.col("node")).where(F.col("b") > F.col("a"))
    return joined.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = _nearest(links)
    joined = links.join(least, F.col("a") == F.col("node")).where(F.col("b") > F.col("least"))
    return (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("node", "least")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``) that is not its component's root.

    The root is the component's smallest node.  Links without an end or to itself are ignored.
    Rounds end when no link changes, which takes a number of them that grows with the
    logarithm of the number of nodes.
    """
    stars = materialize(links.where(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("b", "a"))).first())
        if now == state or now[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        stars = materialize(_small_star(_large_star(stars)))
