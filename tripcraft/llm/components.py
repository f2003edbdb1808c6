"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.session import materialized


def _towards_least(links: DataFrame) -> DataFrame:
    """One round: link the larger neighbours of each node to the least of its neighbourhood, then the smaller ones."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return small.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that links lead to, for every node with a link to another one.

    ``links`` has two columns of integers. Groups of any size are fine: a node
    with very many neighbours is only ever aggregated, never collected. The
    number of rounds grows with the logarithm of the longest path.
    """
    a, b = links.columns
    links = materialized(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        state, links = now, materialized(_towards_least(links))
