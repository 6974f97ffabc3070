"""Connected components of a table of links, found with joins and grouping only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Give every link (a, b) the smallest b of its a."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a")


def _settled(links: DataFrame) -> bool:
    """Whether every node points to one other node at most, and those point nowhere."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out")).union(
        links.select("b", F.lit(0)).distinct())
    crossed = ends.groupBy("node").agg(F.count("*").alias("n"), F.sum("out").alias("out")).where("n > 1 and out > 0")
    return crossed.isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component_id) for all nodes of ``links`` (a, b); the id is the smallest node of the component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then every node and its smaller
    neighbours point to the smallest of them. Rounds grow with the logarithm
    of the number of nodes, not with the length of chains.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct())
    while not _settled(links):
        both = links.union(links.select("b", "a"))
        large = (_lowest(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        small = _lowest(large)
        links = stored(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(small.select("a", "low")).where("a <> b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
        links.select("b", "b").distinct())
