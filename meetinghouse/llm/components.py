"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meetinghouse.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node
    in ``links`` (columns ``a`` and ``b``, bigint).

    Links are turned into stars around ever smaller nodes: each round joins the
    larger neighbours of a node to its smallest one, then the smaller ones.  No
    neighbourhood is gathered in one place, and each round is written once.
    """
    edges = stored(links.filter("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while (now := fingerprint(edges)) != state:
        state = now
        both = edges.union(edges.select("b", "a"))
        near = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.filter("b > a").join(near, "a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", "m")))
        edges = stored(small.distinct(), "links")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())


def fingerprint(edges: DataFrame) -> tuple:
    """Count and checksum of a set of links: equal sets have equal ones."""
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 32))).first())
