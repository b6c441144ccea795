"""Connected components of a table of links, without gathering links on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dastarkhan.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (a, b); a component is named by its smallest id.

    Alternates two steps until every component is a star: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours and itself. Each
    step is an aggregation and a join, and the trees flatten in a logarithmic
    number of steps. Components of one node do not occur in ``links`` and get no row.
    """
    edges = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links"
    )
    while not _flat(edges):
        both = edges.union(edges.select("lo", "hi")).toDF("v", "u")
        least = both.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("m"))
        edges = both.filter("u > v").join(least, "v").select(F.col("u").alias("hi"), F.col("m").alias("lo")).distinct()
        least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
        ends = F.explode(F.array("hi", "lo")).alias("hi")
        edges = stored(edges.join(least, "hi").select(ends, F.col("m").alias("lo")).filter("hi <> lo").distinct(), "links")
    members = edges.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    return members.union(edges.select("lo", "lo").distinct())


def _flat(edges: DataFrame) -> bool:
    """True when every component is a star: no node has two smaller neighbours, or smaller and larger ones."""
    ends = edges.select(F.col("hi").alias("v"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("lo", F.lit(0), F.lit(1)))
    return ends.groupBy("v").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1").isEmpty()
