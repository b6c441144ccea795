"""Mixing sources to target weights by hash-seeded Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dastarkhan.llm.tables import shuffle_partitions, stored

#: Copies that the unrolled inverse distribution covers per draw; higher rates are sums of several draws.
RATE_PER_DRAW = 4.0
_TERMS = 24


def source_rates(documents: DataFrame, source: str = "source", flatten: float = 0.7) -> DataFrame:
    """``source, rate``: how often a document of each source is to be repeated on average.

    A source's target weight is its number of characters raised to ``flatten``, so small
    sources gain and large ones lose; the corpus as a whole keeps its size.
    """
    size = F.sum(F.coalesce(F.length("text"), F.lit(0))) + F.count("*")
    sizes = stored(documents.groupBy(F.col(source).alias("source")).agg(size.alias("size")), "source-sizes")
    total = sizes.agg(F.sum("size").alias("size"), F.sum(F.pow("size", F.lit(flatten))).alias("weight")).first()
    if not total["size"]:
        return sizes.select("source", F.lit(1.0).alias("rate"))
    rate = F.pow("size", F.lit(flatten)) / total["weight"] * total["size"] / F.col("size")
    return sizes.select("source", rate.alias("rate"))


def _uniform(seed: int, draw: Column, *key: str) -> Column:
    """A number in (0, 1) that the key alone decides."""
    return (F.shiftrightunsigned(F.xxhash64(*key, F.lit(seed), draw), 11) + F.lit(0.5)) / F.lit(float(2**53))


def _poisson(mean: Column, u: Column) -> Column:
    """The inverse distribution function at ``u``: the number of cumulated probabilities that ``u`` exceeds."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("cumulated"), F.lit(0).alias("count"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(
            p.alias("p"), (state["cumulated"] + p).alias("cumulated"), (state["count"] + (u > state["cumulated"]).cast("int")).alias("count")
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, add, lambda state: state["count"])


def mix_sources(documents: DataFrame, rates: DataFrame, source: str = "source", seed: int = 1) -> DataFrame:
    """``documents`` with every row repeated a Poisson-distributed number of times, in random order.

    ``rates`` (source, rate) holds the mean number of repetitions; a source without a rate
    has none of its rows left, and a NULL source matches a NULL rate row. The draw depends on the
    row's ``doc_id`` and text and the seed alone, so a rerun gives the same mix, and exact copies
    under one id are drawn alike. The result adds ``copy``, from 0, in
    place of an input column of that name.
    """
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("id"), F.col(source).alias("source"))
    rates = rates.select(F.col("source").alias("wanted"), F.col("rate").cast("double").alias("rate"))
    drawn = rows.join(rates, F.col("source").eqNullSafe(F.col("wanted")))
    draws = F.greatest(F.ceil(F.col("rate") / RATE_PER_DRAW).cast("int"), F.lit(1))
    counts = F.transform(F.sequence(F.lit(1), draws), lambda k: _poisson(F.col("rate") / draws, _uniform(seed, k, "id")))
    repeats = F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    copies = drawn.withColumn("repeats", repeats).filter("repeats > 0")
    copies = copies.select("row", F.explode(F.sequence(F.lit(0), F.col("repeats") - 1)).alias("copy"), F.xxhash64("id", "copy", F.lit(seed)).alias("place"))
    mixed = copies.repartition(shuffle_partitions(documents.sparkSession), "place").sortWithinPartitions("place")
    return mixed.select(*[F.col("row")[c].alias(c) for c in documents.columns if c.lower() != "copy"], "copy")
