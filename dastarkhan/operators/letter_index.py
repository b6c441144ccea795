"""Substring searches for many terms at once, by an index of letter groups.

A text can only hold a term if it holds every three letters in a row that the term has. So each term is looked up by
the rarest of its letter groups, an equality join, and only the texts found that way are compared with it.
Shorter terms are looked up by two letters or one. Terms may hold the wildcards ``%`` and ``_``; a term with nothing else meets
every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dastarkhan.session import materialize

SIZES = (3, 2, 1)


def letter_groups(text: Column, size: int) -> Column:
    """Every ``size`` letters in a row."""
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1))
    return F.coalesce(F.transform(starts, lambda i: F.substring(text, i, F.lit(size))), F.array().cast("array<string>"))


def text_keys(*texts: Column) -> Column:
    """Keys under which a row with these texts is found; ``""`` finds every row."""
    # As lambda variables the texts are computed once, not for every letter.
    groups = F.transform(F.array_compact(F.array(*texts)), lambda text: F.concat(*[letter_groups(text, size) for size in SIZES]))
    return F.array_distinct(F.concat(F.array(F.lit("")), F.flatten(groups)))


def term_keys(term: Column) -> Column:
    """Keys that every text with the term has: its letter groups of the greatest size that it has."""
    runs = F.split(term, "[%_]")
    groups = [F.array_distinct(F.flatten(F.transform(runs, lambda run: letter_groups(run, size)))) for size in SIZES]
    return F.coalesce(*[F.when(F.size(g) > 0, g) for g in groups], F.array(F.lit("")))


def lookup(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """``term_id, text_id`` of all pairs that may match, from ``terms`` (term_id, keys) and ``texts`` (text_id, keys)."""
    wanted = terms.select("term_id", F.explode("keys").alias("key"))
    # An outer explode, since Spark would guard a plain one with a filter that computes all keys again.
    index = texts.select("text_id", F.explode_outer("keys").alias("key")).join(wanted.select("key").distinct(), "key", "left_semi")
    index = materialize(index, "letter-index")
    counted = wanted.join(index.groupBy("key").agg(F.count("*").alias("n")), "key", "left")
    rarest = counted.groupBy("term_id").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key")).alias("best"))
    return index.join(rarest.select("term_id", F.col("best.key").alias("key")), "key").select("term_id", "text_id")
