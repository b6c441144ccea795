"""Removal of passages that a document shares with an earlier one, found by the hashes of lines in a row.

A passage is long enough to go at ``LEAST_WORDS`` words. So every line of a long shared passage lies in a
shared run of lines that just reaches this length, counted from its first line on or from its last line
back. Each run is looked up by its hash, and the first document that has it keeps it. The work grows with the
number of lines, however many documents share them, and lines that occur often or in another order
are found like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dastarkhan.llm.tables import stored
from dastarkhan.llm.words import mix

#: Words that a shared passage must have to be removed.
LEAST_WORDS = 40

#: What the pattern \\s matches.
_BLANKS = " \t\n\x0b\f\r"

_RUNS = "array<struct<key: bigint, first: int, last: int>>"


def shortest_runs(words: np.ndarray, sizes: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and end of every run that reaches ``least_words`` but would not without its last, or its first, line.

    ``words`` are the words of each line, at least one, and ``sizes`` the lines of each text. No run crosses texts.
    """
    total = np.concatenate(([0], np.cumsum(words)))
    text_end = np.repeat(np.cumsum(sizes), sizes)
    text_start = text_end - np.repeat(sizes, sizes)
    line = np.arange(len(words))
    end = np.searchsorted(total, total[:-1] + least_words)
    start = np.searchsorted(total, total[1:] - least_words, "right") - 1
    forward = end <= text_end
    # A run that is shortest from both sides counts once.
    backward = (start >= text_start) & (end[start] != line + 1)
    return np.concatenate((line[forward], start[backward])), np.concatenate((end[forward], line[backward] + 1))


def run_hashes(keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for the line hashes ``keys`` of each run, in their order."""
    total = np.zeros(len(start), np.uint64)
    left, at = np.arange(len(start)), start
    while len(left):
        total[left] = mix(total[left] + keys[at])
        more = at + 1 < end[left]
        left, at = left[more], at[more] + 1
    return total


def _runs(lines: Column, least_words: int) -> Column:
    """Hash, first and last line number of every shortest run of a text's lines."""

    def find(texts: pa.Array) -> pa.Array:
        sizes = texts.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        flat = texts.flatten()
        number, key, words = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("number", "key", "words"))
        start, end = shortest_runs(words, sizes, least_words)
        order = np.argsort(start, kind="stable")
        start, end = start[order], end[order]
        found = [pa.array(run_hashes(key.view(np.uint64), start, end).view(np.int64)), pa.array(number[start]), pa.array(number[end - 1])]
        offsets = np.searchsorted(start, np.concatenate(([0], np.cumsum(sizes)))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(found, ["key", "first", "last"]))

    return F.arrow_udf(find, _RUNS)(lines)


def _lines(text: str) -> Column:
    """Every line with a word: its number in the text, its hash and words."""
    numbered = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("number"), line.alias("line")))
    return F.transform(
        F.filter(numbered, lambda x: x["line"].rlike(r"\S")),
        lambda x: F.struct(x["number"].alias("number"), F.xxhash64(x["line"]).alias("key"), F.regexp_count(x["line"], F.lit(r"\S+")).alias("words")),
    )


def _without(text: Column, spans: Column) -> Column:
    """What is left of a text without the lines of ``spans``, and the numbers of those lines; blank lines stay."""

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        first, last = (spans.values.field(name).to_numpy() for name in ("first", "last"))
        ends = spans.offsets.to_numpy()
        rest, gone = [], []
        for i, text in enumerate(texts.to_pylist()):
            if text is None:
                rest.append(None)
                gone.append([])
                continue
            lines = text.split("\n")
            own = slice(ends[i], ends[i + 1])
            opened = np.bincount(first[own], minlength=len(lines) + 1) - np.bincount(last[own] + 1, minlength=len(lines) + 1)
            out = [covered and bool(line.strip(_BLANKS)) for line, covered in zip(lines, np.cumsum(opened) > 0)]
            rest.append("\n".join(line for line, is_out in zip(lines, out) if not is_out))
            gone.append(np.flatnonzero(out))
        found = [pa.array(rest, pa.string()), pa.array(gone, pa.list_(pa.int32()))]
        return pa.StructArray.from_arrays(found, ["text", "removed_lines"])

    return F.arrow_udf(cut, "struct<text: string, removed_lines: array<int>>")(text, spans)


def remove_shared_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents`` without the passages of whole lines that an earlier document has too.

    Earlier means a smaller ``doc_id``; rows without one come first, and rows that share one stand in
    the order of their texts' hashes. Identical rows with one id are one document and are treated alike. The first
    document with a line always keeps it. Passages under ``least_words`` words stay, so common short lines do no
    harm; lines without a word do not count and stay. Adds ``removed_lines``, the numbers of the lines taken out, in
    place of an input column of that name. A text of shared passages alone becomes empty; NULL texts stay NULL.
    """
    doc = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text"))
    texts = documents.filter("text is not null").select(doc.alias("doc"), _lines("text").alias("lines"))
    runs = stored(texts.select("doc", F.explode(_runs(F.col("lines"), least_words)).alias("run")).select("doc", "run.*"), "runs")
    first = runs.groupBy("key").agg(F.min("doc").alias("holder"), F.max("doc").alias("other")).filter("holder < other").drop("other")
    shared = runs.join(first, "key").filter("holder < doc")
    spans = shared.groupBy(F.col("doc").alias("known")).agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    names = [c for c in documents.columns if c.lower() != "removed_lines"]
    rows = documents.select(F.struct(*names).alias("row"), doc.alias("own"))
    rows = rows.join(spans, F.col("own") == F.col("known"), "left")
    # Only texts that lose lines go to Python.
    rows = rows.withColumn("left", _without(F.when(F.col("spans").isNotNull(), F.col("row.text")), F.col("spans")))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(F.col("left.text")).alias("text")
    return rows.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in names], "left.removed_lines")
