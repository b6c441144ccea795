"""Quality rules on repetition within a text, from a suffix array over its words.

Suffixes are sorted by doubling: their order by one word gives that by two, four, eight words
and so on, for many texts at once and only where suffixes are still tied. Neighbours in the final
order share their longest common prefix, which is the longest passage at that place that occurs
again. The union of these spans is the part of a text that is repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dastarkhan.llm.tables import texts_by_id
from dastarkhan.llm.words import mix, word_hashes

#: Shortest passage, in words, that counts as repeated.
LEAST_REPEAT = 8
#: A text fails when more than this part of its words, or one passage of more than so many words, is repeated.
MOST_REPEATED, LONGEST_REPEAT = 0.4, 200
LEAST_WORDS = 50
TEXTS_AT_ONCE = 400
_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1


def _starts(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the index at which each key's run begins."""
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def repeated_passages(words: np.ndarray) -> np.ndarray:
    """At every word, the length of the longest passage from there that occurs again."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    rank = np.empty(n, np.int32)
    rank[order] = _starts(words[order])
    levels = []
    tied = order[np.bincount(rank, minlength=n)[rank[order]] > 1]
    while len(tied):
        width = 1 << len(levels)
        levels.append(rank)
        after = np.where(tied + width < n, rank[np.minimum(tied + width, n - 1)], -1)
        keys = rank[tied].astype(np.int64) * (n + 1) + after + 1
        by_key = np.argsort(keys, kind="stable")
        tied, keys = tied[by_key], keys[by_key]
        starts = _starts(keys)
        rank = rank.copy()
        rank[tied] += (starts - _starts(keys // (n + 1))).astype(np.int32)
        tied = tied[np.bincount(starts, minlength=len(starts))[starts] > 1]
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    common = np.zeros(n + 1, np.int64)
    left, right = suffixes[:-1], suffixes[1:]
    pairs = np.flatnonzero(words[left] == words[right])
    i, j = left[pairs], right[pairs]
    shared = np.zeros(len(pairs), np.int64)
    for level in reversed(range(len(levels))):
        inside = np.maximum(i, j) + shared < n
        a, b = np.minimum(i + shared, n - 1), np.minimum(j + shared, n - 1)
        shared += (inside & (levels[level][a] == levels[level][b])).astype(np.int64) << level
    common[pairs + 1] = shared
    longest = np.empty(n, np.int64)
    longest[suffixes] = np.maximum(common[:-1], common[1:])
    return longest


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a span."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def measure(texts: list[str | None]) -> pd.DataFrame:
    """Word, symbol and repetition counts of each text."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
    lengths = np.array([len(r) + 1 for r in raw])
    bounds = np.cumsum(lengths) - lengths
    words, starts, ends = word_hashes(data, cased=True)
    text = np.searchsorted(bounds, starts, "right") - 1
    n = len(texts)
    n_words = np.bincount(text, minlength=n)
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    out = pd.DataFrame({"n_words": n_words, "word_chars": np.bincount(text, chars[ends] - chars[starts], n).astype(np.int64)})
    out["n_symbols"] = np.add.reduceat(_SYMBOLS[data], bounds)
    lines = [[line for line in (t or "").split("\n") if line.strip(" \t\n\v\f\r")] for t in texts]
    out["n_dup_lines"] = [len(found) - len(set(found)) for found in lines]
    out["n_repeat_words"] = out["n_repeated"] = out["longest_repeat"] = 0
    if not len(words):
        return out
    words = mix(words + mix(text.astype(np.uint64) + np.uint64(1)))

    windows = np.flatnonzero(text[2:] == text[:-2])
    triples = mix(mix(words[windows]) + mix(words[windows + 1] + np.uint64(1)) * np.uint64(3) + words[windows + 2])
    _, place, count = np.unique(triples, return_inverse=True, return_counts=True)
    again = windows[count[place] > 1]
    out["n_repeat_words"] = np.bincount(text[_covered(again, np.full(len(again), 3), len(words))], minlength=n)

    longest = repeated_passages(words)
    long = np.flatnonzero(longest >= LEAST_REPEAT)
    out["n_repeated"] = np.bincount(text[_covered(long, longest[long], len(words))], minlength=n)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, text[long], longest[long])
    out["longest_repeat"] = most
    return out


def check_quality(documents: DataFrame) -> DataFrame:
    """Repetition figures of every text and whether it passes.

    ``base_failed`` marks texts under 50 words and those with more than half their words in repeated
    three-word windows. ``kept`` also asks that repeated passages of at least eight words cover at most
    ``MOST_REPEATED`` of the words (``n_repeated``) and that none is longer than ``LONGEST_REPEAT``
    (``longest_repeat``). NULL texts have no words and fail. Rows are judged one by one, so repeated rows and
    missing ids change nothing; other columns are ignored.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_repeated", "longest_repeat"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                part = frame.iloc[at : at + TEXTS_AT_ONCE]
                found = measure(part["text"].tolist())
                found.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield found

    measured = texts_by_id(documents).mapInPandas(run, "doc_id string, " + ", ".join(f"{c} long" for c in counts))
    measured = measured.withColumn("doc_id", F.col("doc_id").cast("long"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fits = (F.col("n_repeated") <= MOST_REPEATED * F.col("n_words")) & (F.col("longest_repeat") <= LONGEST_REPEAT)
    return measured.select("*", failed.alias("base_failed"), (~failed & fits).alias("kept"))
