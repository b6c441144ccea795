"""Packing documents into fixed-length training sequences by patterns of a few lengths.

Only the histogram of lengths decides the packing, so it is planned once for any number
of documents:

1. Lengths are grouped into levels. Every pattern of two to four levels that fills a
   sequence is a column, and non-negative least squares finds how often to repeat
   each pattern so that together they use up the histogram.
2. The counts are rounded and filled with exact lengths, the last one chosen to fit the space.
3. What remains is packed longest first into the tightest space left, whole runs
   of equal lengths and equal spaces at a time.

A document's place follows from its length and its rank among documents of that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dastarkhan.llm.tables import stored
from dastarkhan.llm.tokens import blocks, encoder, id_bytes

LEVELS = 128
#: Weight of the shortest level in the fit; short documents fill gaps easily, so missing them costs little.
SHORT_WEIGHT = 0.1


def patterns(levels: int = LEVELS) -> np.ndarray:
    """Every way to fill ``levels`` with two to four parts, as a row of counts per part size."""
    rows = []
    for a in range(1, levels):
        for b in range(a, levels - a + 1):
            if a + b == levels:
                rows.append((a, b, 0, 0))
                break
            for c in range(b, levels - a - b + 1):
                d = levels - a - b - c
                if d == 0:
                    rows.append((a, b, c, 0))
                elif d >= c:
                    rows.append((a, b, c, d))
    out = np.zeros((len(rows), levels + 1))
    parts = np.array(rows)
    for k in range(4):
        np.add.at(out, (np.arange(len(rows)), parts[:, k]), 1)
    return out[:, 1:]


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by growing and shrinking the set of positive entries."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    for _ in range(4 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[active] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            columns = np.flatnonzero(active)
            trial = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            if (trial > 1e-12).all():
                x[columns] = trial
                break
            now = x[columns]
            low = trial <= 1e-12
            step = np.min(now[low] / np.maximum(now[low] - trial[low], 1e-300))
            now = now + step * (trial - now)
            now[low & (now <= 1e-9)] = 0
            if step == 0:
                now[low] = 0
            x[columns] = now
            active[columns[now <= 0]] = False
            if not active.any():
                break
    return x


def plan(histogram: dict[int, int], size: int) -> pd.DataFrame:
    """Where documents go: ``length, rank, count, sequence, offset``.

    Of the documents of ``length``, those ranked from ``rank`` on, ``count`` of them, open at
    ``offset`` in the sequences from ``sequence`` on, one each.
    """
    left = {n: int(c) for n, c in histogram.items() if c > 0}
    taken: dict[int, int] = defaultdict(int)
    rows: list[tuple[int, int, int, int, int]] = []
    spaces: dict[int, list[tuple[int, int]]] = defaultdict(list)
    order: list[int] = []
    sequences = 0

    def place(length: int, count: int, sequence: int, space: int) -> None:
        rows.append((length, taken[length], count, sequence, size - space))
        taken[length] += count
        left[length] -= count

    def keep(space: int, sequence: int, count: int) -> None:
        if space:
            if not spaces[space]:
                insort(order, space)
            spaces[space].append((sequence, count))

    step = max(1, -(-size // LEVELS))
    wanted = np.zeros(LEVELS)
    for length, count in left.items():
        wanted[-(-length // step) - 1] += count
    shapes = patterns()
    weight = np.maximum(SHORT_WEIGHT, np.minimum(1.0, np.arange(1, LEVELS + 1) * 4 / LEVELS))
    repeats = least_squares((shapes * weight).T, wanted * weight)
    there = sorted(left)

    def longest(most: int, chosen: list[int]) -> int | None:
        """The longest length up to ``most`` that has a document beyond those already chosen."""
        at = bisect_left(there, most + 1) - 1
        while at >= 0 and left[there[at]] <= chosen.count(there[at]):
            if not left[there[at]]:
                there.pop(at)
            at -= 1
        return there[at] if at >= 0 else None

    for k in np.argsort(-repeats, kind="stable"):
        count = round(repeats[k])
        parts = np.repeat(np.arange(1, LEVELS + 1), shapes[k].astype(int))[::-1].tolist()
        while count > 0:
            # All parts but the last take a length of their level; the last one takes what fits best.
            chosen: list[int] = []
            for p in [*parts[:-1], None]:
                length = longest(p * step if p else size - sum(chosen), chosen)
                if length is None or p and length <= (p - 1) * step:
                    break
                chosen.append(length)
            if len(chosen) < len(parts) or sum(chosen) < size - step:
                break
            run, space = min(count, *(left[n] // chosen.count(n) for n in chosen)), size
            for n in chosen:
                place(n, run, sequences, space)
                space -= n
            keep(space, sequences, run)
            sequences += run
            count -= run

    for length in sorted(left, reverse=True):
        while left[length]:
            at = bisect_left(order, length)
            if at == len(order):
                opened = -(-left[length] // (size // length))
                keep(size, sequences, opened)
                sequences += opened
                continue
            space = order[at]
            sequence, count = spaces[space].pop()
            used = min(count, left[length])
            if used < count:
                spaces[space].append((sequence + used, count - used))
            if not spaces[space]:
                order.pop(at)
            place(length, used, sequence, space)
            keep(space - length, sequence, used)
    return pd.DataFrame(rows, columns=["length", "rank", "count", "sequence", "offset"])


def _pieces(documents: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Tokenized pieces with the writing task and the piece's rank among that task's pieces of its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        task = TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for block in blocks(batches):
            ids, ends = encode(block.column("text"), end_id)
            tokens = np.diff(ends, prepend=0)
            pieces = -(-tokens // size)
            owner = np.repeat(np.arange(len(tokens)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(size, tokens[owner] - piece * size)
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=size + 1)
            nth = np.empty_like(length)
            nth[order] = np.arange(len(length)) + np.repeat(seen - np.cumsum(counts) + counts, counts)
            seen += counts
            columns = {
                "doc_id": block.column("doc_id").take(pa.array(owner)),
                "piece": piece.astype(np.int32),
                "start": piece * size,
                "length": length.astype(np.int32),
                "ids": id_bytes(ids, np.cumsum(length)),
                "task": np.full(len(owner), task, np.int32),
                "nth": nth,
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length int, ids binary, task int, nth long")


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's tokens and ``end_id``, placed in as few sequences of ``size`` tokens as the plan finds.

    One row per piece: ``doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit),
    ``sequence_id, offset``. Documents longer than a sequence are cut into full pieces and a rest.
    NULL and empty texts are a lone end id. Every row is packed, so repeated rows and missing ids
    get places of their own; other columns are ignored. An empty table gives no rows.
    """
    pieces = stored(_pieces(documents, tokenizer, size, end_id), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("count"))
    by_task = stored(by_task, "piece-counts")
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    planned = plan(histogram, size).sort_values(["length", "rank"])
    sent = documents.sparkSession.sparkContext.broadcast({n: g.to_numpy() for n, g in planned.groupby("length")})

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for length, task, count, before in zip(frame["length"], frame["task"], frame["count"], frame["before"]):
                rows = sent.value[length]
                first = int(np.searchsorted(rows[:, 1], before, "right")) - 1
                last = int(np.searchsorted(rows[:, 1], before + count, "left"))
                cut = rows[first:last]
                runs = [{"nth": int(r[1] - before), "sequence": int(r[3]), "offset": int(r[4])} for r in cut]
                found.append((length, task, runs))
            yield pd.DataFrame(found, columns=["length", "task", "runs"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_task.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    runs = ranked.mapInPandas(places, "length int, task int, runs array<struct<nth: long, sequence: long, offset: long>>")
    # The places grow with the corpus, so they are never broadcast.
    placed = pieces.join(runs.hint("merge"), ["length", "task"]).withColumn(
        "run", F.element_at(F.filter("runs", lambda r: r["nth"] <= F.col("nth")), -1)
    )
    sequence = F.col("run.sequence") + F.col("nth") - F.col("run.nth")
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", sequence.alias("sequence_id"), F.col("run.offset").alias("offset"))
