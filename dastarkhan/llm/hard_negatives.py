"""Hard negatives for contrastive training: rows of another label that score somewhat below an anchor's positives.

Scores are inner products of whole numbers and exact. The vectors' remainders modulo a few small primes are multiplied as
float32 matrices, where every sum stays below 2^24, and the scores follow from their remainders.

The anchors are held against all rows in blocks: rows are dealt to groups of bounded size, every group gets all
anchors as a stream, and only each anchor's best rows of a group leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dastarkhan.llm.tables import stored

#: Moduli of the number system; together they tell scores below 2^62 apart.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
#: Components multiplied at once: with remainders of at most 125 either way, their sums stay below 2^24.
DIMENSIONS_AT_ONCE = 1024
GROUP_ROWS, ROWS_AT_ONCE, ANCHORS_AT_ONCE = 16_384, 8192, 512


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """Remainders modulo an odd ``p``, from ``-(p // 2)`` to ``p // 2``."""
    x = x % p
    return x - p * (x > p // 2)


class Vectors:
    """Whole-number vectors with their remainders as float32, made when first asked for."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.norm = float(np.sqrt((rows.astype(float) ** 2).sum(axis=1).max(initial=0)))
        self.remainders: dict[int, np.ndarray] = {}

    def modulo(self, p: int) -> np.ndarray:
        if p not in self.remainders:
            self.remainders[p] = _centred(self.rows, p).astype(np.float32)
        return self.remainders[p]


def quantised(vectors: list[np.ndarray], scale: float, width: int) -> np.ndarray:
    """``floor(scale * x)`` of every component; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    out = np.floor(out * scale)
    if np.abs(out).max(initial=0) >= 2**62:
        raise ValueError("a vector's components are too large for 64-bit scores")
    return out.astype(np.int64)


def scores(a: Vectors, b: Vectors) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``."""
    most = a.norm * b.norm * (1 + 1e-9) + 1
    if most >= 2**62:
        raise ValueError("scores exceed 62 bits")
    total, product = np.zeros((len(a.rows), len(b.rows)), np.int64), 1
    for p in PRIMES:
        left, right = a.modulo(p), b.modulo(p)
        found = np.zeros_like(total)
        for at in range(0, left.shape[1], DIMENSIONS_AT_ONCE):
            part = slice(at, at + DIMENSIONS_AT_ONCE)
            found += (left[:, part] @ right[:, part].T).astype(np.int64)
        # The next digit of the score in the mixed base of the primes, centred like the remainders.
        total += _centred((found - total) % p * pow(product, -1, p), p) * product
        product *= p
        if product > 2 * most:
            return total
    raise AssertionError("the primes cover all scores below 2^62")


def best(values: np.ndarray, allowed: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the first ``count`` allowed cells of every row: higher values first, ties by smaller id."""
    if values.shape[1] > count:
        held = np.where(allowed, values, np.iinfo(np.int64).min)
        least = np.partition(held, -count, axis=1)[:, -count]
        allowed = allowed & (values >= least[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -values[row, column], row))
    row, column = row[order], column[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[keep], column[keep]


def _search(points: DataFrame, anchors: DataFrame, groups: int, scale: float, pick: Callable[..., Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``pick`` on every block of anchors with every block of rows.

    ``pick(anchors, rows, scores)`` gets frames with ``vec_id, label`` and, for anchors, ``known``.
    """
    rows = points.select(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"), F.lit(0).alias("kind"), "vec_id", "label", "vector", F.lit(None).cast("array<bigint>").alias("known"))
    every = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    asked = anchors.select(every, F.lit(1).alias("kind"), "vec_id", "label", "vector", "known")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, held, blocks, width = None, [], [], 0
        for frame in frames:
            for (number, kind), part in frame.groupby(["group", "kind"], sort=True):
                if number != group:
                    group, held, blocks = number, [], []
                if kind == 0:
                    held.append(part)
                    continue
                if held:
                    own = pd.concat(held, ignore_index=True)
                    width = int(own["vector"].map(len).max())
                    cuts = [own.iloc[at : at + ROWS_AT_ONCE].reset_index(drop=True) for at in range(0, len(own), ROWS_AT_ONCE)]
                    blocks, held = [(c, Vectors(quantised(c["vector"].tolist(), scale, width))) for c in cuts], []
                for at in range(0, len(part) if blocks else 0, ANCHORS_AT_ONCE):
                    some = part.iloc[at : at + ANCHORS_AT_ONCE].reset_index(drop=True)
                    # Components beyond the rows' width meet only zeros.
                    left = Vectors(quantised([v[:width] for v in some["vector"]], scale, width))
                    for own, right in blocks:
                        yield pick(some, own, scores(left, right))

    together = rows.union(asked).repartition(groups, "group").sortWithinPartitions("group", "kind")
    return together.mapInPandas(run, schema)


def _first(df: DataFrame, keys: list[str], score: str, row_id: str, count: int, rank: str) -> DataFrame:
    """The first ``count`` rows of every key, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return df.withColumn(rank, F.row_number().over(order)).filter(F.col(rank) <= count)


def _finite(vector: str) -> Column:
    return F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))


def hard_negatives(
    points: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: float = 256.0
) -> DataFrame:
    """Negatives for every anchor and each of its positives.

    ``points`` has ``vec_id, embedding, label``. Anchors are the rows whose ``vec_id`` is divisible by ``anchor_every``; a
    score is the inner product of two vectors of ``floor(scale * x)``. An anchor's positives are the ``positives`` other rows of
    its label with the highest scores. For each of them, the result has up to ``negatives`` rows of other labels, those with the highest
    scores from ``least`` to ``most`` percent of the positive's: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Ties go by smaller id.

    Rows without an id, label or vector, or with a component that is NULL or not finite, take no part. Shorter vectors end in zeros. Of anchors
    with one id, one is asked; other rows that repeat an id each count. Scores of 2^62 or more are an error. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>").alias("vector")
    whole = points.filter("vec_id is not null and label is not null and embedding is not null").filter(_finite("embedding"))
    rows = stored(whole.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vector), "vectors")
    groups = max(1, -(-rows.count() // GROUP_ROWS))
    first = F.min(F.struct("label", "vector")).alias("row")
    anchors = rows.filter(F.col("vec_id") % anchor_every == 0).groupBy("vec_id").agg(first).select("vec_id", "row.*")

    def nearest(some: pd.DataFrame, own: pd.DataFrame, found: np.ndarray) -> pd.DataFrame:
        ids, asked = own["vec_id"].to_numpy(), some["vec_id"].to_numpy()
        alike = (some["label"].to_numpy()[:, None] == own["label"].to_numpy()) & (asked[:, None] != ids)
        a, b = best(found, alike, ids, positives)
        return pd.DataFrame({"anchor_id": asked[a], "positive_id": ids[b], "positive_score": found[a, b]})

    near = _search(rows, anchors.withColumn("known", F.array().cast("array<bigint>")), groups, scale, nearest, "anchor_id long, positive_id long, positive_score long")
    near = stored(_first(near, ["anchor_id"], "positive_score", "positive_id", positives, "place"), "positives")

    def below(some: pd.DataFrame, own: pd.DataFrame, found: np.ndarray) -> pd.DataFrame:
        ids, asked = own["vec_id"].to_numpy(), some["vec_id"].to_numpy()
        other = some["label"].to_numpy()[:, None] != own["label"].to_numpy()
        out = []
        for place in range(positives):
            has = np.array([len(k) > place for k in some["known"]])
            score = np.array([k[place] if len(k) > place else 0 for k in some["known"]], np.int64)[:, None]
            low, high = -(-score * least // 100), score * most // 100
            a, b = best(found, other & has[:, None] & (found >= low) & (found <= high), ids, negatives)
            out.append(pd.DataFrame({"anchor_id": asked[a], "place": place + 1, "negative_id": ids[b], "negative_score": found[a, b]}))
        return pd.concat(out)

    scored = F.transform(F.sort_array(F.collect_list(F.struct("place", "positive_score"))), lambda x: x["positive_score"])
    known = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(scored.alias("known"))
    found = _search(rows, anchors.join(known, "vec_id"), groups, scale, below, "anchor_id long, place int, negative_id long, negative_score long")
    found = _first(found, ["anchor_id", "place"], "negative_score", "negative_id", negatives, "rank")
    return found.join(near, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
