"""Removal of long byte strings that occur more than once in a corpus, by prefix doubling in Spark.

Every position stands for the string that starts there. A string's rank, equal for equal strings only, comes from
a pair: the ranks of its first half and of its second half, one offset further on. The offsets double until the strings are as long
as the threshold. In each round Spark sorts positions by rank, and those with a rank of their own leave:

1. At 32 bytes only one position in about 85 is ranked: of all strings of 32 bytes in a string of threshold length, the
   one with the least rank. Equal long strings have the same one, so where it is unique, the long strings are too.
   Neighbouring positions whose long strings share it form a stretch.
2. What remains is cut into stretches of up to 16 positions, ranked by the string that all their long strings have in common.
3. What still remains is ranked position by position at the full length.

A stretch is also ranked as a whole. Equal ones repeat in full, and one of them speaks for the others in the next round, so
thousands of copies cost little more than two. Ranks are hashes of 64 bits, so no round needs to number them in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dastarkhan.llm.tables import stored

#: Length of the strings ranked first.
SEED_BYTES = 32
#: Positions ranked at once; the lower bits of a sampled rank hold one of them.
POSITIONS, POSITION_BITS = 1 << 19, 20
#: Positions in a stretch of the second round.
SHORT = 16

_BYTE_RANKS = np.random.Generator(np.random.PCG64(71)).integers(0, 2**64, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FINAL = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The rank of two strings in a row from their ranks."""
    out = first * _FACTOR
    out += second
    out ^= out >> _HALF
    out *= _FINAL
    return out


def ranks(data: np.ndarray, length: int, also: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Rank of the string of ``length`` bytes at every position, and of those of ``also`` bytes, a power of two."""
    whole, covered, extra = None, 0, np.zeros(0, np.uint64)
    rank, size = _BYTE_RANKS[data], 1
    while True:
        if size == also:
            extra = rank
        if length & size:
            # Shorter parts come first.
            n = len(data) - covered - size + 1
            whole = rank if whole is None else _pair(whole[:n], rank[covered : covered + n])
            covered += size
        if size * 2 > length:
            return whole, extra
        rank, size = _pair(rank[:-size], rank[size:]), size * 2


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First position, number of positions, distance to the seed, seed's rank and own rank of every stretch.

    ``data`` holds texts that end at ``ends``; no string crosses an end.
    """
    whole, seed = ranks(data, length, SEED_BYTES)
    n, width = len(whole), length - SEED_BYTES + 1
    # The least seed of each string, the first of equal ones: windows of doubling width, then two that overlap.
    least, size = (seed >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | np.arange(len(seed), dtype=np.uint64), 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    least = np.minimum(least[:n], least[width - size : width - size + n])
    at = (least & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
    sizes = np.diff(ends, prepend=0)
    inside = np.flatnonzero((np.arange(n) + length) <= np.repeat(ends, sizes)[:n])
    if not len(inside):
        return inside, inside, inside, seed[:0], seed[:0]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(inside) > 1) | (np.diff(at[inside]) != 0))))
    first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1]
    count = last - first + 1
    return first, count, at[first] - first, seed[at[first]], _pair(_pair(whole[first], whole[last]), count.astype(np.uint64))


def _pieces(texts: list[memoryview], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]]:
    """Texts joined to arrays of bounded size, their ends, and each one's number and offset; long texts come in overlapping parts."""
    held: list[memoryview] = []
    own: list[tuple[int, int]] = []
    size = 0
    for number, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), POSITIONS):
            part = text[at : at + POSITIONS + length - 1]
            if len(part) < length:
                continue
            if size and size + len(part) > POSITIONS:
                yield np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(h) for h in held]), own
                held, own, size = [], [], 0
            held.append(part)
            own.append((number, at))
            size += len(part)
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(h) for h in held]), own


def _bytes(column: pa.Array) -> list[memoryview]:
    return [memoryview(b"" if x.as_buffer() is None else x.as_buffer()) for x in column]


def _rows(batch: pa.RecordBatch, text: np.ndarray, numbers: list[np.ndarray], found: list[np.ndarray]) -> pa.RecordBatch:
    """Positions of the batch's texts with their ranks, as in ``_STRETCH``."""
    rows = [batch[name].take(pa.array(text)) for name in ("doc_id", "print")]
    rows += [pa.array(x.astype(np.int32)) for x in numbers] + [pa.array(x.view(np.int64)) for x in found]
    return pa.RecordBatch.from_arrays(rows, ["doc_id", "print", "first", "count", "ahead", "seed", "rank"])


_STRETCH = "doc_id long, print int, first int, count int, ahead int, seed long, rank long"


def _sampled(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The stretches of the first round."""
        for batch in batches:
            for data, ends, own in _pieces(_bytes(batch["data"]), length):
                first, count, ahead, seed, rank = stretches(data, ends, length)
                text = np.searchsorted(ends, first, "right")
                number, offset = np.array(own).T
                starts = np.concatenate(([0], ends[:-1]))
                yield _rows(batch, number[text], [first - starts[text] + offset[text], count, ahead], [seed, rank])

    return run


def _divided(length: int, size: int):
    """The stretches in ``wanted`` cut into ones of up to ``size`` positions, at multiples of ``size`` from their seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, wanted = _bytes(batch["data"]), batch["wanted"]
            text = np.repeat(np.arange(len(texts)), wanted.value_lengths().to_numpy(zero_copy_only=False))
            all_first, all_count, all_ahead = (wanted.flatten().field(name).to_numpy().astype(np.int64) for name in ("first", "count", "ahead"))
            step = max(1, POSITIONS // (2 * length))
            for at in range(0, len(text), step):
                own, first, count, ahead = (x[at : at + step] for x in (text, all_first, all_count, all_ahead))
                sizes = count + length - 1
                data = np.frombuffer(b"".join(texts[t][f : f + s] for t, f, s in zip(own.tolist(), first.tolist(), sizes.tolist())), np.uint8)
                whole = ranks(data, length)[0]
                each = np.repeat(np.arange(len(own)), count)
                inner = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                cell = (ahead[each] - inner) // size
                new = np.flatnonzero(np.concatenate(([True], (np.diff(cell) != 0) | (np.diff(each) != 0))))
                parts = np.diff(new, append=len(each))
                each, inner, cell = each[new], inner[new], cell[new]
                start = (np.cumsum(sizes) - sizes)[each]
                rank = seed = whole[start + inner]
                if size > 1:
                    # All long strings of a cell hold the string at its last position, also where the stretch ends earlier.
                    common = ranks(data, length - size + 1)[0]
                    seed = common[start + ahead[each] - cell * size]
                    rank = _pair(_pair(rank, whole[start + inner + parts - 1]), parts.astype(np.uint64))
                yield _rows(batch, own[each], [first[each] + inner, parts, ahead[each] - inner], [seed, rank])

    return run


def _among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows with one of the keys. These are written first, since Spark splits a hot key only where both sides come straight from a shuffle."""
    return rows.join(stored(keys, "keys"), keys.columns, "left_semi")


def _sorted_out(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stretches that repeat in full, and one of each kind among those whose seeds repeat with differing surroundings."""
    left = stored(_among(found, found.groupBy("seed").count().filter("count > 1").select("seed")), "repeated-seeds")
    one = [F.first(name).alias(name) for name in ("doc_id", "print", "first", "count", "ahead")]
    kinds = stored(left.groupBy("seed", "rank").agg(F.count("*").alias("n"), *one), "kinds")
    full = left.join(kinds.filter("n > 1").select("seed", "rank"), ["seed", "rank"], "left_semi")
    mixed = kinds.groupBy("seed").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("seed")
    return full, _among(kinds, mixed)


_KEPT = "struct<kept: binary, removed: array<struct<start: int, end: int>>>"


def _without(data: Column, spans: Column, length: int) -> Column:
    """The bytes outside all strings of ``length`` that start in ``spans``, and the runs taken out."""

    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, parts in zip(_bytes(texts), found):
            if not parts.is_valid or not len(parts.values):
                rows.append({"kept": bytes(text), "removed": []})
                continue
            first, count = (parts.values.field(name).to_numpy() for name in ("first", "count"))
            order = np.argsort(first, kind="stable")
            start, end = first[order], np.maximum.accumulate((first + count + length - 1)[order])
            new = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
            start, end = start[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist()
            kept = b"".join(text[a:b] for a, b in zip([0, *end], [*start, len(text)]))
            rows.append({"kept": kept, "removed": [{"start": a, "end": b} for a, b in zip(start, end)]})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("removed", pa.list_(span))]))

    return F.arrow_udf(cut, _KEPT)(data, spans)


def _key() -> Column:
    """Tells documents apart that differ in id or text. A short hash does beside the id; a missing id gives way to a long one."""
    return F.struct(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("doc_id"), F.hash("text").alias("print"))


def _data() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def cut_documents(documents: DataFrame, length: int = 200) -> DataFrame:
    """``own, kept, removed`` for the documents that lose a part, as in ``remove_repeated_strings``.

    ``own`` is made of the document's id and its text's hash; rows that agree in both come once.
    """
    if length < 2 * SEED_BYTES:
        raise ValueError(f"length must be {2 * SEED_BYTES} or more")
    long_enough = documents.filter(F.octet_length("text") >= length).select(_key().alias("own"), _data().alias("data"))
    found = long_enough.select("own.*", "data").mapInArrow(_sampled(length), _STRETCH)
    full, asked = _sorted_out(stored(found, "stretches"))

    # Only texts with a repeated seed are read again.
    own, stretch = F.struct("doc_id", "print").alias("known"), F.struct("first", "count", "ahead")
    wanted = full.select(own, F.lit(None).alias("stretch")).union(asked.select(own, stretch.alias("stretch")))
    wanted = wanted.groupBy("known").agg(F.collect_list("stretch").alias("wanted"))
    texts = stored(long_enough.join(wanted, F.col("own") == F.col("known")).dropDuplicates(["own"]).select("own", "data", "wanted"), "texts")

    short = texts.select("own.*", "data", "wanted").mapInArrow(_divided(length, SHORT), _STRETCH)
    more, asked = _sorted_out(stored(short, "short-stretches"))
    wanted = asked.groupBy(own).agg(F.collect_list(stretch).alias("wanted"))
    again = texts.select("own", "data").join(wanted, F.col("own") == F.col("known")).select("own.*", "data", "wanted")
    places = stored(again.mapInArrow(_divided(length, 1), _STRETCH), "positions")
    single = _among(places, places.groupBy("rank").count().filter("count > 1").select("rank"))

    starts = [x.select("doc_id", "print", "first", "count") for x in (full, more, single)]
    spans = starts[0].union(starts[1]).union(starts[2]).groupBy(own).agg(F.collect_list(F.struct("first", "count")).alias("spans"))
    cut = texts.select("own", "data").join(spans, F.col("own") == F.col("known")).select("own", _without(F.col("data"), F.col("spans"), length).alias("cut"))
    return cut.select("own", "cut.kept", "cut.removed")


def remove_repeated_strings(documents: DataFrame, length: int = 200) -> DataFrame:
    """``documents`` with ``kept`` and ``removed``: the text's bytes without every string of ``length`` bytes that also starts elsewhere.

    Elsewhere is any other position of any text, the same one included; strings may overlap, and all are judged on the
    texts as given, so no copy stays. ``removed`` lists the runs of bytes taken out. ``kept`` is binary, since a run may begin or end
    inside a character. NULL texts count as empty; texts under ``length`` bytes stay whole. Repeated rows are
    documents of their own, and a missing id is an id. Input columns named ``kept`` or ``removed`` are replaced.
    """
    names = [c for c in documents.columns if c.lower() not in ("kept", "removed")]
    rows = documents.select(F.struct(*names).alias("row"), _data().alias("data"), _key().alias("this"))
    rows = rows.join(cut_documents(documents, length), F.col("this") == F.col("own"), "left")
    removed = F.coalesce("removed", F.array().cast("array<struct<start: int, end: int>>"))
    return rows.select(*[F.col("row")[c].alias(c) for c in names], F.coalesce("kept", "data").alias("kept"), removed.alias("removed"))


def cut_digests(documents: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256``: what ``remove_repeated_strings`` does to every document, without moving its text."""
    rows = documents.select("doc_id", _key().alias("this"), F.octet_length(_data()).cast("long").alias("n_bytes"), F.sha2(_data(), 256).alias("sha"))
    cut = cut_documents(documents, length).select("own", F.octet_length("kept").alias("left"), F.size("removed").alias("runs"), F.sha2("kept", 256).alias("digest"))
    return rows.join(cut, F.col("this") == F.col("own"), "left").select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.coalesce("left", "n_bytes")).alias("n_removed"),
        F.coalesce("runs", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("digest", "sha").alias("kept_sha256"),
    )
