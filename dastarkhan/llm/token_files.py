"""Token ids in compressed files that answer questions without being unpacked.

A shard of tokens is a wavelet matrix: one plane per bit of the ids. A plane
lists that bit of every token, and tokens with a 0 go before those with a 1 on the next
plane. Counts of ones at every 512th bit make a rank query two lookups, and with
ranks one can read a token, count an id in a range, or find where it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dastarkhan.llm.tables import shuffle_partitions
from dastarkhan.llm.tokens import blocks, encoder, id_bytes

#: Tokens after which a shard is closed at the next document's end.
SHARD_TOKENS = 2_000_000
_WORD, _STEP = 64, 512
FILE_SCHEMA = "part int, shard int, n_tokens long, doc_ids array<long>, ends array<long>, zeros array<long>, planes array<binary>"


def _narrow(bits: int) -> type:
    """The smaller of two types that hold ids of so many bits: half the memory moves for usual vocabularies."""
    return np.uint16 if bits <= 16 else np.uint32


class WaveletMatrix:
    """``n`` tokens as bit planes, the highest bit first; ``zeros`` counts each plane's zeros."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes]):
        self.n, self.zeros = n, [int(z) for z in zeros]
        self.words = [np.frombuffer(p, "<u8") for p in planes]
        self._ones: list[np.ndarray] | None = None

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        zeros, planes = [], []
        bits = max(1, int(tokens.max()).bit_length()) if len(tokens) else 1
        tokens = tokens.astype(_narrow(bits))
        for bit in reversed(range(bits)):
            ones = (tokens & tokens.dtype.type(1 << bit)).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes.append(np.pad(packed, (0, -len(packed) % (_STEP // 8))).tobytes())
            zeros.append(len(tokens) - int(np.count_nonzero(ones)))
            tokens = np.concatenate([tokens[~ones], tokens[ones]])
        return cls(len(tokens), zeros, planes)

    def bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.words[plane].view(np.uint8), count=self.n, bitorder="little").astype(bool)

    def tokens(self) -> np.ndarray:
        """All tokens in order, from the lowest plane up."""
        out = np.zeros(self.n, _narrow(len(self.words)))
        for plane in reversed(range(len(self.words))):
            ones, z = self.bits(plane), self.zeros[plane]
            above = np.empty_like(out)
            above[~ones] = out[:z]
            above[ones] = out[z:] | out.dtype.type(1 << (len(self.words) - 1 - plane))
            out = above
        return out.astype(np.uint32)

    def rank(self, plane: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each position."""
        if self._ones is None:
            counts = [np.bitwise_count(w).reshape(-1, _STEP // _WORD).sum(axis=1, dtype=np.int64) for w in self.words]
            self._ones = [np.concatenate(([0], np.cumsum(c))) for c in counts]
        at = np.asarray(at, np.int64)
        words = np.append(self.words[plane], np.zeros(_STEP // _WORD, "<u8"))
        start = at // _STEP
        total = self._ones[plane][start]
        for k in range(_STEP // _WORD):
            bits = np.clip(at - start * _STEP - k * _WORD, 0, _WORD).astype(np.uint64)
            mask = np.where(bits == _WORD, ~np.uint64(0), (np.uint64(1) << (bits % np.uint64(_WORD))) - np.uint64(1))
            total = total + np.bitwise_count(words[start * (_STEP // _WORD) + k] & mask)
        return total

    def access(self, at: np.ndarray) -> np.ndarray:
        """The tokens at some positions."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.uint32)
        for plane, zeros in enumerate(self.zeros):
            before = self.rank(plane, at)
            one = self.rank(plane, at + 1) > before
            out = out << np.uint32(1) | one.astype(np.uint32)
            at = np.where(one, zeros + before, at - before)
        return out

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token >> len(self.zeros):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            low, high = self.rank(plane, np.array([start, end])).tolist()
            one = token >> (len(self.zeros) - 1 - plane) & 1
            start, end = (zeros + low, zeros + high) if one else (start - low, end - high)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a token between two positions."""
        low, high = self._range(token, start, self.n if end is None else end)
        return high - low

    def find(self, token: int) -> np.ndarray:
        """All positions of a token: its run on the last plane, selected back up plane by plane."""
        low, high = self._range(token, 0, self.n)
        at = np.arange(low, high)
        for plane in reversed(range(len(self.zeros))):
            one = token >> (len(self.zeros) - 1 - plane) & 1
            places = np.flatnonzero(self.bits(plane) == bool(one))
            at = places[at - (self.zeros[plane] if one else 0)]
        return at


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Write every document's tokens and ``end_id`` in ascending ``doc_id`` order under ``path``.

    Each task writes one compressed file with its range of documents, as one row per shard, so a task
    holds one shard at a time. NULL texts count as empty; rows without an id come first, and rows with
    one id stand in the order of their texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        shard = size = 0

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate([ids for _, ids, _ in held]))
            ends = np.cumsum(np.concatenate([np.diff(ends, prepend=0) for *_, ends in held]))
            doc_ids = pa.concat_arrays([d for d, *_ in held])
            lists = [pa.array([x], t) for x, t in ((matrix.zeros, pa.list_(pa.int64())), ([w.tobytes() for w in matrix.words], pa.list_(pa.binary())))]
            whole = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (doc_ids, pa.array(ends))]
            numbers = [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([matrix.n], pa.int64())]
            return pa.RecordBatch.from_arrays([*numbers, *whole, *lists], ["part", "shard", "n_tokens", "doc_ids", "ends", "zeros", "planes"])

        for block in blocks(batches):
            ids, ends = encode(block.column("text"), end_id)
            doc_ids, at = block.column("doc_id"), 0
            while at < len(ends):
                # Up to the document that fills the shard.
                start = int(ends[at - 1]) if at else 0
                to = min(len(ends), int(np.searchsorted(ends, start + SHARD_TOKENS - size)) + 1)
                held.append((doc_ids[at:to], ids[start : ends[to - 1]], ends[at:to] - start))
                size += int(ends[to - 1]) - start
                at = to
                if size >= SHARD_TOKENS:
                    yield close()
                    held, shard, size = [], shard + 1, 0
        if held:
            yield close()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.repartitionByRange(shuffle_partitions(documents.sparkSession), "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(run, FILE_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's tokens from the files: ``doc_id, start, tokens`` (little-endian unsigned 32-bit).

    ``start`` counts the tokens of all documents before it.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, shard, n, doc_ids, ends, zeros, planes = (c[row] for c in batch.columns)
                tokens = WaveletMatrix(n.as_py(), zeros.as_py(), [p.as_buffer() for p in planes.values]).tokens()
                ends = ends.values.to_numpy()
                for at in range(0, len(ends), 1000):
                    cut, start = ends[at : at + 1000], ends[at - 1] if at else 0
                    columns = {
                        "part": np.full(len(cut), part.as_py(), np.int32),
                        "shard": np.full(len(cut), shard.as_py(), np.int32),
                        "doc_id": doc_ids.values[at : at + 1000],
                        "begin": np.append(start, cut[:-1]),
                        "tokens": id_bytes(tokens[start : cut[-1]], cut - start),
                    }
                    yield pa.RecordBatch.from_pydict(columns)

    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before_part"))
    inner = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.select("part", "shard", F.coalesce(F.sum("n_tokens").over(inner), F.lit(0)).alias("before_shard")).join(parts, "part")
    read = files.mapInArrow(run, "part int, shard int, doc_id long, begin long, tokens binary")
    start = F.col("before_part") + F.col("before_shard") + F.col("begin")
    return read.join(shards, ["part", "shard"]).select("doc_id", start.alias("start"), "tokens")
