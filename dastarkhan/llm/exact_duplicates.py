"""Exact duplicates by an exchange of compressed fingerprints.

Tasks send the sorted fingerprints of their documents to owners of fingerprint
ranges, as Golomb codes. An owner answers each message with a bitmap of the fingerprints that
it has met elsewhere. Only documents with a set bit are suspects, and only their texts are
shuffled and compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dastarkhan.llm.tables import each_group, shuffle_partitions, stored, texts_by_id

FINGERPRINT_BITS = 48
#: Documents whose fingerprints one sender gathers.
SENDER_DOCUMENTS = 50_000


def golomb_encode(values: np.ndarray, k: int) -> bytes:
    """Ascending integers as gaps: the upper bits of each gap in unary, then its ``k`` lower bits."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    high = gaps >> k
    unary = np.zeros(int(high.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(high + 1) - 1] = 1
    low = (gaps[:, None] >> np.arange(k)) & 1
    return np.packbits(np.concatenate([unary, low.astype(np.uint8).reshape(-1)])).tobytes()


def golomb_decode(data: bytes, n: int, k: int) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(data, np.uint8))
    ends = np.flatnonzero(bits)[:n]
    high = np.diff(ends, prepend=-1) - 1
    start = int(ends[-1]) + 1
    low = bits[start : start + n * k].reshape(n, k).astype(np.int64) @ (np.int64(1) << np.arange(k))
    return np.cumsum((high.astype(np.int64) << k) + low)


def golomb_bits(span: int, n: int) -> int:
    """Lower bits that suit ``n`` values spread over ``span``."""
    return int(max(1, span // max(1, n))).bit_length() - 1


def _send(owners: int):
    span = -(-(1 << FINGERPRINT_BITS) // owners)

    def messages(sender: str, rows: list[tuple]) -> pd.DataFrame:
        """The documents with their place in a message, followed by one message per owner."""
        out = pd.DataFrame(rows, columns=["doc_id", "sha", "print"])
        prints, place, count = np.unique(out["print"].to_numpy(), return_inverse=True, return_counts=True)
        owner = prints // span
        first = np.searchsorted(owner, owner)
        out = out.drop(columns="print").assign(sender=sender, owner=owner[place], place=place - first[place], row=np.arange(len(out)))
        sent = []
        for o in np.unique(owner):
            own = slice(int(np.searchsorted(owner, o)), int(np.searchsorted(owner, o, "right")))
            n = own.stop - own.start
            data = golomb_encode(prints[own] - o * span, golomb_bits(span, n))
            sent.append((sender, o, n, data, np.packbits(count[own] > 1).tobytes()))
        return pd.concat([out, pd.DataFrame(sent, columns=["sender", "owner", "n", "codes", "repeated"])])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, task, block = [], TaskContext.get().partitionId(), 0
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                digest = hashlib.sha256((text or "").encode("utf-8", "surrogatepass").lower())
                number = int.from_bytes(digest.digest()[:8], "big") >> (64 - FINGERPRINT_BITS)
                rows.append((doc_id, digest.hexdigest(), number))
                if len(rows) == SENDER_DOCUMENTS:
                    yield messages(f"{task}-{block}", rows)
                    rows, block = [], block + 1
        if rows:
            yield messages(f"{task}-{block}", rows)

    return run


def _answer(owners: int):
    span = -(-(1 << FINGERPRINT_BITS) // owners)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        """A bitmap per message: which of its fingerprints came more than once."""
        sizes = group["n"].to_numpy().astype(int)
        prints = np.concatenate([golomb_decode(c, n, golomb_bits(span, n)) for c, n in zip(group["codes"], sizes)])
        twice = np.concatenate([np.unpackbits(np.frombuffer(r, np.uint8), count=n) for r, n in zip(group["repeated"], sizes)])
        _, place, count = np.unique(prints, return_inverse=True, return_counts=True)
        marked = (count[place] > 1) | twice.astype(bool)
        bitmaps = []
        for part in np.split(marked, np.cumsum(sizes)[:-1]):
            packed = np.packbits(part, bitorder="little")
            bitmaps.append(np.pad(packed, (0, -len(packed) % 8)).view("<i8"))
        return pd.DataFrame({"sender": group["sender"].to_numpy(), "owner": group["owner"].to_numpy(), "bitmap": bitmaps})

    return run


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal but for the case of A-Z.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row, the digest being that of
    the text with A-Z in lower case. The row with the largest ``doc_id`` stays; of rows that
    repeat that id, one stays. NULL texts count as empty. A missing id is smaller than any other.
    """
    owners = shuffle_partitions(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id string, sha string, sender string, owner long, place int, row int, n int, codes binary, repeated binary"
    sent = texts_by_id(documents).mapInPandas(_send(owners), schema)
    table = stored(sent.withColumn("doc_id", F.col("doc_id").cast("long")), "fingerprints")
    answers = each_group(
        table.filter("n is not null").select("owner", "sender", "n", "codes", "repeated"), ["owner"], _answer(owners), "sender string, owner long, bitmap array<long>"
    )
    rows = table.filter("n is null").select("doc_id", "sha", "sender", "owner", "place", "row")
    bit = F.getbit(F.get("bitmap", F.floor(F.col("place") / 64).cast("int")), F.col("place") % 64)
    suspects = stored(rows.join(answers, ["sender", "owner"]).filter(bit == 1).select("doc_id", "sha", "sender", "row"), "suspects")

    # Always a shuffle of both sides: the suspects grow with the corpus.
    ids = suspects.select(F.col("doc_id").alias("suspect")).distinct()
    read = texts.join(ids.hint("merge"), F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi")
    plain = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    equal = read.groupBy(plain.alias("plain")).agg(F.count("*").alias("n")).filter("n > 1").select(F.sha2("plain", 256).alias("sha"))
    best = F.max(F.struct("doc_id", "sender", "row")).alias("best")
    groups = suspects.groupBy("sha").agg(best, F.count("*").alias("size")).join(equal, "sha", "left_semi")

    out = rows.join(groups, "sha", "left")
    stays = F.coalesce((F.col("best.sender") == F.col("sender")) & (F.col("best.row") == F.col("row")), F.lit(True))
    keep_id = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id"))
    return out.select("doc_id", keep_id.alias("keep_id"), F.coalesce("size", F.lit(1)).alias("group_size"), stays.alias("kept"), F.col("sha").alias("text_sha256"))
