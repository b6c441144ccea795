"""Near-duplicate groups by b-bit MinHash, confirmed on the full shingle sets.

Every document becomes the set of its five-word shingles. Of 128 minima over
that set, bands of four full minima propose candidates; only the low four bits
of each minimum are kept beside them, packed into eight longs, so that one XOR and
one bit count estimate a pair's similarity. What passes the estimate is confirmed
on the whole texts.

Groups of copies are never expanded into pairs:

* Documents with equal shingle sets collapse into one before any pairing.
* In a bucket every member is first compared with one representative.
* Further comparisons concern only members that the links found so far leave in
  different components: first each one's most similar partners, then all the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dastarkhan.llm.components import connected_components
from dastarkhan.llm.tables import each_group, shuffle_partitions, stored, texts_by_id
from dastarkhan.llm.words import mix, overlap, shingle_set

MINIMA = 128
BAND_ROWS = 4
LOW_BITS = 4
SIGNATURE = MINIMA * LOW_BITS // 64
#: Standard errors that an estimate may lie below the wanted similarity and still be confirmed.
ERRORS = 4.5
BLOCK_ROWS = 512
CLOSEST = 4

_RNG = np.random.Generator(np.random.PCG64(7))
_TIMES = (_RNG.integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_PLUS = _RNG.integers(0, 2**32, MINIMA, dtype=np.uint32)[:, None]
_WEIGHTS = _RNG.integers(0, 2**63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of 128 hash functions over a set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(x[at : at + 2048] * _TIMES + _PLUS).min(axis=1) for at in range(0, len(x), 2048)]
    return parts[0] if len(parts) == 1 else np.min(parts, axis=0)


def band_keys(low: np.ndarray) -> np.ndarray:
    """One key per band of four full minima."""
    bands = low.reshape(-1, BAND_ROWS).astype(np.uint64)
    return mix((mix(bands) * _WEIGHTS).sum(axis=1, dtype=np.uint64) + np.arange(len(bands), dtype=np.uint64)).view(np.int64)


def pack(low: np.ndarray) -> np.ndarray:
    """Low bits of the minima as bit planes: plane k holds bit k of all minima."""
    planes = (low[None, :] >> np.arange(LOW_BITS, dtype=np.uint32)[:, None]) & np.uint32(1)
    return np.packbits(planes.astype(np.uint8), axis=1).reshape(-1).view(np.int64)


def estimate(equal: Column | np.ndarray) -> Column | np.ndarray:
    """Similarity from the number of equal low-bit groups, less what equal bits owe to chance."""
    chance = 2.0**-LOW_BITS
    return (equal / MINIMA - chance) / (1 - chance)


def least_estimate(similarity: float) -> float:
    chance = 2.0**-LOW_BITS
    p = similarity + (1 - similarity) * chance
    return similarity - ERRORS * (p * (1 - p) / MINIMA) ** 0.5 / (1 - chance)


def _features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc_id, text in zip(frame["doc_id"], frame["text"]):
            shingles = shingle_set(text)
            if len(shingles):
                low = minima(shingles)
                key = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(shingles), key, band_keys(low), pack(low)))
            else:
                rows.append((doc_id, 0, None, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "bands", "bits"])


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = overlap(a, b)
    return common > 0 and 100 * common >= percent * (len(a) + len(b) - common)


def _confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    Rows of one ``a`` follow its own text in a sorted partition, so a task holds one set at a
    time; an ``a`` with many partners is spread over several parts.
    """
    pairs = stored(pairs, "pairs")
    counts = pairs.groupBy("a").agg(F.count("*").alias("n"))
    dealt = pairs.join(counts, "a").withColumn("part", F.pmod(F.hash("b"), F.ceil(F.col("n") / 64).cast("int")))
    sides = F.array(*[F.struct(F.col(name).alias("doc_id"), F.lit(side).alias("side")) for side, name in enumerate("ab")])
    wanted = dealt.select("a", "part", F.inline(sides)).distinct()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own: list[np.ndarray] = []
        at = None
        for frame in frames:
            found = []
            for a, part, side, b, text in zip(frame["a"], frame["part"], frame["side"], frame["doc_id"], frame["text"]):
                if at != (a, part):
                    at, own = (a, part), []
                other = shingle_set(text)
                if side == 0:
                    own.append(other)
                    continue
                for one in own:
                    if _similar(one, other, percent):
                        found.append((a, b))
                        break
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    rows = wanted.join(texts, "doc_id").repartition(shuffle_partitions(pairs.sparkSession), "a", "part")
    return rows.sortWithinPartitions("a", "part", "side").select("a", "part", "side", "doc_id", "text").mapInPandas(run, "a long, b long")


def _first_pairs(members: DataFrame, least: float) -> DataFrame:
    """Every member with its bucket's smallest document, if their packed signatures are close."""
    pairs = members.filter("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"), F.col("bits").alias("y"))
    bits = members.filter("doc_id = first").select(F.col("doc_id").alias("a"), F.col("bits").alias("x")).dropDuplicates(["a"])
    differ = [
        sum_or([F.col("x")[k * half + h].bitwiseXOR(F.col("y")[k * half + h]) for k in range(LOW_BITS)])
        for half in [SIGNATURE // LOW_BITS]
        for h in range(half)
    ]
    equal = F.lit(MINIMA) - sum(F.bit_count(d) for d in differ)
    return pairs.dropDuplicates(["a", "b"]).join(bits, "a").filter(estimate(equal) >= least).select("a", "b")


def sum_or(columns: list[Column]) -> Column:
    out = columns[0]
    for c in columns[1:]:
        out = out.bitwiseOR(c)
    return out


def _open_blocks(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, dealt to blocks (key, i, j) of bounded size.

    A bucket's largest component needs no comparison within itself; all its other members are
    the queries. Every query meets every member in exactly one block.
    """
    known = members.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", "bits", "bands", F.coalesce("component", "doc_id").alias("component")
    )
    sizes = known.groupBy("key", "component").agg(F.count("*").alias("n"))
    sizes = (
        sizes.groupBy("key")
        .agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("parts"))
        .filter("parts > 1")
        .select(
            "key",
            F.col("top.component").alias("main"),
            F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"),
            F.ceil((F.col("n") - F.col("top.n")) / BLOCK_ROWS).cast("int").alias("query_blocks"),
        )
    )
    rows = known.join(sizes, "key")
    i = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("query_blocks")).cast("int")
    j = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")

    def block(i: Column, j: Column, query: bool) -> Column:
        return F.struct(i.alias("i"), j.alias("j"), F.lit(query).alias("query"))

    base = F.transform(F.sequence(F.lit(0), F.col("query_blocks") - 1), lambda each: block(each, j, False))
    query = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda each: block(i, each, True))
    places = F.when(F.col("component") == F.col("main"), base).otherwise(F.concat(base, query))
    return rows.select("key", "doc_id", "component", "bits", "bands", F.inline(places))


def _close(group: pd.DataFrame, least: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query row of a block, the rows of other components that look similar, and how similar.

    A pair that shares several buckets counts only in that of its first common band.
    """
    asks = group["query"].to_numpy()
    if asks.all() or not asks.any():
        return
    parts, key = group["component"].to_numpy(), group["key"].iloc[0]
    bits = np.stack(group["bits"].to_numpy()).view(np.uint64).reshape(len(parts), LOW_BITS, -1)
    bands = np.stack(group["bands"].to_numpy())
    base = np.flatnonzero(~asks)
    for q in np.flatnonzero(asks):
        differ = np.bitwise_or.reduce(bits[base] ^ bits[q], axis=1)
        like = estimate(MINIMA - np.bitwise_count(differ).sum(axis=1, dtype=np.int64))
        hits = np.flatnonzero((like >= least) & (parts[base] != parts[q]))
        common = bands[base[hits]] == bands[q]
        hits = hits[bands[q][common.argmax(axis=1)] == key] if len(hits) else hits
        if len(hits):
            yield q, base[hits], like[hits]


def _closest_pairs(blocks: DataFrame, least: float) -> DataFrame:
    """Each query's few most similar partners per block."""

    def run(group: pd.DataFrame) -> pd.DataFrame | None:
        ids, pairs = group["doc_id"].to_numpy(), []
        for q, rows, like in _close(group, least):
            best = rows[np.argsort(-like, kind="stable")[:CLOSEST]]
            pairs += [(min(ids[q], ids[r]), max(ids[q], ids[r])) for r in best]
        return pd.DataFrame(sorted(set(pairs)), columns=["a", "b"]) if pairs else None

    return each_group(blocks, ["key", "i", "j"], run, "a long, b long").distinct()


def _remaining_links(blocks: DataFrame, texts: DataFrame, least: float, percent: int) -> DataFrame:
    """All links that are still missing between components, found inside the blocks.

    Only texts with a similar partner are sent there, and only links come out, one per query and
    component: the pairs that fail are never written as rows.
    """

    def pick(group: pd.DataFrame) -> pd.DataFrame | None:
        needed = np.zeros(len(group), bool)
        for q, rows, _ in _close(group, least):
            needed[q] = needed[rows] = True
        return group[needed]

    def link(group: pd.DataFrame) -> pd.DataFrame | None:
        ids, parts = group["doc_id"].to_numpy(), group["component"].to_numpy()
        sets = [shingle_set(t) for t in group["text"]]
        found = []
        for q, rows, like in _close(group, least):
            tied: set[int] = set()
            for r in rows[np.argsort(-like, kind="stable")]:
                if parts[r] not in tied and _similar(sets[q], sets[r], percent):
                    tied.add(parts[r])
                    found.append((ids[q], ids[r]))
        return pd.DataFrame(found, columns=["a", "b"]) if found else None

    keys = ["key", "i", "j"]
    picked = each_group(blocks, keys, pick, blocks.schema.simpleString()[len("struct<") : -1])
    return each_group(picked.join(texts, "doc_id"), keys, link, "a long, b long")


def near_duplicate_groups(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Each document's group of near-duplicates: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their shingle sets' intersection is at least
    ``percent`` per cent of their union; groups are the connected components, named by
    their smallest ``doc_id``, and that document is the one kept.

    Documents without a word (also NULL texts) have no shingles and are groups of one. Rows that
    repeat a ``doc_id`` are one document: each of them gets that document's group. Rows without
    a ``doc_id`` come back ungrouped (``component_id`` NULL) and kept. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = stored(
        texts_by_id(documents)
        .mapInPandas(_features, "doc_id string, n_shingles long, set_key binary, bands array<long>, bits array<long>")
        .withColumn("doc_id", F.col("doc_id").cast("long")),
        "minhash",
    )
    named = features.filter("doc_id is not null and n_shingles > 0")
    same = named.groupBy("set_key").agg(F.min("doc_id").alias("twin"))
    twins = named.select("doc_id", "set_key").join(same, "set_key").groupBy("doc_id").agg(F.min("twin").alias("twin"))
    twins = stored(twins, "twins")

    single = named.join(twins.filter("doc_id = twin").select("doc_id"), "doc_id", "left_semi")
    keys = single.select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    members = keys.join(shared.select("key", "first"), "key").distinct()
    members = stored(members.join(single.select("doc_id", "bits", "bands").dropDuplicates(["doc_id"]), "doc_id"), "buckets")
    candidates = stored(texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "candidates")

    least = least_estimate(percent / 100)
    components = connected_components(_confirm(_first_pairs(members, least), candidates, percent))
    # Later links join whole components, so the search goes on from these.
    links = _confirm(_closest_pairs(_open_blocks(members, components), least), candidates, percent)
    components = connected_components(components.toDF("a", "b").union(links))
    more = stored(_remaining_links(_open_blocks(members, components), candidates, least, percent), "confirmed")
    if not more.isEmpty():
        components = connected_components(components.toDF("a", "b").union(more))

    out = features.select("doc_id", "n_shingles").join(twins, "doc_id", "left")
    out = out.join(components.withColumnRenamed("id", "twin"), "twin", "left")
    group = F.coalesce("component", "twin", "doc_id")
    return out.select("doc_id", "n_shingles", group.alias("component_id"), F.coalesce(group == F.col("doc_id"), F.lit(True)).alias("kept"))
