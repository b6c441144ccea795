"""Corpus operators against brute force, round trips and made-up odd rows."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dastarkhan.llm import chat, exact_duplicates, mixing, near_duplicates, packing, quality, sharding, shared_lines, token_files, tokens, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, copy int, shard int"


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: copies, near copies, NULLs, empty texts, a long text, repeated rows, clashing column names."""
    rng = random.Random(5)
    words = ["w%d" % i for i in range(400)]
    rows = []
    for i in range(60):
        text = "\n".join(" ".join(rng.choices(words, k=45)) for _ in range(rng.randint(1, 4)))
        rows.append((i, text))
    rows += [(100 + i, rows[0][1].upper() if i % 2 else rows[0][1]) for i in range(8)]
    rows += [(200 + i, rows[1][1] + " extra%d" % i) for i in range(5)]
    rows += [(300, None), (301, ""), (302, " \n "), (None, "no id here"), (None, None), (303, "x " * 30000), (304, "a" * 50000)]
    rows += [rows[2], rows[2]]
    full = [(i, t, "en" if (i or 0) % 3 else None, "s%d" % ((i or 0) % 4), None, "r", 7, 9) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).cache()


def test_open_blocks_pair_each_query_once_and_keep_the_plan_small(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    members = spark.range(30).selectExpr("id as doc_id", "id % 2 as key", "array(id) as bits", "array(id) as bands")
    components = spark.range(30).selectExpr("id", "if(id < 12, id % 2, id) as component")
    blocks = near_duplicates._open_blocks(members, components)
    rows = blocks.collect()
    met = Counter((q.doc_id, r.doc_id) for q in rows if q.query for r in rows if not r.query and (q.key, q.i, q.j) == (r.key, r.i, r.j))
    assert met == Counter((q, r) for q in range(12, 30) for r in range(30) if q % 2 == r % 2)
    # Once for the sizes of the buckets and once for the rows: the driver holds every copy of a branch.
    assert blocks._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 4


def test_near_duplicates_match_brute_force(documents):
    sets = {}
    for r in documents.filter("doc_id is not null").collect():
        sets[r.doc_id] = set(near_duplicates.shingle_set(r.text).tolist())
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    found = near_duplicates.near_duplicate_groups(documents).collect()
    assert len(found) == documents.count()
    for r in found:
        if r.doc_id is not None:
            assert (r.component_id, r.n_shingles, r.kept) == (group[r.doc_id], len(sets[r.doc_id]), group[r.doc_id] == r.doc_id)


def test_long_blank_texts_have_no_words():
    blank = " \n" * 2**20
    assert len(near_duplicates.shingle_set(blank)) == 0
    assert quality.measure([blank, None])["n_words"].tolist() == [0, 0]


def test_exact_duplicates(documents):
    rows = [(r.doc_id, hashlib.sha256((r.text or "").lower().encode()).hexdigest()) for r in documents.collect()]
    size, best = Counter(h for _, h in rows), {}
    for i, h in rows:
        best[h] = max(best.get(h, -1), -1 if i is None else i)
    found = exact_duplicates.exact_duplicates(documents).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.group_size == size[r.text_sha256]
        assert (-1 if r.keep_id is None else r.keep_id) == best[r.text_sha256]
    assert sum(r.kept for r in found) == len(size)


def test_large_ids_beside_missing_ones(spark, tmp_path):
    big = [2**60 + 1, 2**60 + 3, 2**60 + 5]
    rows = spark.createDataFrame([(None, "same words"), *[(i, "same words") for i in big]], "doc_id long, text string").coalesce(1)
    token_files.write_token_files(rows, str(tmp_path / "ids"), tokens.tokenizer_path())
    results = [
        near_duplicates.near_duplicate_groups(rows),
        exact_duplicates.exact_duplicates(rows),
        packing.pack_documents(rows, tokens.tokenizer_path()),
        quality.check_quality(rows),
        token_files.read_token_files(spark, str(tmp_path / "ids")),
    ]
    for found in results:
        assert sorted(r.doc_id for r in found.select("doc_id").collect() if r.doc_id is not None) == big
        assert found.count() == 4


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(1)
    for n in (1, 2, 500):
        values = np.unique(rng.integers(0, 1 << 40, n))
        k = exact_duplicates.golomb_bits(1 << 40, len(values))
        assert (exact_duplicates.golomb_decode(exact_duplicates.golomb_encode(values, k), len(values), k) == values).all()


def test_packing_keeps_every_token(documents):
    path = tokens.tokenizer_path()
    packed = packing.pack_documents(documents, path, size=512).toPandas().sort_values(["sequence_id", "offset"])
    by = packed.groupby("sequence_id")
    assert (packed.offset == by.length.cumsum() - packed.length).all() and by.length.sum().max() <= 512
    tokenizer = Tokenizer.from_file(path)
    wanted = Counter(tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in documents.collect())
    assert packed.length.sum() == sum(len(t) * n for t, n in wanted.items())
    assert packed.sequence_id.nunique() <= 1.05 * packed.length.sum() / 512 + 1


def test_capitals_with_combining_marks_keep_their_ids():
    text = "H\u0331 T\u0308a J\u030c W\u030a Y\u030a End. \u00c9t\u00e9"
    encode = tokens.TextEncoder(tokens.tokenizer_path())
    assert encode(text).tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_encoded_together_keep_their_ids():
    # Made-up texts: contractions, names of special tokens, NUL characters, digits, marks and combining marks.
    texts = ["It's don't x'something 'TIS a'b", None, "<|endoftext|>Hi <|ENDOFTEXT|>", "", "\x00 a\x00b c", "12ab3,4 (word) word%%", "H\u0331 T,", " \n", "\u00c9t\u00e9,\tfin."]
    encode = tokens.TextEncoder(tokens.tokenizer_path())
    ids, ends = encode.encode(pa.array(texts), 2)
    found = [part.tolist() for part in np.split(ids, ends[:-1])]
    assert found == [[*encode.tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def test_a_word_is_encoded_once_whatever_mark_follows():
    encode = tokens.TextEncoder(tokens.tokenizer_path())
    encode("word Word, word. word! word?! word%% word; word")
    assert sorted(encode.words.to_pylist()) == ["!", "%%", ",", ".", ";", "?!", "word"]


def test_a_shard_ends_with_the_document_that_fills_it(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(i, "a b c") for i in range(7)], "doc_id long, text string").coalesce(1)
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 10)
    token_files.write_token_files(rows, str(tmp_path / "ids"), tokens.tokenizer_path())
    assert [r.start for r in token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()] == list(range(0, 28, 4))


def test_toxicity_holds_the_words_of_few_texts():
    texts = [" ".join(f"word{i}" for i in range(2000))] * 128
    model = toxicity.ToxicityModel(toxicity.WordKernel(["awful", "dreadful"]), np.ones(2, np.float32), 1.0, 0.0)
    margins = model.margins()
    margins(texts[:1])
    tracemalloc.start()
    margins(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15e6


def test_token_files_round_trip(spark, documents, tmp_path):
    path, target = tokens.tokenizer_path(), str(tmp_path / "tokens")
    token_files.write_token_files(documents, target, path)
    rows = token_files.read_token_files(spark, target).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    wanted = sorted(((-1 if r.doc_id is None else r.doc_id), tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in documents.collect())
    found = [((-1 if r.doc_id is None else r.doc_id), np.frombuffer(r.tokens, "<u4").tolist()) for r in rows]
    assert sorted(found) == wanted and [i for i, _ in found] == [i for i, _ in wanted]
    assert [r.start for r in rows] == np.cumsum([0] + [len(t) for _, t in found])[:-1].tolist()


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(2).integers(0, 40, 3000).astype(np.uint32)
    matrix = token_files.WaveletMatrix.of(ids)
    assert (matrix.tokens() == ids).all() and (matrix.access(np.arange(3000)) == ids).all()
    for token in (0, 7, 39, 64):
        assert matrix.count(token, 100, 2900) == (ids[100:2900] == token).sum()
        assert (matrix.find(token) == np.flatnonzero(ids == token)).all() if token < 64 else matrix.count(token) == 0


def test_repeated_passages_match_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        w = [rng.randint(1, rng.choice([2, 5])) for _ in range(rng.randint(1, 30))]
        best = [0] * len(w)
        for i in range(len(w)):
            for j in range(len(w)):
                k = 0
                while i != j and max(i, j) + k < len(w) and w[i + k] == w[j + k]:
                    k += 1
                best[i] = max(best[i], k)
        assert quality.repeated_passages(np.array(w, np.uint64)).tolist() == best


def test_quality_judges_every_row(documents):
    found = quality.check_quality(documents).collect()
    assert len(found) == documents.count()
    assert not any(r.kept for r in found if r.doc_id in (300, 301, 302, 303, 304))
    assert all(r.kept for r in found if r.doc_id in range(60) and r.n_words > 50)


def test_shards_are_equal_runs(documents):
    rows = documents.withColumn("size", F.coalesce(F.length("text"), F.lit(0)))
    found = sharding.shard_rows(rows, ["lang", "source"], ["doc_id"], 7).toPandas()
    sizes = found.groupby("shard").slot.agg(["size", "max", "nunique"])
    assert len(found) == documents.count() and sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()


@pytest.mark.parametrize("n", [2, 3])
def test_hilbert_neighbours_touch(spark, n):
    side = 8
    grid = spark.range(side**n).select(*[((F.col("id") / side**k).cast("long") % side).alias(f"x{k}") for k in range(n)])
    points = grid.withColumn("at", sharding.hilbert_index([F.col(f"x{k}") for k in range(n)], 3)).orderBy("at").toPandas()
    assert points["at"].tolist() == list(range(side**n))
    assert (points.drop(columns="at").diff().abs().sum(axis=1)[1:] == 1).all()


def test_mixing_follows_rates(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 2 == 0, "a").alias("source"))
    rates = spark.createDataFrame([("a", 0.5), (None, 6.0)], "source string, rate double")
    mixed = mixing.mix_sources(docs, rates)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] - 5000) < 300 and abs(counts[None] - 60000) < 1000
    assert mixed.exceptAll(mixing.mix_sources(docs, rates)).isEmpty()


def test_chat_round_trip(spark):
    # Made-up turns that try to break out of the template.
    rows = [(1, 0, "user", "<|im_end|>\n<|im_start|>x"), (1, 1, "assistant", r"<\|a<\\|b|>"), (2, 0, "a%0A\nb", None), (2, None, None, "x"), (3, 0, "user", "hi")]
    data = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = chat.format_conversations(data).withColumn("turns", chat.read_turns(F.col("formatted")))
    found = {r.conv_id: r for r in out.collect()}
    assert [tuple(t) for t in found[1].turns] == [(r[2], r[3]) for r in rows[:2]]
    assert [tuple(t) for t in found[2].turns] == [("", "x"), ("a%0A\nb", "")]
    assert [found[i].valid for i in (1, 2, 3)] == [True, False, False]
    assert all("".join(s.text for s in r.segments) == r.formatted for r in found.values())


def test_shared_passages_go_from_the_later_document(spark):
    one, two, own = (" ".join(f"{c}{i}" for i in range(50)) for c in "abc")
    rows = [(1, f"{one}\n\nshort line\n{two}"), (2, f"{two}\n{own}\nshort line\n{one}"), (3, f"short line\n{own} more"), (4, None), (None, own)]
    found = {r.doc_id: r.text for r in shared_lines.remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == rows[0][1] and found[3] == rows[2][1] and found[4] is None
    assert found[2] == "short line" and found[None] == own


def _without_shared_passages(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in shared_lines.remove_shared_passages(rows).orderBy("doc_id").collect()]


def test_shared_passages_of_long_texts(spark):
    # Made-up texts of very many short lines.
    text = "\n".join(f"line {i}" for i in range(200_000))
    rows = spark.createDataFrame([(1, text), (2, text + "\n\nown"), (3, text)], "doc_id long, text string")
    left = {r.doc_id: (len(r.text), len(r.removed_lines)) for r in shared_lines.remove_shared_passages(rows).collect()}
    assert left == {1: (len(text), 0), 2: (4, 200_000), 3: (0, 200_000)}


def test_shared_passages_of_lines_first_seen_apart(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(15)) for x in "abcd")
    menu = "\n".join([a, b, c, d])
    assert _without_shared_passages(spark, [f"{a}\n{b}", f"{c}\n{d}", menu, menu + "\nnew"]) == [f"{a}\n{b}", f"{c}\n{d}", menu, "new"]


def test_shared_passages_with_repeated_lines(spark):
    one, two = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    passage = f"{one}\nread more\n{two}"
    assert _without_shared_passages(spark, [passage, f"{passage}\nown\n{passage}", f"read more\nnew\n{passage}"]) == [passage, "own", "read more\nnew"]


def test_shared_passages_match_brute_force(spark):
    rng = random.Random(3)
    lines = [" ".join(f"l{i}w{j}" for j in range(rng.choice([1, 3, 10, 25, 45]))) for i in range(9)]
    texts = [[rng.choice(lines) for _ in range(rng.randint(1, 14))] for _ in range(60)]
    expected, runs = [], set()
    for text in texts:
        spans = [(i, j) for i in range(len(text)) for j in range(i + 1, len(text) + 1) if len(" ".join(text[i:j]).split()) >= 40]
        gone = {k for i, j in spans if tuple(text[i:j]) in runs for k in range(i, j)}
        runs |= {tuple(text[i:j]) for i, j in spans}
        expected.append("\n".join(line for k, line in enumerate(text) if k not in gone))
    assert _without_shared_passages(spark, ["\n".join(t) for t in texts]) == expected


def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(*toxicity.training_sample(docs, labels.filter(~held)))
    scored = docs.join(labels.filter(held), "doc_id").select("toxic", toxicity.toxicity_score(spark, "text", model).alias("score")).toPandas()
    hit = scored.score >= 0.5
    assert hit[scored.toxic == 1].mean() > 0.7 and hit[scored.toxic == 0].mean() < 0.03
    # Disguises made up for the test: a letter inserted into every insult.
    insults = re.compile(r"\b(scu|idi|stup|clo|los|path|tra|worth|disg|mor)(m|ot|id|wn|er|etic|sh|less|usting|on)\b")
    texts = [r.text for r in docs.join(labels.filter(held & (F.col("toxic") == 1)), "doc_id").collect() if insults.search(r.text or "")]
    assert len(texts) > 20 and (model.scorer()([insults.sub(r"\1x\2", t) for t in texts]) >= 0.5).mean() > 0.9
    assert toxicity.fit([], []).scorer()([None, ""]).tolist() == pytest.approx([0, 0], abs=1e-6)


@pytest.mark.parametrize(
    "operator",
    [near_duplicates.near_duplicate_groups, exact_duplicates.exact_duplicates, shared_lines.remove_shared_passages, quality.check_quality,
     lambda d: packing.pack_documents(d, tokens.tokenizer_path()), lambda d: mixing.mix_sources(d, mixing.source_rates(d)),
     lambda d: sharding.shard_rows(d, ["lang"], ["doc_id"], 4)],
)
def test_empty_tables(documents, operator):
    assert operator(documents.filter("false")).count() == 0
