"""Removal of repeated strings against a dictionary of all strings."""

import hashlib
import random
from collections import Counter

import numpy as np

from dastarkhan.llm import repeated_strings as strings

SCHEMA = "doc_id long, text string, kept int, removed string, first int"


def expected(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        step = np.flatnonzero(np.diff(gone.astype(int), prepend=0))
        out.append((bytes(np.frombuffer(t, np.uint8)[~gone[:-1]]), [tuple(s) for s in step.reshape(-1, 2).tolist()]))
    return out


def made_up_texts():
    """Copies, near copies, shared passages of many lengths, periodic texts, characters of several bytes."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghижқ", k=rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    base, shared = prose(300), [prose(k) for k in (20, 28, 30, 33, 60)]
    texts = [prose(rng.randint(1, 200)) for _ in range(20)]
    texts += [base, base, base[:900] + "X" + base[901:], base[300:], base + " end"]
    for _ in range(15):
        parts = [prose(rng.randint(0, 40)) for _ in range(4)]
        texts.append(" ".join(x for p in parts for x in (p, rng.choice(shared))))
    cut = shared[4]
    texts += [prose(5) + cut[i : i + 150 + 7 * i] + prose(5) for i in range(12)]
    return texts + [None, "", "a" * 199, "b" * 200, "c" * 201, "d" * 1000, "xyz" * 150, "0123456789" * 21, "Q" * 200, "Q" * 200, prose(90) * 2]


def test_equal_to_all_strings(spark):
    texts = made_up_texts()
    rows = [(2**60 + i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (None, "no id"), (7, texts[1]), (7, texts[1])]
    documents = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows], SCHEMA)
    for length in (200, 64, 101):
        want = expected([(t or "").encode() for _, t in rows], length)
        found = strings.remove_repeated_strings(documents, length).collect()
        got = [(r.doc_id, r.text, bytes(r.kept), [(s.start, s.end) for s in r.removed], r.first) for r in found]
        assert sorted(got, key=str) == sorted([(i, t, *w, 2) for (i, t), w in zip(rows, want)], key=str)
    digests = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in strings.cut_digests(documents, length).collect()]
    sizes = [len((t or "").encode()) for _, t in rows]
    plain = [(i, n, n - len(kept), len(runs), hashlib.sha256(kept).hexdigest()) for (i, _), n, (kept, runs) in zip(rows, sizes, want)]
    assert sorted(digests, key=str) == sorted(plain, key=str)
    assert strings.remove_repeated_strings(documents.limit(0)).isEmpty()


def test_long_texts_in_parts(spark):
    rng = random.Random(8)
    long = "".join(rng.choices("abcd \n", k=1_700_000))
    texts = [long, "new start " + long[400_000:1_300_000], long[1_000_000:1_000_250]]
    found = strings.remove_repeated_strings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    spans = [[(s.start, s.end) for s in r.removed] for r in found.select("removed").collect()]
    assert spans == [[(400_000, 1_300_000)], [(10, 900_010)], [(0, 250)]]


def test_ranks_tell_strings_apart():
    data = np.frombuffer(bytes(random.Random(1).choices(b"ab", k=3000)), np.uint8)
    for length in (32, 33, 100, 200, 255):
        whole, seed = strings.ranks(data, length, 32)
        assert len(whole) == len(data) - length + 1 and len(seed) == len(data) - 31
        text = data.tobytes()
        names = {}
        for i, rank in enumerate(whole.tolist()):
            assert names.setdefault(text[i : i + length], rank) == rank
        assert len(set(names.values())) == len(names)
