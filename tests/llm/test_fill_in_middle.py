"""Fill-in-middle cuts against a plain version over code points."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from dastarkhan.llm.fill_in_middle import LineTree, fill_in_middle, restored

SCHEMA = "doc_id long, text string, output string, n long"


def expected(doc_id, text, percent, suffix_first_percent):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first_percent:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_match_plain_python(spark):
    texts = [None, "", "\n", "\n\n\n", "one", "one\n", "a\r\nb c\nd", "ж\nҚазақ\n\U0001f600\U0001f600\nend", "has <P> mark\nx", "<\nS>\n<", "<S\n>"]
    texts += ["строка %d\n" % i * 700 for i in range(12)] + ["x" * 9000 + "\n" + "y" * 5000, ("é" * 4095 + "\n") * 5]
    rows = [(2**60 + i, t, "old", -1) for i, t in enumerate(texts)] + [(None, "no id\nhere", "old", 0), (5, "a\nb", "", 0), (5, "a\nb", "", 0)]
    documents = spark.createDataFrame(rows, SCHEMA)
    for percent, first in ((100, 50), (60, 30)):
        found = fill_in_middle(documents, percent=percent, suffix_first_percent=first).withColumn("restored", restored("output", "form"))
        got = [(r.doc_id, r.text, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found.collect()]
        want = [(i, t or "", *expected(i, t, percent, first)) for i, t, _, _ in rows]
        assert sorted(got, key=str) == sorted(want, key=str)
        assert found.filter(~F.col("restored").eqNullSafe(F.col("text"))).isEmpty()
    assert fill_in_middle(documents.limit(0)).isEmpty()


def test_tree_finds_every_line_end():
    data = "".join("ж" * (i % 7) + "\n" for i in range(300)).encode() + b"rest"
    units = re.findall(rb"[^\n]*\n|[^\n]+", data)
    tree = LineTree(np.frombuffer(data, np.uint8), block=8)
    assert tree.n == len(units)
    for k in range(len(units) + 1):
        head = b"".join(units[:k])
        assert tree.cut(k) == (len(head), len(head.decode()))
