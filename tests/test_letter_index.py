"""The letter index finds every text that holds a term."""

import re

from dastarkhan.operators.letter_index import lookup, term_keys, text_keys


def test_no_match_is_lost(spark):
    texts = ["", "a", "ab", "abc", "борщ с мясом", "aaaa", "x_y", "плов", "ab cd ef", "\U0001f600\U0001f600 soup", None]
    terms = ["", "%", "_", "a", "ab", "abc", "b%f", "щ с", "a_c", "плов%", "\U0001f600", "zzz", "aaa", "o_p", "%ab%ef"]
    left = spark.createDataFrame(list(enumerate(terms)), "term_id int, term string")
    right = spark.createDataFrame(list(enumerate(texts)), "text_id int, text string")
    found = lookup(left.select("term_id", term_keys(left.term).alias("keys")), right.select("text_id", text_keys(right.text).alias("keys")))
    pairs = [tuple(r) for r in found.collect()]
    assert len(pairs) == len(set(pairs))
    like = lambda term: re.escape(term).replace("%", ".*").replace("_", ".")
    match = {(i, j) for i, term in enumerate(terms) for j, text in enumerate(texts) if re.search(like(term), text or "")}
    assert match <= set(pairs)
    assert {j for i, j in pairs if terms[i] == "abc"} == {3}
    assert not [j for i, j in pairs if terms[i] == "zzz"]
