"""Hard negatives against plain Python over made-up vectors."""

import math

import numpy as np
import pytest

from dastarkhan.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, place int"


def expected(rows, every, positives, negatives, least, most):
    good = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in good:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in good if j != i)
        for s, j, _ in [x for x in scored if x[2] == label][:positives]:
            fit = [x for x in scored if x[2] != label and least * -s <= 100 * -x[0] <= most * -s][:negatives]
            out += [(i, j, rank, n, -s, -t) for rank, (t, n, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale_up", [1, 3000])
def test_equal_to_plain_python(spark, monkeypatch, scale_up):
    monkeypatch.setattr(mining, "GROUP_ROWS", 120)
    monkeypatch.setattr(mining, "ROWS_AT_ONCE", 37)
    monkeypatch.setattr(mining, "ANCHORS_AT_ONCE", 5)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(3, 8))
    rows = [(i, (scale_up * (base[i % 3] + rng.normal(size=8) * 0.8)).astype(np.float32).tolist(), int(i % 3)) for i in range(400)]
    rows += [(1000 + i, rows[4][1], i % 2) for i in range(60)]  # one vector many times
    rows += [(2000, None, 1), (2010, [1.0, None] * 4, 1), (2020, [float("nan")] * 8, 1), (2030, [float("inf")] * 8, 0), (2040, rows[0][1], None), (None, rows[0][1], 1)]
    rows += [(2050, [0.0] * 8, 1), (2060, [], 2), (2070, [1.0, 2.0], 0)]
    points = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    for shape in ((10, 5, 10, 30, 90), (50, 2, 3, 0, 100)):
        found = mining.hard_negatives(points, *shape).collect()
        assert sorted(tuple(r) for r in found) == expected(rows, *shape)
    assert mining.hard_negatives(points.limit(0)).collect() == []


def test_scores_are_exact_for_large_numbers():
    rng = np.random.default_rng(2)
    for most in (3, 10**4, 5 * 10**7):
        a, b = (rng.integers(-most, most + 1, (7, 2100)) for _ in range(2))
        found = mining.scores(mining.Vectors(a), mining.Vectors(b))
        assert (found == a @ b.T).all()
    with pytest.raises(ValueError):
        mining.scores(mining.Vectors(np.full((1, 4), 2**31)), mining.Vectors(np.full((1, 4), 2**31)))
