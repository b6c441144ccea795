import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from dastarkhan.operators.state_scan import running_last, scan_states, time_slice

T0 = dt.datetime(2024, 3, 26, 12, 0, 0)
N_STATES = 3


def _commands(seed: int, n: int = 400):
    """Random commands: one hot key with most rows, many in the same second, plus cold keys."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 0 if rnd.random() < 0.6 else rnd.randint(1, 12)
        ts = T0 + dt.timedelta(microseconds=rnd.choice([0, 10, 999_999, 1_000_000]) + rnd.randint(0, 5) * 1_000_000)
        nxt = [rnd.randrange(N_STATES) for _ in range(N_STATES)]
        ok = [rnd.random() < 0.5 for _ in range(N_STATES)]
        nxt = [n if o else s for s, (n, o) in enumerate(zip(nxt, ok))]
        value = rnd.choice([None, rnd.randint(1, 99)])
        rows.append((key, ts, i, key % N_STATES, nxt, ok, value))
    return rows


def _df(spark, rows, slice_micros):
    df = spark.createDataFrame(rows, "k long, ts timestamp, id long, init int, nxt array<int>, ok array<boolean>, val long")
    return df.withColumn("_slice", time_slice("ts", slice_micros))


@pytest.mark.parametrize("seed,slice_micros", [(1, 1_000_000), (2, 1), (3, 10**12)])
def test_scan_states_equals_sequential_fold(spark, seed, slice_micros):
    rows = _commands(seed)
    got = {r.id: (r.state_before, r.accepted, r.state_after) for r in scan_states(_df(spark, rows, slice_micros), "k", ("ts", "id"), "init", "nxt", "ok", N_STATES).collect()}
    state, want = {}, {}
    for k, ts, i, init, nxt, ok, _ in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        s = state.get(k, init)
        want[i] = (s, ok[s], nxt[s])
        state[k] = nxt[s]
    assert got == want


@pytest.mark.parametrize("seed,slice_micros", [(4, 1_000_000), (5, 1)])
def test_running_last_equals_sequential(spark, seed, slice_micros):
    rows = _commands(seed)
    df = running_last(_df(spark, rows, slice_micros), "k", ("ts", "id"), {"last": F.col("val")})
    got = {r.id: r.last for r in df.collect()}
    last, want = {}, {}
    for k, ts, i, *_, val in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if val is not None:
            last[k] = val
        want[i] = last.get(k)
    assert got == want
