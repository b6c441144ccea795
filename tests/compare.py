"""Compare a Spark result with rows computed by DuckDB SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "app_users", "cook_profiles", "courier_profiles", "dishes", "food_orders", "order_lines", "payments",
    "api_requests", "payment_callbacks", "courier_pings", "order_events", "otp_events",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        # Structs from DuckDB and maps from either side: values in field order.
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_matches_sql(spark_df, root: str, sql: str, rel: float = 1e-9):
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = [tuple(norm(x) for x in r) for r in cur.fetchall()]
    got_df = spark_df.select(*cols)
    got = rows_of(got_df)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    got.sort(key=key)
    expected.sort(key=key)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for g, e in zip(got, expected):
        assert close(g, e, rel), f"\n got {g}\nwant {e}"
