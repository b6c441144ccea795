"""Paging and top-k, globally and per key.

Global pages use ``orderBy(...).limit(offset + limit)``, which Spark runs as a
per-partition top-k followed by a merge of at most ``offset + limit`` rows per
partition, so no stage ever sees the whole table.  Ranks are then numbered
over that small remainder.

Per-key pages use ``row_number`` over ``partitionBy(key)`` with a literal
upper bound, which Spark turns into a ``WindowGroupLimit``: each map task
keeps only the best ``offset + limit`` rows per key before the shuffle, so a
hot key costs no more than a cold one after the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def page(df: DataFrame, order: Sequence[Column], limit: int, offset: int = 0, rank: str = "rank") -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of ``df`` in ``order``, with their 1-based position."""
    top = df.orderBy(*order).limit(offset + limit)
    ranked = top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    return ranked.filter(F.col(rank) > offset)


def page_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    offset: int = 0,
    rank: str = "rank",
) -> DataFrame:
    """Per key, rows ``offset+1 .. offset+limit`` in ``order`` with their position within the key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(w))
    return ranked.filter((F.col(rank) > offset) & (F.col(rank) <= offset + limit))


def newest_first(ts: str = "created_at", tiebreak: str = "id") -> list[Column]:
    """created_at descending with NULL first, then id ascending."""
    return [F.col(ts).desc_nulls_first(), F.col(tiebreak).asc()]


def listed(rows: DataFrame, column: str, ids: Sequence[int] | None) -> DataFrame:
    """The rows whose ``column`` is one of ``ids``; all of them without a list."""
    return rows if ids is None else rows.filter(F.col(column).isin(*ids))
