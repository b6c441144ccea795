"""Journal rows of one key kept in slices of time, so that a late row costs its own slice and not the key's history.

A streaming aggregation keeps the rows of every (key, slice) in Spark's state store. Each micro-batch
emits the slices that it touched, whole; a job reduces them to short pieces, appends these to a
change log, and joins the pieces of neighbouring slices when the result is read. Copies of a row, the
order of arrival, the way the stream is cut into batches and restarts therefore change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def sliced(rows: DataFrame, key: str, time: str, length: str, lateness: str | None = None) -> DataFrame:
    """``key, slice, rows``: the distinct rows of each key in each slice of ``length``, as a stream in update mode.

    The state grows with the journal unless ``lateness`` is given: then slices that much older
    than the newest row leave the state, and rows that come later still are ignored.
    """
    if lateness:
        rows = rows.withWatermark(time, lateness)
    fields = [c for c in rows.columns if c not in (key, time)]
    slices = rows.groupBy(key, F.window(time, length).alias("slice")).agg(F.collect_set(F.struct(*fields)).alias("rows"))
    return slices.select(key, F.col("slice.start").alias("slice"), "rows")


def in_slice(key: str, *order: str) -> WindowSpec:
    """The rows of one slice in order."""
    return Window.partitionBy(key, "slice").orderBy(*order)
