"""Intermediate tables and group-wise work shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a reread, and what later steps see
    no longer depends on how tasks are rerun.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_by_id(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` for pandas, the ids as text: beside a missing id, pandas would round large numbers."""
    return documents.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), "text")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def each_group(
    df: DataFrame, keys: list[str], work: Callable[[pd.DataFrame], pd.DataFrame | None], schema: str
) -> DataFrame:
    """``work`` on the rows of every key, streamed through partitions sorted by the keys.

    Cheaper than ``applyInPandas`` for very many small groups. Callers bound the
    rows of a key.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        last = None
        for frame in frames:
            if not len(frame):
                continue
            columns = [frame[k].to_numpy() for k in keys]
            new = np.zeros(len(frame), bool)
            for c in columns:
                new[1:] |= c[1:] != c[:-1]
            new[0] = last is not None and last != tuple(c[0] for c in columns)
            last = tuple(c[-1] for c in columns)
            cuts = [0, *np.flatnonzero(new).tolist(), len(frame)]
            found = []
            for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
                if i and held:
                    found.append(work(pd.concat(held) if len(held) > 1 else held[0]))
                    held = []
                if end > start:
                    held.append(frame.iloc[start:end])
            found = [f for f in found if f is not None and len(f)]
            if found:
                yield pd.concat(found)
        if held:
            out = work(pd.concat(held) if len(held) > 1 else held[0])
            if out is not None and len(out):
                yield out

    n = shuffle_partitions(df.sparkSession)
    return df.repartition(n, *keys).sortWithinPartitions(*keys).mapInPandas(run, schema)
