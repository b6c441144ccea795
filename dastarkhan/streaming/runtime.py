"""Streaming plumbing: file sources for journal tables, change logs of keyed results, and runs to completion.

Journals arrive as Parquet files.  ``stream_table`` reads one as a stream in
file order with its declared schema.  Results that must be kept up to date
(latest positions, order states, payment decisions) keep their state in
Spark's state store and append each micro-batch's changed keys to a
``ChangeLog``; a retried batch rewrites its own folder, so a restart neither
loses nor repeats work, and readers take the newest row per key.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dastarkhan.session import work_dir
from dastarkhan.sources.tables import SCHEMAS, struct_type


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Journal ``name`` under ``root`` as a streaming DataFrame, one or more files per micro-batch."""
    path = os.path.join(root, f"{name}.parquet")
    reader = spark.readStream.schema(struct_type(name))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


class ChangeLog:
    """Per-batch changes of a keyed result, appended under ``batch=<id>``; the result is the newest row per key.

    The state itself lives in Spark's state store (a streaming aggregation or
    ``applyInPandasWithState`` in update mode), which emits only the keys a
    micro-batch changed; each batch's changes are written to their own folder,
    rewritten if the batch is retried.  A micro-batch therefore costs what it
    changed, not the size of the table.
    """

    def __init__(self, path: str, key: Sequence[str]):
        self.path = path
        self.key = list(key)

    def append(self, changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(os.path.join(self.path, f"batch={batch_id}"))

    def latest(self, spark: SparkSession, schema: str) -> DataFrame:
        """The newest row per key over all batches written so far."""
        cols = [c.split(" ")[0] for c in schema.split(", ")]
        if not exists(spark, self.path):
            return spark.createDataFrame([], schema)
        log = spark.read.schema(schema + ", batch long").parquet(self.path)
        rest = [c for c in cols if c not in self.key]
        best = log.groupBy(*self.key).agg(F.max_by(F.struct(*rest), F.col("batch")).alias("_row"))
        return best.select(*self.key, "_row.*").select(*cols)

    def newest_rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """All rows that the last batch with a key wrote for it, where every batch rewrites a key's whole result."""
        log = spark.read.schema(schema + ", batch long").parquet(self.path)
        last = log.groupBy(*self.key).agg(F.max("batch").alias("batch"))
        return log.join(last, [*self.key, "batch"], "left_semi").drop("batch")


class KeyHistory:
    """Journal rows kept by key, so that a key can be replayed from its start when a micro-batch adds to it.

    Makes order-dependent rules independent of arrival order: a late row is sorted into its
    place.  Rows lie in one folder per batch, rewritten if the batch is retried, and in hash
    buckets of the key, so that a replay reads only the buckets it needs.
    """

    def __init__(self, path: str, key: str, buckets: int = 32):
        self.path = path
        self.key = key
        self.buckets = buckets

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch and return every row so far of the keys that occur in it."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        rows = batch.withColumn("_bucket", bucket).repartition("_bucket")
        rows.write.mode("overwrite").partitionBy("_bucket").parquet(os.path.join(self.path, f"_batch={batch_id}"))
        schema = T.StructType([*batch.schema.fields, T.StructField("_bucket", T.IntegerType()), T.StructField("_batch", T.LongType())])
        kept = batch.sparkSession.read.schema(schema).parquet(self.path).filter(F.col("_batch") <= batch_id)
        touched = kept.filter(F.col("_batch") == batch_id).select("_bucket", self.key).distinct()
        return kept.join(touched, ["_bucket", self.key], "left_semi").select(*batch.columns)


def run_available(query: StreamingQuery) -> None:
    """Block until a stream started with ``availableNow`` has consumed everything, then surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start(
    df: DataFrame,
    checkpoint: str,
    *,
    sink: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
    mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with ``availableNow``: into ``foreachBatch(sink)`` or an exactly-once Parquet sink at ``path``."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    if sink is not None:
        return w.foreachBatch(sink).start()
    return w.format("parquet").start(path)


def job_dir(spark: SparkSession, name: str, output: str | None) -> str:
    """The folder a streaming job keeps its outputs and checkpoints in."""
    return output or work_dir(spark, name)


__all__ = ["SCHEMAS", "ChangeLog", "KeyHistory", "job_dir", "run_available", "start", "stream_table"]
