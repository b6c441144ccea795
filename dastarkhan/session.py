"""SparkSession settings the jobs assume: UTC clock, AQE on, no web UI."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "dastarkhan") -> SparkSession:
    """A local session for development and tests.

    On a cluster, build the session from the cluster's own configuration and
    keep ``spark.sql.session.timeZone=UTC``; ``spark.checkpoint.dir`` must then
    name a shared folder.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only when none is configured and Spark runs on one machine."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if conf_dir and not current:
        spark.sparkContext.setCheckpointDir(conf_dir)
        current = spark.sparkContext.getCheckpointDir()
    if not conf_dir and not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        conf_dir = tempfile.mkdtemp(prefix="dastarkhan-ckpt-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir or current


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and continue from that table.

    Used where one intermediate feeds several branches of a plan, so its
    upstream runs once and a lost executor does not recompute it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for a job's outputs and stream state."""
    import os
    import uuid

    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
