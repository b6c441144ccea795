"""Courier ping ingest as a stream: quarantine bad HTTP pings, keep each courier's stored position.

Invalid HTTP pings go to ``quarantine`` (one folder per micro-batch,
rewritten on retry).  Valid HTTP pings feed a streaming aggregation keyed by
courier that keeps the ping with the greatest ``(received_at, ping_id)`` in
the state store; in update mode each micro-batch emits only the couriers it
moved, which are appended to the ``courier_locations`` change log.  Copies of
a ping and the way the stream is cut into batches therefore change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.streaming.runtime import ChangeLog, job_dir, run_available, start, stream_table


def failed_rules():
    """Names of the position rules a ping breaks; empty when it is valid."""
    lat, lng = F.col("lat"), F.col("lng")
    return F.array_compact(
        F.array(
            F.when(lat.isNull(), F.lit("lat_missing")),
            F.when(lng.isNull(), F.lit("lng_missing")),
            F.when(~lat.between(-90.0, 90.0), F.lit("lat_out_of_range")),
            F.when(~lng.between(-180.0, 180.0), F.lit("lng_out_of_range")),
        )
    )


LOCATION_SCHEMA = "courier_id bigint, lat decimal(10,8), lng decimal(11,8), updated_at timestamp"


def locations_log(out: str) -> ChangeLog:
    return ChangeLog(os.path.join(out, "courier_locations"), ["courier_id"])


def ingest_courier_pings(
    spark: SparkSession, source: str, output: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Run the ping stream over everything available and return each courier's stored position."""
    out = job_dir(spark, "courier-pings", output)
    log = locations_log(out)
    pings = stream_table(spark, source, "courier_pings", files_per_trigger)
    http = pings.filter(F.col("channel") == "http").withColumn("failed", failed_rules())

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        bad = batch.filter(F.size("failed") > 0).dropDuplicates(["ping_id"])
        bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine", f"batch={batch_id}"))

    latest = (
        http.filter(F.size("failed") == 0)
        .groupBy("courier_id")
        .agg(F.max_by(F.struct("lat", "lng", "received_at"), F.struct("received_at", "ping_id")).alias("p"))
        .select(
            "courier_id", F.col("p.lat").cast("decimal(10,8)").alias("lat"), F.col("p.lng").cast("decimal(11,8)").alias("lng"),
            F.col("p.received_at").alias("updated_at"),
        )
    )
    run_available(start(http, os.path.join(out, "_checkpoint_quarantine"), sink=quarantine))
    run_available(start(latest, os.path.join(out, "_checkpoint"), sink=log.append, mode="update"))
    return log.latest(spark, LOCATION_SCHEMA)
