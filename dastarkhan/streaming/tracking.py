"""Courier moves fanned out to trackers, as a stream.

Pings stream in; subscriptions (track:courier until the subscriber's next
disconnect) are a static table derived from the request journal.  Each
micro-batch joins its pings to the subscriptions of the same courier in the
same hour bucket (``plans.couriers``), so no courier is paired with every
subscriber.  The ids of pings seen are kept in the state store, so a resent copy counts once however late it comes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.functions.geo import valid_position
from dastarkhan.plans.couriers import _bucket, subscriptions
from dastarkhan.sources.tables import tables
from dastarkhan.streaming.runtime import exists, job_dir, run_available, start, stream_table

SCHEMA = "ping_id bigint, subscriber_id bigint, courier_id bigint, lat double, lng double, received_at timestamp"


def stream_tracking_feed(
    spark: SparkSession, source: str, output: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Run the ping stream against the tracking subscriptions; return every (ping, subscriber) delivered."""
    out = job_dir(spark, "tracking-feed", output)
    t = tables(spark, source)
    subs = subscriptions(t.api_requests)
    horizon = t.courier_pings.agg(F.max("received_at").alias("_last"))
    subs = subs.crossJoin(F.broadcast(horizon))
    last_bucket = _bucket(F.coalesce(F.col("end"), F.col("_last")))
    subs = subs.withColumn(
        "bucket", F.explode(F.sequence(_bucket(F.col("start")), F.greatest(_bucket(F.col("start")), last_bucket)))
    ).drop("_last")

    pings = stream_table(spark, source, "courier_pings", files_per_trigger)
    moves = pings.filter((F.col("channel") == "socket") | ((F.col("channel") == "http") & valid_position(F.col("lat"), F.col("lng"))))
    moves = moves.dropDuplicates(["ping_id"]).select("ping_id", "courier_id", "lat", "lng", "received_at").withColumn("bucket", _bucket(F.col("received_at")))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.join(subs, ["courier_id", "bucket"], "inner").filter(
            (F.col("start") <= F.col("received_at")) & (F.col("end").isNull() | (F.col("received_at") < F.col("end")))
        )
        rows = pairs.select("ping_id", "subscriber_id", "courier_id", "lat", "lng", "received_at")
        rows.write.mode("overwrite").parquet(os.path.join(out, "feed", f"batch={batch_id}"))

    run_available(start(moves, os.path.join(out, "_checkpoint"), sink=each_batch))
    path = os.path.join(out, "feed")
    if not exists(spark, path):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(path).select(*[c.split(" ")[0] for c in SCHEMA.split(", ")])
