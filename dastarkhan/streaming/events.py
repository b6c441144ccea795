"""Order event consumer as a stream: route, parse, drop redeliveries and emit push notifications.

Redelivered copies carry the same ``event_id``.  The ids seen are kept in the
state store without a time limit, so an event counts once however late it or
its copies arrive; a long-lived stream should use the RocksDB state store,
which keeps them on disk.  Each micro-batch writes its notifications and its rejects to per-batch folders, rewritten on
retry, so output is exactly once across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.functions import json as J
from dastarkhan.plans.notifications import event_notifications
from dastarkhan.plans.quality import NOTIFY_KEY, ORDERS_KEY
from dastarkhan.sources.tables import tables
from dastarkhan.streaming.runtime import exists, job_dir, run_available, start, stream_table

OUTBOX_SCHEMA = "event_id bigint, user_id bigint, token string, kind string, order_id bigint, title string, body string"


def order_event_consumer(
    spark: SparkSession, source: str, output: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Consume the order event stream and return the notification outbox it produced."""
    out = job_dir(spark, "order-events", output)
    users = tables(spark, source).app_users

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        key = F.col("routing_key")
        routed = batch.filter(key.rlike(ORDERS_KEY) | key.rlike(NOTIFY_KEY))
        rejects = routed.filter(~J.is_object(J.parse("body"))).select("event_id", "ts", "routing_key", "body")
        rejects.write.mode("overwrite").parquet(os.path.join(out, "quarantine", f"batch={batch_id}"))
        event_notifications(routed, users).write.mode("overwrite").parquet(os.path.join(out, "outbox", f"batch={batch_id}"))

    events = stream_table(spark, source, "order_events", files_per_trigger).dropDuplicates(["event_id"])
    run_available(start(events, os.path.join(out, "_checkpoint"), sink=each_batch))
    outbox = os.path.join(out, "outbox")
    if not exists(spark, outbox):
        return spark.createDataFrame([], OUTBOX_SCHEMA)
    return spark.read.schema(OUTBOX_SCHEMA).parquet(outbox).select(*[c.split(" ")[0] for c in OUTBOX_SCHEMA.split(", ")])
