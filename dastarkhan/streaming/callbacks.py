"""Provider callbacks as a stream: verify, normalise and apply them to payments.

A callback moves every pending payment of its order; once one moves them out
of 'pending', later callbacks of that order find nothing pending.  So the
state per order is two values -- the first applied callback leaving
'pending' and the last applied callback -- plus the last paid time, all
min/max aggregates kept by a streaming aggregation; each micro-batch appends
the orders it changed to a change log, and payment states are read off it
against the snapshot.
Unparseable, forged and unmapped callbacks go to quarantine.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.functions.signatures import SECRETS, signature_valid
from dastarkhan.plans.payments import callbacks, provider_status
from dastarkhan.sources.tables import Tables, tables
from dastarkhan.streaming.runtime import ChangeLog, job_dir, run_available, start, stream_table

ORDER = ("received_at", "callback_id")
DECISION_SCHEMA = (
    "order_id bigint, closing struct<received_at:timestamp,callback_id:bigint,status:string>, "
    "last struct<received_at:timestamp,callback_id:bigint,status:string>, paid_at timestamp"
)


def _checked(stream: DataFrame, spark: SparkSession, secrets: Mapping[str, str]) -> DataFrame:
    c = callbacks(Tables(spark, {"payment_callbacks": stream}))
    return c.withColumns(
        {
            "verified": F.col("parsed") & signature_valid(F.col("provider"), F.col("body"), F.col("signature"), secrets),
            "status": provider_status(),
        }
    ).withColumn("applied", F.col("verified") & F.col("status").isNotNull() & F.col("order_id").isNotNull())


def decisions_log(out: str) -> ChangeLog:
    return ChangeLog(os.path.join(out, "order_decisions"), ["order_id"])


def payment_callback_ingest(
    spark: SparkSession, source: str, output: str | None = None, files_per_trigger: int | None = None,
    secrets: Mapping[str, str] = SECRETS,
) -> DataFrame:
    """Run the callback stream over everything available; return the final state of every payment touched."""
    out = job_dir(spark, "payment-callbacks", output)
    log = decisions_log(out)
    t = tables(spark, source)
    checked = _checked(stream_table(spark, source, "payment_callbacks", files_per_trigger), spark, secrets)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        batch.filter(~F.col("applied")).select("callback_id", "received_at", "provider", "body", "signature").write.mode(
            "overwrite"
        ).parquet(os.path.join(out, "quarantine", f"batch={batch_id}"))

    key = F.struct(*ORDER, "status")
    decisions = checked.filter("applied").groupBy("order_id").agg(
        F.min(F.when(F.col("status") != "pending", key)).alias("closing"),
        F.max(key).alias("last"),
        F.max(F.when(F.col("status") == "paid", F.col("received_at"))).alias("paid_at"),
    )
    run_available(start(checked, os.path.join(out, "_checkpoint_quarantine"), sink=quarantine))
    run_available(start(decisions, os.path.join(out, "_checkpoint"), sink=log.append, mode="update"))

    d = log.latest(spark, DECISION_SCHEMA).select("order_id", F.coalesce("closing", "last").alias("d"))
    pending = t.payments.filter(F.col("status") == "pending").select(F.col("id").alias("payment_id"), "order_id", "paid_at")
    changed = pending.join(d, "order_id", "inner")
    return changed.select(
        "payment_id", "order_id", F.col("d.status").alias("status"),
        F.when(F.col("d.status") == "paid", F.col("d.received_at")).otherwise(F.col("paid_at")).alias("paid_at"),
        F.col("d.callback_id").alias("changed_by"),
    )


def orders_marked_paid(spark: SparkSession, output: str) -> DataFrame:
    """Orders whose payment_status the ingested paid callbacks set to 'paid', with the last paid time."""
    d = decisions_log(output).latest(spark, DECISION_SCHEMA)
    return d.filter(F.col("paid_at").isNotNull()).select("order_id", "paid_at")
