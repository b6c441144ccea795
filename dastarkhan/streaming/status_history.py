"""Each order's status history from the event stream, with the time spent in each status."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dastarkhan.functions import json as J
from dastarkhan.plans.lifecycle import STATUSES
from dastarkhan.streaming.runtime import ChangeLog, job_dir, run_available, start, stream_table
from dastarkhan.streaming.slices import in_slice, sliced

SLICE = "1 hour"
CHANGE_SCHEMA = "order_id bigint, slice timestamp, entered_at timestamp, event_id bigint, status string"


def status_events(events: DataFrame) -> DataFrame:
    """Events that put an order into a status; a created order is pending."""
    v = J.parse("body")
    told = F.when(J.text(v, "status").isin(*STATUSES), J.text(v, "status"))
    status = F.when(F.col("routing_key") == "order.created", "pending").when(F.col("routing_key") == "order.status_changed", told)
    order_id = F.when(J.is_object(v) & J.is_int(v, "order_id"), J.get(v, "order_id", "bigint"))
    rows = events.select(order_id.alias("order_id"), F.col("ts").alias("in_slice"), F.col("ts").alias("entered_at"), "event_id", status.alias("status"))
    return rows.filter("order_id is not null and status is not null")


def _changes(slices: DataFrame) -> DataFrame:
    """The events of each slice that change the status within it."""
    before = F.lag("status").over(in_slice("order_id", "entered_at", "event_id"))
    rows = slices.select("order_id", "slice", F.inline("rows")).withColumn("before", before)
    return rows.filter("before is null or before <> status").drop("before")


def order_status_history(
    spark: SparkSession, source: str, output: str | None = None, files_per_trigger: int | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Run the event stream over everything available; one row per order and stay in a status.

    A late event corrects the stays around it: only its slice of the order is written again.
    """
    out = job_dir(spark, "status-history", output)
    log = ChangeLog(os.path.join(out, "status_changes"), ["order_id", "slice"])
    events = status_events(stream_table(spark, source, "order_events", files_per_trigger))
    slices = sliced(events, "order_id", "in_slice", SLICE, lateness)
    run_available(
        start(slices, os.path.join(out, "_checkpoint"), sink=lambda batch, number: log.append(_changes(batch), number), mode="update")
    )
    order = Window.partitionBy("order_id").orderBy("entered_at", "event_id")
    changes = log.newest_rows(spark, CHANGE_SCHEMA).withColumn("before", F.lag("status").over(order))
    left = F.lead("entered_at").over(order)
    return changes.filter("before is null or before <> status").select(
        "order_id", F.row_number().over(order).alias("stay"), "status", "entered_at", left.alias("left_at"),
        ((F.unix_micros(left) - F.unix_micros("entered_at")) / 60e6).alias("minutes"),
    )
