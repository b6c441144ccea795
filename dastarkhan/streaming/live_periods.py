"""Couriers' live positions as a stream: when each courier was visible on the map, and where last.

Every position written by a ping lives for a set time, is replaced by the next one and ends when the
courier goes offline. The periods carry their end from the start, so a position expires by the
clock, without a further ping or a timer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dastarkhan.functions.time import ts_lit
from dastarkhan.plans.couriers import HTTP_TTL_S, position_writes, switch_offs
from dastarkhan.streaming.runtime import ChangeLog, job_dir, run_available, start, stream_table
from dastarkhan.streaming.slices import in_slice, sliced

SLICE = "15 minutes"
PIECE_SCHEMA = (
    "courier_id bigint, slice timestamp, live_from timestamp, live_until timestamp, ended_by string, lat double, lng double"
)


def _changes(pings: DataFrame, requests: DataFrame) -> DataFrame:
    """Position writes and switch-offs, each in the slices that it can change.

    A switch-off may end a position of the slice before its own. At one instant switch-offs sort before pings.
    """
    writes = position_writes(pings).select(
        "courier_id", F.col("received_at").alias("in_slice"), F.col("received_at").alias("at"), "ping_id",
        F.col("expires_at").alias("until"), "lat", "lng",
    )
    longest = F.make_dt_interval(secs=F.lit(HTTP_TTL_S))
    offs = switch_offs(requests).select(
        "courier_id", F.explode(F.array(F.col("received_at"), F.col("received_at") - longest)).alias("in_slice"),
        F.col("received_at").alias("at"),
    )
    return writes.unionByName(offs, allowMissingColumns=True).filter("courier_id is not null")


def _pieces(slices: DataFrame) -> DataFrame:
    """The live periods within each slice."""
    order = in_slice("courier_id", "at", F.col("ping_id").asc_nulls_first())
    rows = slices.select("courier_id", "slice", F.inline("rows"))
    # The expiry of a switch-off is NULL: nothing goes on after it.
    goes_on = F.coalesce(F.col("at") < F.lag("until").over(order), F.lit(False))
    cut = F.lead("ping_id").over(order).isNull() & (F.lead("at").over(order) < F.col("until"))
    rows = rows.select("*", (~goes_on).cast("int").alias("first"), F.when(cut, F.lead("at").over(order)).alias("off"))
    rows = rows.withColumn("period", F.sum("first").over(order)).filter("ping_id is not null")
    last = F.max_by(F.struct("off", "until", "lat", "lng"), F.struct("at", "ping_id")).alias("last")
    return rows.groupBy("courier_id", "slice", "period").agg(F.min("at").alias("live_from"), last).select(
        "courier_id", "slice", "live_from", F.coalesce("last.off", "last.until").alias("live_until"),
        F.when(F.col("last.off").isNull(), "expiry").otherwise("offline").alias("ended_by"), "last.lat", "last.lng",
    )


def _log(output: str) -> ChangeLog:
    return ChangeLog(os.path.join(output, "live_periods"), ["courier_id", "slice"])


def written_periods(spark: SparkSession, output: str) -> DataFrame:
    """The live periods known so far, those that run on from slice to slice joined."""
    order = Window.partitionBy("courier_id").orderBy("live_from")
    pieces = _log(output).newest_rows(spark, PIECE_SCHEMA)
    goes_on = F.coalesce(F.col("live_from") < F.lag("live_until").over(order), F.lit(False))
    pieces = pieces.withColumn("first", (~goes_on).cast("int")).withColumn("period", F.sum("first").over(order))
    last = F.max_by(F.struct("live_until", "ended_by", "lat", "lng"), "live_from").alias("last")
    return pieces.groupBy("courier_id", "period").agg(F.min("live_from").alias("live_from"), last).select(
        "courier_id", "live_from", "last.live_until", "last.ended_by", "last.lat", "last.lng"
    )


def live_positions(spark: SparkSession, output: str, now) -> DataFrame:
    """Couriers on the map at ``now``, which may not lie before their newest ping; readable while the stream runs."""
    at = ts_lit(now)
    live = _log(output).newest_rows(spark, PIECE_SCHEMA).filter(F.col("slice") > at - F.expr("INTERVAL 1 HOUR"))
    newest = live.groupBy("courier_id").agg(F.max_by(F.struct("live_until", "lat", "lng"), "live_from").alias("last"))
    return newest.select("courier_id", "last.*").filter(F.col("live_until") > at)


def courier_live_periods(
    spark: SparkSession, source: str, output: str | None = None, files_per_trigger: int | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Run the streams of pings and online switches over everything available; one row per unbroken live period."""
    out = job_dir(spark, "live-periods", output)
    log = _log(out)
    changes = _changes(
        stream_table(spark, source, "courier_pings", files_per_trigger), stream_table(spark, source, "api_requests", files_per_trigger)
    )
    slices = sliced(changes, "courier_id", "in_slice", SLICE, lateness)
    run_available(
        start(slices, os.path.join(out, "_checkpoint"), sink=lambda batch, number: log.append(_pieces(batch), number), mode="update")
    )
    return written_periods(spark, out)
