"""Order status commands as a stream, with the batch replay's result for any arrival order.

Whether a command is accepted depends on the commands before it, and a late
command may belong before some already seen.  So the commands are kept by order
(``KeyHistory``), and each micro-batch replays the orders it touches from the
snapshot with the batch job's rules.  The new states of those orders are
appended to a change log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.plans.lifecycle import final_status_changes
from dastarkhan.sources.tables import tables
from dastarkhan.streaming.runtime import ChangeLog, KeyHistory, job_dir, run_available, start, stream_table

ROUTES = ("/api/orders/:id/status", "/api/cook/orders/:id/status")
OUT_SCHEMA = "order_id long, status string, courier_id long, estimated_time int, updated_at timestamp"


def stream_order_status(
    spark: SparkSession, source: str, output: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Replay status commands as a stream; return each moved order's final status, courier, estimate and update time."""
    out = job_dir(spark, "order-status", output)
    log = ChangeLog(os.path.join(out, "order_states"), ["order_id"])
    history = KeyHistory(os.path.join(out, "commands"), "target_id")
    snapshot = tables(spark, source)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        commands = history.add(batch, batch_id)
        log.append(final_status_changes(spark, snapshot.with_tables(api_requests=commands)), batch_id)

    requests = stream_table(spark, source, "api_requests", files_per_trigger)
    commands = requests.filter((F.col("method") == "PATCH") & F.col("route").isin(*ROUTES) & F.col("target_id").isNotNull())
    run_available(start(commands, os.path.join(out, "_checkpoint"), sink=each_batch))
    return log.latest(spark, OUT_SCHEMA)
