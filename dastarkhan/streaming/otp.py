"""The one-time-code log as a stream, with the batch audit's verdicts for any arrival order.

Events are kept by phone (``KeyHistory``), and each micro-batch classifies the
phones it touches anew, so a late event also corrects the verdicts after it.
Malformed numbers have no state: their events are classified once, as they come.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.functions import phones
from dastarkhan.plans.audits import classified_codes
from dastarkhan.streaming.runtime import ChangeLog, KeyHistory, exists, job_dir, run_available, start, stream_table

OUT_SCHEMA = "seq long, phone_key string, kind string, verdict string, sends_left int, attempts_left int"


def stream_otp_audit(
    spark: SparkSession, source: str, output: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Classify every send and check of the one-time-code log as a stream; return all verdicts."""
    out = job_dir(spark, "otp-audit", output)
    log = ChangeLog(os.path.join(out, "verdicts"), ["phone_key"])
    malformed = ChangeLog(os.path.join(out, "malformed"), ["seq"])
    history = KeyHistory(os.path.join(out, "events"), "phone_key")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        invalid = F.col("phone_key") == phones.INVALID
        malformed.append(classified_codes(batch.filter(invalid)), batch_id)
        log.append(classified_codes(history.add(batch.filter(~invalid), batch_id)), batch_id)

    events = stream_table(spark, source, "otp_events", files_per_trigger).withColumn("phone_key", phones.key(F.col("phone")))
    run_available(start(events, os.path.join(out, "_checkpoint"), sink=each_batch))
    if not exists(spark, log.path):
        return spark.createDataFrame([], OUT_SCHEMA)
    columns = [c.split(" ")[0] for c in OUT_SCHEMA.split(", ")]
    return log.newest_rows(spark, OUT_SCHEMA).select(*columns).union(spark.read.schema(OUT_SCHEMA).parquet(malformed.path).select(*columns))
