import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from dastarkhan.plans import  lifecycle, notifications
from dastarkhan.streaming import events, orders

SNAPSHOT = ("app_users", "cook_profiles", "courier_profiles", "dishes", "food_orders", "order_lines", "payments")


def split_copy(src: str, dest: str, journal: str, parts: int, upto: int | None = None, start: int = 0):
    """Copy the snapshot and cut ``journal`` into ``parts`` files, written in order."""
    os.makedirs(dest, exist_ok=True)
    for name in SNAPSHOT:
        target = os.path.join(dest, f"{name}.parquet")
        if not os.path.exists(target):
            shutil.copy(os.path.join(src, f"{name}.parquet"), target)
    table = pq.read_table(os.path.join(src, f"{journal}.parquet"))
    folder = os.path.join(dest, f"{journal}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(start, parts if upto is None else upto):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:05d}.parquet"))
        time.sleep(0.02)
    return dest


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_event_stream_equals_batch(spark, sf001, scratch):
    src = split_copy(sf001, os.path.join(scratch, "in"), "order_events", 5)
    got = events.order_event_consumer(spark, src, output=os.path.join(scratch, "out"), files_per_trigger=1)
    want = notifications.notification_outbox(spark, sf001).filter("source = 'event'").withColumnRenamed("source_id", "event_id")
    cols = ["event_id", "user_id", "kind", "order_id", "body"]
    assert _rows(got, cols) == _rows(want, cols)


def test_order_status_stream_equals_batch(spark, sf001, scratch):
    src = split_copy(sf001, os.path.join(scratch, "in"), "api_requests", 4, upto=2)
    out = os.path.join(scratch, "out")
    orders.stream_order_status(spark, src, output=out, files_per_trigger=1)
    split_copy(sf001, src, "api_requests", 4, start=2)
    got = orders.stream_order_status(spark, src, output=out, files_per_trigger=1)
    want = lifecycle.final_status_changes(spark, sf001)
    cols = ["order_id", "status", "courier_id", "estimated_time", "updated_at"]
    assert _rows(got, cols) == _rows(want, cols)


@pytest.fixture
def unsorted(data_dir, scratch):
    """A folder whose journals come in four files, with rows out of time order."""

    def cut(journal):
        return split_copy(os.path.join(data_dir, "odd"), os.path.join(scratch, "in"), journal, 4, upto=2)

    return cut


def _sorted(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)
