"""Streams that keep their rows in slices of time, against plain Python over the whole journal."""

import datetime as dt
import os
import tempfile

import pytest
from dastarkhan.streaming import status_history
from tests import brute
from tests.test_streaming import split_copy


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def in_parts(spark, job, root, *journals):
    """The job's result over journals of four files, with a stop after two."""
    scratch = tempfile.mkdtemp(prefix="run-")
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for journal in journals:
        split_copy(root, src, journal, 4, upto=2)
    job(spark, src, output=out, files_per_trigger=1)
    for journal in journals:
        split_copy(root, src, journal, 4, start=2)
    return job(spark, src, output=out, files_per_trigger=1), out


def periods(root):
    changes = {}
    for p in brute.load(root, "courier_pings").itertuples():
        lat, lng = brute.val(p.lat), brute.val(p.lng)
        inside = lat is not None and lng is not None and -90 <= lat <= 90 and -180 <= lng <= 180
        if brute.val(p.courier_id) is not None and (p.channel == "socket" or (p.channel == "http" and inside)):
            life = dt.timedelta(seconds=30 if p.channel == "socket" else 60)
            changes.setdefault(int(p.courier_id), {})[(p.received_at, 1, p.ping_id)] = (p.received_at + life, lat, lng)
    for r in brute.requests(root, "PATCH", ["/api/courier/status"]):
        body = brute.body(r["body"])
        if r["actor_role"] == "courier" and isinstance(body, dict) and body.get("is_online") is False:
            changes.setdefault(int(r["actor_id"]), {})[(r["received_at"], 0, r["request_id"])] = None
    found = []
    for courier, rows in changes.items():
        live = None
        for (at, is_ping, _), row in sorted(rows.items()):
            if live and at >= live[1]:
                found.append((courier, *live))
                live = None
            if is_ping:
                live = (live[0] if live else at, row[0], "expiry", *row[1:])
            elif live:
                found.append((courier, live[0], at, "offline", *live[3:]))
                live = None
        if live:
            found.append((courier, *live))
    return found


def stays(root):
    events = {}
    for e in brute.load(root, "order_events").itertuples():
        body = brute.body(e.body)
        if not isinstance(body, dict) or not brute.is_int(body.get("order_id")):
            continue
        status = {"order.created": "pending", "order.status_changed": body.get("status")}.get(e.routing_key)
        if status in ("pending", "confirmed", "cooking", "ready", "picked_up", "delivered", "cancelled"):
            events.setdefault(body["order_id"], {})[(e.ts, e.event_id)] = status
    found = []
    for order, rows in events.items():
        own = []
        for (at, _), status in sorted(rows.items()):
            if not own or own[-1][0] != status:
                own.append((status, at.to_pydatetime().replace(tzinfo=None)))
        ends = [at for _, at in own[1:]] + [None]
        found += [(order, i + 1, status, at, end) for i, ((status, at), end) in enumerate(zip(own, ends))]
    return found


def test_status_history(spark, root):
    got, _ = in_parts(spark, status_history.order_status_history, root, "order_events")
    rows = got.collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(stays(root))
    assert all((r.minutes is None) if r.left_at is None else abs(r.minutes * 60 - (r.left_at - r.entered_at).total_seconds()) < 1e-6 for r in rows)
