import pandas as pd
import pytest

from dastarkhan.plans import notifications
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


AS_OF = pd.Timestamp("2024-03-28 12:00:00", tz="UTC")


def _valid(p):
    return p.lat is not None and p.lng is not None and not pd.isna(p.lat) and not pd.isna(p.lng) and -90 <= p.lat <= 90 and -180 <= p.lng <= 180


def _pings(root):
    return list(brute.load(root, "courier_pings").sort_values(["received_at", "ping_id"]).itertuples())


def _clears(root):
    out = {}
    for c in brute.requests(root, "PATCH", ["/api/courier/status"]):
        b = brute.body(c["body"])
        if c["actor_role"] == "courier" and isinstance(b, dict) and b.get("is_online") is False and c["received_at"] <= AS_OF:
            out[c["actor_id"]] = max(out.get(c["actor_id"], c["received_at"]), c["received_at"])
    return out


def test_outbox_event_part(spark, root):
    users = {int(u.id): u.fcm_token for u in brute.load(root, "app_users").itertuples() if u.fcm_token is not None}
    ev = brute.load(root, "order_events").drop_duplicates("event_id")
    want = {}
    for e in ev.itertuples():
        b = brute.body(e.body)
        if not isinstance(b, dict):
            continue
        if e.routing_key == "order.status_changed" and b.get("status") in ("confirmed", "picked_up", "delivered"):
            uid, kind = b.get("client_id"), b["status"]
        elif e.routing_key == "order.created":
            uid, kind = b.get("cook_id"), "new_order"
        else:
            continue
        if brute.is_int(uid) and uid in users:
            want[e.event_id] = (uid, kind)
    got = {r.source_id: (r.user_id, r.kind) for r in notifications.notification_outbox(spark, root).collect() if r.source == "event"}
    assert got == want
