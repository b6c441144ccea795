"""Row-by-row reference implementations, used only to check the Spark jobs."""

from __future__ import annotations

import json
import os

import pandas as pd

STATUSES = ("pending", "confirmed", "cooking", "ready", "picked_up", "delivered", "cancelled")
COOK_MOVES = {("pending", "confirmed"), ("confirmed", "cooking"), ("cooking", "ready"), ("pending", "cancelled"), ("confirmed", "cancelled")}
CLIENT_MOVES = {("pending", "cancelled")}
COURIER_MOVES = {("ready", "picked_up"), ("picked_up", "delivered")}


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def body(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


def is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool)


def val(x):
    return None if x is None or (isinstance(x, float) and pd.isna(x)) else x


def requests(root, method, routes):
    r = load(root, "api_requests")
    r = r[(r.method == method) & r.route.isin(routes)].sort_values(["received_at", "request_id"])
    return [row._asdict() for row in r.itertuples(index=False)]


def replay_status(root):
    orders = {int(o.id): {"status": o.status, "cook_id": val(o.cook_id), "courier": val(o.courier_id)} for o in load(root, "food_orders").itertuples()}
    out = {}
    for c in requests(root, "PATCH", ["/api/orders/:id/status", "/api/cook/orders/:id/status"]):
        route = "cook" if c["route"].startswith("/api/cook") else "generic"
        oid = val(c["target_id"])
        b = body(c["body"])
        o = orders.get(oid)
        ok = False
        if o is not None and isinstance(b, dict) and isinstance(b.get("status"), str) and o["status"] in STATUSES:
            to, frm, role = b["status"], o["status"], c["actor_role"]
            if route == "cook":
                est = b.get("estimated_minutes", None) if "estimated_minutes" in b else "absent"
                est_ok = est == "absent" or (is_int(est) and 1 <= est <= 180)
                ok = role == "cook" and val(c["actor_id"]) == o["cook_id"] and (frm, to) in COOK_MOVES and est_ok
            else:
                ok = (
                    (role == "client" and (frm, to) in CLIENT_MOVES)
                    or (role == "cook" and (frm, to) in COOK_MOVES)
                    or (role == "courier" and (frm, to) in COURIER_MOVES)
                    or (role == "admin" and to in STATUSES)
                )
            if ok:
                if route == "generic" and role == "courier" and to == "picked_up":
                    o["courier"] = val(c["actor_id"])
                o["status"] = to
        out[c["request_id"]] = (c["request_id"], oid, route, ok, o["status"] if o else None, o["courier"] if o else None)
    return out


def first_wins(root, route, valid_fn):
    """Generic 'first valid command per order is accepted' reference."""
    seen = set()
    res = {}
    for c in requests(root, "POST" if "accept" in route or "deliver" in route else "PATCH", [route]):
        oid = val(c["target_id"])
        ok = valid_fn(c, body(c["body"])) and oid not in seen
        if ok:
            seen.add(oid)
        res[c["request_id"]] = ok
    return res
