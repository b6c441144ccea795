"""Whole-week replays that mix several command routes against one order.

When status moves, courier claims, deliveries, cancellations and ratings of
the same order are interleaved, each command's fate depends on all accepted
commands before it, including *which* courier holds the order; likewise a
payment request, a callback and a refund of the same order.  These replays
are ordered folds per order (``operators.keyed_fold``): static checks of each
command (role, body, snapshot facts) are computed by Spark up front, and only
the state-dependent decision runs in the fold, one small step per command.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.functions import json as J
from dastarkhan.functions.signatures import SECRETS, signature_valid
from dastarkhan.functions.text import is_http_url
from dastarkhan.operators.keyed_fold import fold_sessions
from dastarkhan.plans.lifecycle import CLIENT_MOVES, COOK_MOVES, COURIER_MOVES, FINAL_STATUSES, STATUSES
from dastarkhan.plans.payments import NEW_PAYMENT_ID_BASE, callbacks, provider_status
from dastarkhan.sources.requests import commands
from dastarkhan.sources.tables import tables

ORDER_ROUTES = {
    ("PATCH", "/api/orders/:id/status"): "status",
    ("PATCH", "/api/cook/orders/:id/status"): "cook_status",
    ("POST", "/api/courier/orders/:id/accept"): "claim",
    ("POST", "/api/courier/orders/:id/deliver"): "deliver",
    ("PATCH", "/api/admin/orders/:id/cancel"): "cancel",
    ("POST", "/api/orders/:id/rate"): "rate",
}


def accepts(route: str, role, actor, cook_id, current: str, to, est_ok: bool) -> bool:
    """Whether one status command is accepted when the order is in ``current``."""
    if not isinstance(to, str):
        return False
    if route == "cook":
        return role == "cook" and actor is not None and actor == cook_id and (current, to) in COOK_MOVES and est_ok
    if role == "client":
        return (current, to) in CLIENT_MOVES
    if role == "cook":
        return (current, to) in COOK_MOVES
    if role == "courier":
        return (current, to) in COURIER_MOVES
    if role == "admin":
        return to in STATUSES
    return False


def _none(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def _body_ok(kind: Column, v: Column) -> Column:
    obj = J.is_object(v)
    proof = ~J.present(v, "proof_photo_url") | is_http_url(J.text(v, "proof_photo_url"))
    rating = J.is_int(v, "rating") & F.coalesce(J.get(v, "rating", "bigint").between(1, 5), F.lit(False))
    est = ~J.present(v, "estimated_minutes") | (
        J.is_int(v, "estimated_minutes") & F.coalesce(J.get(v, "estimated_minutes", "bigint").between(1, 180), F.lit(False))
    )
    return F.coalesce(
        F.when(kind.isin("status", "cook_status"), obj & J.is_string(v, "status") & F.when(kind == "cook_status", est).otherwise(F.lit(True)))
        .when(kind == "claim", F.lit(True))
        .when(kind == "deliver", obj & proof)
        .when(kind == "cancel", obj & J.nonempty_string(v, "reason"))
        .when(kind == "rate", obj & rating),
        F.lit(False),
    )


def order_command_rows(t) -> DataFrame:
    """Commands of the six order routes with their static checks and the order's snapshot fields."""
    parts = []
    for (method, route), kind in ORDER_ROUTES.items():
        parts.append(commands(t.api_requests, method, route).withColumn("kind", F.lit(kind)))
    c = parts[0]
    for p in parts[1:]:
        c = c.unionByName(p)
    v = F.col("v")
    c = c.select(
        "request_id", "received_at", "actor_id", "actor_role", "kind", F.col("target_id").alias("order_id"),
        _body_ok(F.col("kind"), v).alias("body_ok"), J.text(v, "status").alias("to"),
        J.get(v, "estimated_minutes", "int").alias("estimated_minutes"), J.get(v, "rating", "int").alias("rating"),
    )
    snap = t.food_orders.select(
        F.col("id").alias("order_id"), F.col("status").alias("snap_status"), F.col("courier_id").alias("snap_courier"),
        F.col("client_id").alias("snap_client"), F.col("cook_id").alias("snap_cook"),
    )
    c = c.join(snap, "order_id", "left")
    # Commands that name no order get a key of their own.
    return c.withColumn("fold_key", F.coalesce(F.col("order_id"), -F.col("request_id") - 1)).withColumn("_session", F.lit(0))


def _order_folder():
    st = {"init": False}

    def step(r: dict) -> dict:
        if not st["init"]:
            st.update(init=True, status=_none(r["snap_status"]), courier=_none(r["snap_courier"]))
        kind, role, actor = r["kind"], _none(r["actor_role"]), _none(r["actor_id"])
        status, courier = st["status"], st["courier"]
        ok, reason = False, None
        if status is None or status not in STATUSES:
            reason = "not_found"
        elif kind in ("status", "cook_status"):
            route = "cook" if kind == "cook_status" else "generic"
            if not r["body_ok"]:
                reason = "invalid_body"
            elif accepts(route, role, actor, _none(r["snap_cook"]), status, _none(r["to"]), True):
                ok = True
                if route == "generic" and role == "courier" and r["to"] == "picked_up":
                    st["courier"] = actor
                st["status"] = r["to"]
            else:
                reason = "not_allowed"
        elif kind == "claim":
            if role != "courier":
                reason = "forbidden"
            elif courier is not None:
                reason = "already_taken"
            elif status != "ready":
                reason = "wrong_status"
            else:
                ok = True
                st.update(status="picked_up", courier=actor)
        elif kind == "deliver":
            if role != "courier":
                reason = "forbidden"
            elif not r["body_ok"]:
                reason = "invalid_body"
            elif courier != actor:
                reason = "not_found"
            elif status != "picked_up":
                reason = "wrong_status"
            else:
                ok = True
                st["status"] = "delivered"
        elif kind == "cancel":
            if role != "admin":
                reason = "forbidden"
            elif not r["body_ok"]:
                reason = "invalid_body"
            elif status in FINAL_STATUSES:
                reason = "wrong_status"
            else:
                ok = True
                st["status"] = "cancelled"
        elif kind == "rate":
            if role != "client" or actor != _none(r["snap_client"]):
                reason = "forbidden"
            elif not r["body_ok"]:
                reason = "invalid_body"
            elif status != "delivered":
                reason = "wrong_status"
            else:
                ok = True
        return {
            "request_id": r["request_id"], "order_id": _none(r["order_id"]), "kind": kind, "accepted": ok, "reason": reason,
            "status_after": st["status"], "courier_after": st["courier"],
        }

    return step


def replay_order_commands(spark: SparkSession, source) -> DataFrame:
    """Apply a week of commands from all six order routes in arrival order; one outcome per command."""
    rows = order_command_rows(tables(spark, source))
    return fold_sessions(
        rows, "fold_key", ("received_at", "request_id"), _order_folder,
        "request_id long, order_id long, kind string, accepted boolean, reason string, status_after string, courier_after long",
    )


# ---------------------------------------------------------------- payments


def payment_events(t, secrets: Mapping[str, str] = SECRETS) -> DataFrame:
    """Payment requests, callbacks, refunds and the snapshot's payments of each order, as one ordered table."""
    v = F.col("v")
    opens = commands(t.api_requests, "POST", "/api/payments/create").select(
        F.lit(1).alias("rank"), F.col("received_at").alias("at"), F.col("request_id").alias("source_id"),
        F.lit("open").alias("kind"), J.get(v, "order_id", "bigint").alias("order_id"),
        F.lit(None).cast("bigint").alias("payment_id"),
        (J.is_object(v) & J.is_int(v, "order_id") & F.coalesce(J.text(v, "provider").isin("kaspi", "halyk"), F.lit(False))).alias("body_ok"),
        F.lit(None).cast("string").alias("status"), "actor_id", "actor_role",
    )
    cb = callbacks(t)
    cb = cb.select(
        F.lit(1).alias("rank"), F.col("received_at").alias("at"), F.col("callback_id").alias("source_id"),
        F.lit("callback").alias("kind"), "order_id", F.lit(None).cast("bigint").alias("payment_id"),
        (F.col("parsed") & signature_valid(F.col("provider"), F.col("body"), F.col("signature"), secrets)).alias("body_ok"),
        provider_status().alias("status"),
        F.lit(None).cast("bigint").alias("actor_id"), F.lit(None).cast("string").alias("actor_role"),
    )
    refunds = commands(t.api_requests, "POST", "/api/payments/:id/refund").select(
        F.lit(1).alias("rank"), F.col("received_at").alias("at"), F.col("request_id").alias("source_id"),
        F.lit("refund").alias("kind"), F.lit(None).cast("bigint").alias("order_id"), F.col("target_id").alias("payment_id"),
        (J.is_object(v) & J.nonempty_string(v, "reason")).alias("body_ok"), F.lit(None).cast("string").alias("status"),
        "actor_id", "actor_role",
    )
    # A refund's order: from the snapshot payment, or from the request that opened the payment.
    owners = t.payments.select(F.col("id").alias("payment_id"), F.col("order_id").alias("_o")).unionByName(
        opens.select((F.lit(NEW_PAYMENT_ID_BASE) + F.col("source_id")).alias("payment_id"), F.col("order_id").alias("_o"))
    )
    refunds = refunds.join(owners, "payment_id", "left").withColumn("order_id", F.col("_o")).drop("_o")
    events = opens.unionByName(cb).unionByName(refunds.select(*opens.columns))
    touched = events.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    snap_payments = t.payments.join(touched, "order_id", "left_semi").select(
        F.lit(0).alias("rank"), F.lit(None).cast("timestamp").alias("at"), F.col("id").alias("source_id"),
        F.lit("payment").alias("kind"), "order_id", F.col("id").alias("payment_id"), F.lit(True).alias("body_ok"), "status",
        F.lit(None).cast("bigint").alias("actor_id"), F.lit(None).cast("string").alias("actor_role"),
    )
    # Only opening a payment asks for the cook; money already on its way is settled without one.
    cooks = t.app_users.select(F.col("id").alias("cook_id"), F.lit(True).alias("cook_exists"))
    orders = t.food_orders.join(cooks, "cook_id", "left").select(
        F.col("id").alias("order_id"), F.col("client_id").alias("snap_client"), F.col("payment_status").alias("snap_pay_status"),
        F.lit(True).alias("order_exists"), F.coalesce("cook_exists", F.lit(False)).alias("cook_exists"),
    )
    all_events = snap_payments.unionByName(events).join(orders, "order_id", "left")
    return all_events.withColumn("fold_key", F.coalesce(F.col("order_id"), -F.col("source_id") - 1)).withColumn(
        "_session", F.lit(0)
    ).withColumn("src_order", F.when(F.col("kind") == "callback", 1).otherwise(0))


def _payment_folder():
    st = {"init": False, "payments": {}}

    def step(r: dict) -> dict:
        if not st["init"]:
            st.update(init=True, pay_status=_none(r["snap_pay_status"]))
        kind = r["kind"]
        pays = st["payments"]
        if kind == "payment":
            pays[r["payment_id"]] = _none(r["status"])
            return {"source": None}
        exists = bool(_none(r["order_exists"]))
        ok, changed = False, 0
        if kind == "open":
            ok = (
                r["actor_role"] == "client" and bool(r["body_ok"]) and exists and r["cook_exists"]
                and _none(r["actor_id"]) == _none(r["snap_client"]) and st["pay_status"] != "paid"
            )
            if ok:
                pays[NEW_PAYMENT_ID_BASE + r["source_id"]] = "pending"
                changed = 1
        elif kind == "callback":
            status = _none(r["status"])
            ok = bool(r["body_ok"]) and status is not None and exists
            if ok:
                for pid, s in pays.items():
                    if s == "pending":
                        pays[pid] = status
                        changed += 1
                if status == "paid":
                    st["pay_status"] = "paid"
        elif kind == "refund":
            pid = _none(r["payment_id"])
            who = r["actor_role"] == "admin" or (_none(r["actor_id"]) is not None and _none(r["actor_id"]) == _none(r["snap_client"]))
            ok = bool(r["body_ok"]) and exists and pays.get(pid) == "paid" and who
            if ok:
                pays[pid] = "refunded"
                st["pay_status"] = "refunded"
                changed = 1
        return {
            "source": "callback" if kind == "callback" else "request", "source_id": r["source_id"], "order_id": _none(r["order_id"]),
            "kind": kind, "accepted": ok, "payments_changed": changed, "payment_status_after": st["pay_status"],
        }

    return step


def payment_lifecycle(spark: SparkSession, source, secrets: Mapping[str, str] = SECRETS) -> DataFrame:
    """Replay payment requests, callbacks and refunds per order as one ordered fold; one outcome per event."""
    events = payment_events(tables(spark, source), secrets)
    out = fold_sessions(
        events, "fold_key", ("rank", "at", "src_order", "source_id"), _payment_folder,
        "source string, source_id long, order_id long, kind string, accepted boolean, payments_changed int, payment_status_after string",
    )
    return out.filter(F.col("source").isNotNull())
