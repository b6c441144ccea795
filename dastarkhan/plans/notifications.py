"""Push notifications due from order events and successful payments.

A status change to confirmed, picked_up or delivered notifies the order's
client; a new order notifies its cook; a paid callback notifies the client.
Recipients must hold a push token (whether they are active is not checked).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.functions import json as J
from dastarkhan.functions.signatures import SECRETS
from dastarkhan.plans.payments import verified_callbacks
from dastarkhan.sources.tables import tables

CLIENT_STATUSES = ("confirmed", "picked_up", "delivered")

# Display texts per notification kind: title and body (with the order number).
TEXTS = {
    "new_order": ("New order", "Order #%d is waiting for you"),
    "confirmed": ("Order confirmed", "Your order #%d has been confirmed"),
    "picked_up": ("Courier on the way", "Your order #%d has been picked up"),
    "delivered": ("Order delivered", "Your order #%d has been delivered"),
    "paid": ("Payment received", "Payment for order #%d went through"),
}


def _texts(kind: Column, order_id: Column) -> tuple[Column, Column]:
    title, body = F.lit(None).cast("string"), F.lit(None).cast("string")
    for k, (t, b) in TEXTS.items():
        title = F.when(kind == k, F.lit(t)).otherwise(title)
        body = F.when(kind == k, F.format_string(b, order_id)).otherwise(body)
    return title, body


def recipients(users: DataFrame) -> DataFrame:
    """Users who can receive pushes: ``user_id, token``."""
    return users.filter(F.col("fcm_token").isNotNull()).select(F.col("id").alias("user_id"), F.col("fcm_token").alias("token"))


def event_notifications(events: DataFrame, users: DataFrame) -> DataFrame:
    """Notifications from order events (already one row per event id): event_id, user_id, token, kind, order_id, title, body."""
    v = J.parse("body")
    key = F.col("routing_key")
    status = J.text(v, "status")
    kind = F.when((key == "order.status_changed") & status.isin(*CLIENT_STATUSES), status).when(key == "order.created", F.lit("new_order"))
    user = F.when(key == "order.created", F.when(J.is_int(v, "cook_id"), J.get(v, "cook_id", "bigint"))).otherwise(
        F.when(J.is_int(v, "client_id"), J.get(v, "client_id", "bigint"))
    )
    e = events.filter(J.is_object(v)).select(
        "event_id", kind.alias("kind"), user.alias("user_id"),
        F.when(J.is_int(v, "order_id"), J.get(v, "order_id", "bigint")).alias("order_id"),
    ).filter(F.col("kind").isNotNull())
    e = e.join(recipients(users), "user_id", "inner")
    title, body = _texts(F.col("kind"), F.col("order_id"))
    return e.select("event_id", "user_id", "token", "kind", "order_id", title.alias("title"), body.alias("body"))


def payment_notifications(spark: SparkSession, source, secrets: Mapping[str, str] = SECRETS) -> DataFrame:
    """Notifications to the client of each order an accepted paid callback applies to."""
    t = tables(spark, source)
    paid = verified_callbacks(t, secrets).filter(F.col("accepted") & (F.col("status") == "paid")).select("callback_id", "order_id")
    paid = paid.join(t.food_orders.select(F.col("id").alias("order_id"), F.col("client_id").alias("user_id")), "order_id", "inner")
    paid = paid.join(recipients(t.app_users), "user_id", "inner").withColumn("kind", F.lit("paid"))
    title, body = _texts(F.col("kind"), F.col("order_id"))
    return paid.select("callback_id", "user_id", "token", "kind", "order_id", title.alias("title"), body.alias("body"))


def notification_outbox(spark: SparkSession, source, secrets: Mapping[str, str] = SECRETS) -> DataFrame:
    """Every push message due from the order events and the successful payment callbacks."""
    t = tables(spark, source)
    events = event_notifications(t.order_events.dropDuplicates(["event_id"]), t.app_users).select(
        F.lit("event").alias("source"), F.col("event_id").alias("source_id"), "user_id", "token", "kind", "order_id", "title", "body"
    )
    payments = payment_notifications(spark, t, secrets).select(
        F.lit("callback").alias("source"), F.col("callback_id").alias("source_id"), "user_id", "token", "kind", "order_id", "title", "body"
    )
    return events.unionByName(payments)
