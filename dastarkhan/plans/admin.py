"""Admin screens over orders and payments: order search, problem orders, payment status lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.functions.time import AS_OF, ts_lit
from dastarkhan.operators.paging import newest_first, page
from dastarkhan.plans.views import exists_in, people
from dastarkhan.sources.tables import tables

SEARCH_STATUSES = ("pending", "ready", "picked_up")


def order_search(
    spark: SparkSession,
    source,
    statuses: Sequence[str] | None = SEARCH_STATUSES,
    cook_id: int | None = None,
    courier_id: int | None = None,
    date_from: str | None = "2024-03-01",
    date_to: str | None = "2024-03-25",
    limit: int = 30,
    offset: int = 0,
) -> DataFrame:
    """Admin order search: one page with party names and line counts, plus the unpaged total.

    Bounds on ``created_at`` are inclusive, and a bare date means its midnight
    UTC.  Line counts are computed only for the orders on the page.
    """
    t = tables(spark, source)
    u = t.app_users
    o = t.food_orders
    if statuses:
        o = o.filter(F.col("status").isin(*statuses))
    if cook_id is not None:
        o = o.filter(F.col("cook_id") == cook_id)
    if courier_id is not None:
        o = o.filter(F.col("courier_id") == courier_id)
    if date_from is not None:
        o = o.filter(F.col("created_at") >= F.lit(date_from).cast("timestamp"))
    if date_to is not None:
        o = o.filter(F.col("created_at") <= F.lit(date_to).cast("timestamp"))
    o = o.select("id", "status", "total_price", "created_at", "client_id", "cook_id", "courier_id")
    o = exists_in(exists_in(o, u, "client_id"), u, "cook_id")
    total = o.agg(F.count("*").alias("total_count"))
    shown = page(o, newest_first(), limit, offset)
    ids = F.broadcast(shown.select(F.col("id").alias("order_id")))
    counts = t.order_lines.join(ids, "order_id", "left_semi").groupBy(F.col("order_id").alias("id")).agg(
        F.count("*").alias("items_count")
    )
    out = (
        shown.join(people(u, "client"), "client_id", "inner")
        .join(people(u, "cook"), "cook_id", "inner")
        .join(people(u, "courier"), "courier_id", "left")
        .join(counts, "id", "left")
        .crossJoin(F.broadcast(total))
    )
    return out.select(
        "id", "status", "total_price", "created_at", "client_name", "cook_name", "courier_name",
        F.coalesce("items_count", F.lit(0).cast("bigint")).alias("items_count"), "total_count", "rank",
    )


ORDER_SEARCH_SQL = """
WITH m AS (
  SELECT o.*, c.name AS client_name, k.name AS cook_name, r.name AS courier_name
  FROM food_orders o JOIN app_users c ON c.id = o.client_id JOIN app_users k ON k.id = o.cook_id
  LEFT JOIN app_users r ON r.id = o.courier_id
  WHERE o.status IN ('pending', 'ready', 'picked_up')
    AND o.created_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND o.created_at <= TIMESTAMPTZ '2024-03-25 00:00:00+00')
SELECT id, status, total_price, created_at, client_name, cook_name, courier_name,
       (SELECT count(*) FROM order_lines l WHERE l.order_id = m.id) AS items_count,
       count(*) OVER () AS total_count,
       CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS INTEGER) AS rank
FROM m QUALIFY rank <= 30
"""


def problem_orders(spark: SparkSession, source, as_of=AS_OF, limit: int = 50) -> DataFrame:
    """The newest orders needing attention: low ratings, stuck pending orders, slow deliveries.

    Pending counts after 15 minutes from creation; picked up counts after 60
    minutes from the last update (any update resets it).  Both are strict.
    """
    t = tables(spark, source)
    u = t.app_users
    now = ts_lit(as_of)
    o = t.food_orders
    cond = (
        (F.col("rating") <= 2)
        | ((F.col("status") == "pending") & (F.col("created_at") < now - F.expr("INTERVAL 15 MINUTES")))
        | ((F.col("status") == "picked_up") & (F.col("updated_at") < now - F.expr("INTERVAL 60 MINUTES")))
    )
    o = o.filter(cond).select(
        "id", "status", "total_price", "rating", "rating_comment", "created_at", "delivered_at", "client_id",
        "cook_id", "courier_id",
    )
    o = exists_in(exists_in(o, u, "client_id"), u, "cook_id")
    shown = page(o, newest_first(), limit)
    out = (
        shown.join(people(u, "client", ("name", "phone")), "client_id", "inner")
        .join(people(u, "cook"), "cook_id", "inner")
        .join(people(u, "courier"), "courier_id", "left")
    )
    minutes = (F.unix_micros(now) - F.unix_micros(F.col("created_at"))) / F.lit(60_000_000.0)
    return out.select(
        "id", "status", "total_price", "rating", "rating_comment", "created_at", "delivered_at", "client_name",
        "client_phone", "cook_name", "courier_name", minutes.cast("double").alias("minutes_since_created"), "rank",
    )


PROBLEM_ORDERS_SQL = """
SELECT o.id, o.status, o.total_price, o.rating, o.rating_comment, o.created_at, o.delivered_at,
       c.name AS client_name, c.phone AS client_phone, k.name AS cook_name, r.name AS courier_name,
       (epoch_us(TIMESTAMPTZ '2024-03-25 18:00:00+00') - epoch_us(o.created_at)) / 60000000.0 AS minutes_since_created,
       CAST(row_number() OVER (ORDER BY o.created_at DESC NULLS FIRST, o.id) AS INTEGER) AS rank
FROM food_orders o JOIN app_users c ON c.id = o.client_id JOIN app_users k ON k.id = o.cook_id
LEFT JOIN app_users r ON r.id = o.courier_id
WHERE o.rating <= 2
   OR (o.status = 'pending' AND o.created_at < TIMESTAMPTZ '2024-03-25 17:45:00+00')
   OR (o.status = 'picked_up' AND o.updated_at < TIMESTAMPTZ '2024-03-25 17:00:00+00')
QUALIFY rank <= 50
"""


def payment_statuses(spark: SparkSession, source) -> DataFrame:
    """Answer each payment status lookup; only the order's client or an admin sees the payment."""
    t = tables(spark, source)
    req = t.api_requests.filter(
        (F.col("method") == "GET") & (F.col("route") == "/api/payments/:id/status")
    ).select("request_id", "actor_id", "actor_role", F.col("target_id").alias("payment_id"))
    pay = t.payments.select(F.col("id").alias("payment_id"), "order_id", "status", "amount", "provider")
    orders = t.food_orders.select(F.col("id").alias("order_id"), "client_id")
    out = req.join(pay, "payment_id", "inner").join(orders, "order_id", "inner")
    visible = F.coalesce(F.col("actor_id") == F.col("client_id"), F.lit(False)) | F.coalesce(
        F.col("actor_role") == "admin", F.lit(False)
    )
    return out.select(
        "request_id", "payment_id", visible.alias("visible"),
        F.when(visible, F.col("status")).alias("status"),
        F.when(visible, F.col("amount")).alias("amount"),
        F.when(visible, F.col("provider")).alias("provider"),
    )


PAYMENT_STATUSES_SQL = """
SELECT r.request_id, p.id AS payment_id,
       coalesce(r.actor_id = o.client_id, false) OR coalesce(r.actor_role = 'admin', false) AS visible,
       CASE WHEN coalesce(r.actor_id = o.client_id, false) OR coalesce(r.actor_role = 'admin', false) THEN p.status END AS status,
       CASE WHEN coalesce(r.actor_id = o.client_id, false) OR coalesce(r.actor_role = 'admin', false) THEN p.amount END AS amount,
       CASE WHEN coalesce(r.actor_id = o.client_id, false) OR coalesce(r.actor_role = 'admin', false) THEN p.provider END AS provider
FROM api_requests r JOIN payments p ON p.id = r.target_id JOIN food_orders o ON o.id = p.order_id
WHERE r.method = 'GET' AND r.route = '/api/payments/:id/status'
"""
