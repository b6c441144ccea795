"""Order views: detail, per-party order lists, queues and history pages.

Every list follows one plan shape:

1. filter the orders (status, dates) so the predicate reaches the scan;
2. keep only orders whose required parties exist and, where the view shows
   items, that have at least one line with an existing dish (left semi joins,
   which never multiply rows);
3. rank per key and keep the page (``WindowGroupLimit`` trims each key to
   ``offset + limit`` rows before the shuffle);
4. only then join names and build the ``items`` arrays for the kept orders.

Steps 3 and 4 mean the nested arrays and the user lookups cost in proportion to
what is shown, not to the order table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.operators.items import items as build_items
from dastarkhan.operators.paging import listed, newest_first, page, page_per_key
from dastarkhan.sources.tables import tables


def people(users: DataFrame, role: str, fields: Sequence[str] = ("name",)) -> DataFrame:
    """``app_users`` renamed for joining as one party of an order: ``<role>_id``, ``<role>_<field>``."""
    return users.select(F.col("id").alias(f"{role}_id"), *[F.col(f).alias(f"{role}_{f}") for f in fields])


def exists_in(orders: DataFrame, users: DataFrame, key: str) -> DataFrame:
    """Orders whose ``key`` names an existing user."""
    return orders.join(users.select(F.col("id").alias(key)), key, "left_semi")


def with_items_only(orders: DataFrame, order_lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """Orders having at least one line whose dish exists."""
    lines = order_lines.select("order_id", "dish_id").join(
        dishes.select(F.col("id").alias("dish_id")), "dish_id", "left_semi"
    )
    return orders.join(lines, orders["id"] == lines["order_id"], "left_semi")


def attach_items(orders: DataFrame, t, fields: Sequence[str]) -> DataFrame:
    """Join the ``items`` array of each (already narrowed) order; orders without items drop out."""
    it = build_items(t.order_lines, t.dishes, fields, orders=orders.select("id"))
    return orders.join(it.withColumnRenamed("order_id", "id"), "id", "inner")


def order_details(spark: SparkSession, source, ids: Sequence[int] | None = None) -> DataFrame:
    """Every order, or those listed, with its parties' names and contacts and its items."""
    t = tables(spark, source)
    u = t.app_users
    o = listed(t.food_orders, "id", ids).select("id", "status", "total_price", "created_at", "client_id", "cook_id", "courier_id")
    o = o.join(people(u, "client", ("name", "phone")), "client_id", "inner")
    o = o.join(people(u, "cook", ("name", "avatar_url")), "cook_id", "inner")
    o = o.join(people(u, "courier", ("name", "phone")), "courier_id", "left")
    it = build_items(t.order_lines, t.dishes, ("line_id", "dish_id", "name", "quantity", "price", "image_url"))
    o = o.join(it.withColumnRenamed("order_id", "id"), "id", "inner")
    return o.select(
        "id", "status", "total_price", "created_at", "client_name", "client_phone", "cook_name",
        F.col("cook_avatar_url").alias("cook_avatar"), "courier_name", "courier_phone", "items",
    )


ORDER_DETAILS_SQL = """
WITH it AS (
  SELECT l.order_id, list(struct_pack(line_id := l.id, dish_id := l.dish_id, name := d.name, quantity := l.quantity,
                                      price := l.price_at_order, image_url := d.image_url) ORDER BY l.id) AS items
  FROM order_lines l JOIN dishes d ON d.id = l.dish_id GROUP BY l.order_id)
SELECT o.id, o.status, o.total_price, o.created_at, c.name AS client_name, c.phone AS client_phone,
       k.name AS cook_name, k.avatar_url AS cook_avatar, r.name AS courier_name, r.phone AS courier_phone, it.items
FROM food_orders o JOIN app_users c ON c.id = o.client_id JOIN app_users k ON k.id = o.cook_id
LEFT JOIN app_users r ON r.id = o.courier_id JOIN it ON it.order_id = o.id
"""

_ITEMS_PRICED = ("dish_id", "name", "quantity", "price")


def client_orders(
    spark: SparkSession, source, status: str | None = None, limit: int = 20, offset: int = 0
) -> DataFrame:
    """Each client's newest orders with cook, courier and items."""
    t = tables(spark, source)
    u = t.app_users
    o = t.food_orders
    if status is not None:
        o = o.filter(F.col("status") == status)
    o = o.select("id", "client_id", "cook_id", "courier_id", "status", "total_price", "created_at")
    o = with_items_only(exists_in(o, u, "cook_id"), t.order_lines, t.dishes)
    o = page_per_key(o, ["client_id"], newest_first(), limit, offset)
    o = o.join(people(u, "cook", ("name", "avatar_url")), "cook_id", "inner")
    o = o.join(people(u, "courier"), "courier_id", "left")
    o = attach_items(o, t, _ITEMS_PRICED)
    return o.select(
        "client_id", "id", "status", "total_price", "created_at", "cook_name",
        F.col("cook_avatar_url").alias("cook_avatar"), "courier_name", "items", "rank",
    )


def _items_sql(fields: str) -> str:
    return f"""it AS (SELECT l.order_id, list(struct_pack({fields}) ORDER BY l.id) AS items
  FROM order_lines l JOIN dishes d ON d.id = l.dish_id GROUP BY l.order_id)"""


_PRICED_SQL = "dish_id := l.dish_id, name := d.name, quantity := l.quantity, price := l.price_at_order"
_NAMED_SQL = "name := d.name, quantity := l.quantity"

CLIENT_ORDERS_SQL = f"""
WITH {_items_sql(_PRICED_SQL)}
SELECT o.client_id, o.id, o.status, o.total_price, o.created_at, k.name AS cook_name, k.avatar_url AS cook_avatar,
       r.name AS courier_name, it.items,
       CAST(row_number() OVER (PARTITION BY o.client_id ORDER BY o.created_at DESC NULLS FIRST, o.id) AS INTEGER) AS rank
FROM food_orders o JOIN app_users k ON k.id = o.cook_id LEFT JOIN app_users r ON r.id = o.courier_id
JOIN it ON it.order_id = o.id
QUALIFY rank <= 20
"""

COOK_QUEUE_STATUSES = ("pending", "confirmed", "cooking", "ready")


def cook_orders(
    spark: SparkSession,
    source,
    statuses: Sequence[str] = COOK_QUEUE_STATUSES,
    limit: int = 20,
    offset: int = 0,
) -> DataFrame:
    """Each cook's work queue: newest orders in the chosen statuses with client contact and items."""
    t = tables(spark, source)
    u = t.app_users
    o = t.food_orders.filter(F.col("status").isin(*statuses)).select(
        "id", "cook_id", "client_id", "status", "total_price", "created_at", "comment", "estimated_time"
    )
    o = with_items_only(exists_in(o, u, "client_id"), t.order_lines, t.dishes)
    o = page_per_key(o, ["cook_id"], newest_first(), limit, offset)
    o = o.join(people(u, "client", ("name", "phone")), "client_id", "inner")
    o = attach_items(o, t, _ITEMS_PRICED)
    return o.select(
        "cook_id", "id", "status", "total_price", "created_at", "comment", "estimated_time",
        "client_name", "client_phone", "items", "rank",
    )


COOK_ORDERS_SQL = f"""
WITH {_items_sql(_PRICED_SQL)}
SELECT o.cook_id, o.id, o.status, o.total_price, o.created_at, o.comment, o.estimated_time,
       c.name AS client_name, c.phone AS client_phone, it.items,
       CAST(row_number() OVER (PARTITION BY o.cook_id ORDER BY o.created_at DESC NULLS FIRST, o.id) AS INTEGER) AS rank
FROM food_orders o JOIN app_users c ON c.id = o.client_id JOIN it ON it.order_id = o.id
WHERE o.status IN ('pending', 'confirmed', 'cooking', 'ready')
QUALIFY rank <= 20
"""


def courier_orders(
    spark: SparkSession, source, status: str | None = None, limit: int = 20, offset: int = 0
) -> DataFrame:
    """Each courier's list: own orders plus the shared pool of unassigned ready orders, newest first.

    Only the pool's best ``offset + limit`` orders can reach any courier's page,
    so just those are broadcast to the couriers; the per-courier work stays
    bounded by the page size whatever the size of the pool.
    """
    t = tables(spark, source)
    u = t.app_users
    cols = ("id", "courier_id", "client_id", "cook_id", "status", "total_price", "created_at", "delivery_address")
    o = t.food_orders
    if status is not None:
        o = o.filter(F.col("status") == status)
    o = exists_in(exists_in(o.select(*cols), u, "client_id"), u, "cook_id")
    couriers = u.filter(F.col("role") == "courier").select(F.col("id").alias("courier_id"))
    own = o.filter(F.col("courier_id").isNotNull()).join(couriers, "courier_id", "left_semi")
    pool = o.filter(F.col("courier_id").isNull() & (F.col("status") == "ready")).drop("courier_id")
    pool_top = page(pool, newest_first(), offset + limit, 0, rank="_pool_rank").drop("_pool_rank")
    shared = couriers.crossJoin(F.broadcast(pool_top))
    both = own.unionByName(shared)
    ranked = page_per_key(both, ["courier_id"], newest_first(), limit, offset)
    ranked = ranked.join(people(u, "client", ("name", "phone")), "client_id", "inner")
    ranked = ranked.join(people(u, "cook"), "cook_id", "inner")
    return ranked.select(
        "courier_id", "id", "status", "total_price", "created_at", "delivery_address",
        "client_name", "client_phone", "cook_name", "rank",
    )


COURIER_ORDERS_SQL = """
WITH o AS (SELECT f.* FROM food_orders f WHERE EXISTS (SELECT 1 FROM app_users c WHERE c.id = f.client_id)
                                          AND EXISTS (SELECT 1 FROM app_users k WHERE k.id = f.cook_id)),
r AS (SELECT id AS courier_id FROM app_users WHERE role = 'courier'),
cand AS (
  SELECT r.courier_id, o.* EXCLUDE (courier_id) FROM r JOIN o ON o.courier_id = r.courier_id
  UNION ALL
  SELECT r.courier_id, o.* EXCLUDE (courier_id) FROM r, o WHERE o.courier_id IS NULL AND o.status = 'ready')
SELECT cand.courier_id, cand.id, cand.status, cand.total_price, cand.created_at, cand.delivery_address,
       c.name AS client_name, c.phone AS client_phone, k.name AS cook_name,
       CAST(row_number() OVER (PARTITION BY cand.courier_id ORDER BY cand.created_at DESC NULLS FIRST, cand.id) AS INTEGER) AS rank
FROM cand JOIN app_users c ON c.id = cand.client_id JOIN app_users k ON k.id = cand.cook_id
QUALIFY rank <= 20
"""


def admin_orders(
    spark: SparkSession, source, status: str | None = None, limit: int = 20, offset: int = 0
) -> DataFrame:
    """The newest page of all orders with the three parties and items."""
    t = tables(spark, source)
    u = t.app_users
    o = t.food_orders
    if status is not None:
        o = o.filter(F.col("status") == status)
    o = o.select("id", "client_id", "cook_id", "courier_id", "status", "total_price", "created_at")
    o = with_items_only(exists_in(exists_in(o, u, "client_id"), u, "cook_id"), t.order_lines, t.dishes)
    o = page(o, newest_first(), limit, offset)
    o = o.join(people(u, "client", ("name", "phone")), "client_id", "inner")
    o = o.join(people(u, "cook"), "cook_id", "inner")
    o = o.join(people(u, "courier"), "courier_id", "left")
    o = attach_items(o, t, _ITEMS_PRICED)
    return o.select(
        "id", "status", "total_price", "created_at", "client_name", "client_phone", "cook_name",
        "courier_name", "items", "rank",
    )


ADMIN_ORDERS_SQL = f"""
WITH {_items_sql(_PRICED_SQL)}
SELECT o.id, o.status, o.total_price, o.created_at, c.name AS client_name, c.phone AS client_phone,
       k.name AS cook_name, r.name AS courier_name, it.items,
       CAST(row_number() OVER (ORDER BY o.created_at DESC NULLS FIRST, o.id) AS INTEGER) AS rank
FROM food_orders o JOIN app_users c ON c.id = o.client_id JOIN app_users k ON k.id = o.cook_id
LEFT JOIN app_users r ON r.id = o.courier_id JOIN it ON it.order_id = o.id
QUALIFY rank <= 20
"""


def cook_reviews(spark: SparkSession, source, limit: int = 20, offset: int = 0) -> DataFrame:
    """Each cook's newest rated orders with comment, client and items."""
    t = tables(spark, source)
    u = t.app_users
    o = t.food_orders.filter(F.col("rating").isNotNull()).select(
        "id", "cook_id", "client_id", "rating", "rating_comment", "created_at"
    )
    o = with_items_only(exists_in(o, u, "client_id"), t.order_lines, t.dishes)
    o = page_per_key(o, ["cook_id"], newest_first(), limit, offset)
    o = o.join(people(u, "client", ("name", "avatar_url")), "client_id", "inner")
    o = attach_items(o, t, ("name", "quantity"))
    return o.select(
        "cook_id", F.col("id").alias("order_id"), "rating", "rating_comment", "created_at", "client_name",
        F.col("client_avatar_url").alias("client_avatar"), "items", "rank",
    )


COOK_REVIEWS_SQL = f"""
WITH {_items_sql(_NAMED_SQL)}
SELECT o.cook_id, o.id AS order_id, o.rating, o.rating_comment, o.created_at, c.name AS client_name,
       c.avatar_url AS client_avatar, it.items,
       CAST(row_number() OVER (PARTITION BY o.cook_id ORDER BY o.created_at DESC NULLS FIRST, o.id) AS INTEGER) AS rank
FROM food_orders o JOIN app_users c ON c.id = o.client_id JOIN it ON it.order_id = o.id
WHERE o.rating IS NOT NULL
QUALIFY rank <= 20
"""


def _bare_date(value: str) -> Column:
    """A date or timestamp text as an instant; a bare date means its midnight UTC."""
    return F.lit(value).cast("timestamp")


def courier_history(
    spark: SparkSession,
    source,
    date_from: str | None = None,
    date_to: str | None = None,
    limit: int = 20,
    offset: int = 0,
) -> DataFrame:
    """Each courier's delivered orders, latest delivery first, with fee, rating, parties and items.

    ``date_from``/``date_to`` bound ``delivered_at`` inclusively; a bare date means its midnight.
    """
    t = tables(spark, source)
    u = t.app_users
    o = t.food_orders.filter((F.col("status") == "delivered") & F.col("courier_id").isNotNull())
    if date_from is not None:
        o = o.filter(F.col("delivered_at") >= _bare_date(date_from))
    if date_to is not None:
        o = o.filter(F.col("delivered_at") <= _bare_date(date_to))
    o = o.select(
        "id", "courier_id", "client_id", "cook_id", "delivered_at", "delivery_fee", "total_price", "rating",
        "delivery_address",
    )
    o = with_items_only(exists_in(exists_in(o, u, "client_id"), u, "cook_id"), t.order_lines, t.dishes)
    o = page_per_key(o, ["courier_id"], newest_first("delivered_at"), limit, offset)
    o = o.join(people(u, "client"), "client_id", "inner").join(people(u, "cook"), "cook_id", "inner")
    o = attach_items(o, t, ("name", "quantity"))
    return o.select(
        "courier_id", F.col("id").alias("order_id"), "delivered_at", "delivery_fee", "total_price", "rating",
        "delivery_address", "client_name", "cook_name", "items", "rank",
    )


COURIER_HISTORY_SQL = f"""
WITH {_items_sql(_NAMED_SQL)}
SELECT o.courier_id, o.id AS order_id, o.delivered_at, o.delivery_fee, o.total_price, o.rating, o.delivery_address,
       c.name AS client_name, k.name AS cook_name, it.items,
       CAST(row_number() OVER (PARTITION BY o.courier_id ORDER BY o.delivered_at DESC NULLS FIRST, o.id) AS INTEGER) AS rank
FROM food_orders o JOIN app_users c ON c.id = o.client_id JOIN app_users k ON k.id = o.cook_id
JOIN it ON it.order_id = o.id
WHERE o.status = 'delivered' AND o.courier_id IS NOT NULL
QUALIFY rank <= 20
"""


def ready_order_queue(spark: SparkSession, source, limit: int = 20) -> DataFrame:
    """The oldest ready orders waiting for a courier, with parties and items."""
    t = tables(spark, source)
    u = t.app_users
    o = t.food_orders.filter((F.col("status") == "ready") & F.col("courier_id").isNull()).select(
        "id", "client_id", "cook_id", "created_at", "total_price", "delivery_address", "delivery_lat", "delivery_lng"
    )
    o = with_items_only(exists_in(exists_in(o, u, "client_id"), u, "cook_id"), t.order_lines, t.dishes)
    o = page(o, [F.col("created_at").asc_nulls_last(), F.col("id").asc()], limit)
    o = o.join(people(u, "client"), "client_id", "inner").join(people(u, "cook", ("name", "phone")), "cook_id", "inner")
    o = attach_items(o, t, ("name", "quantity"))
    return o.select(
        "id", "created_at", "total_price", "delivery_address", "delivery_lat", "delivery_lng",
        "client_name", "cook_name", "cook_phone", "items", "rank",
    )


READY_ORDER_QUEUE_SQL = f"""
WITH {_items_sql(_NAMED_SQL)}
SELECT o.id, o.created_at, o.total_price, o.delivery_address, o.delivery_lat, o.delivery_lng,
       c.name AS client_name, k.name AS cook_name, k.phone AS cook_phone, it.items,
       CAST(row_number() OVER (ORDER BY o.created_at ASC NULLS LAST, o.id) AS INTEGER) AS rank
FROM food_orders o JOIN app_users c ON c.id = o.client_id JOIN app_users k ON k.id = o.cook_id
JOIN it ON it.order_id = o.id
WHERE o.status = 'ready' AND o.courier_id IS NULL
QUALIFY rank <= 20
"""


def courier_active_order(spark: SparkSession, source, ids: Sequence[int] | None = None) -> DataFrame:
    """The picked-up order each courier, or each one listed, carries (lowest id if several), with contacts and items."""
    t = tables(spark, source)
    u = t.app_users
    o = listed(t.food_orders, "courier_id", ids).filter((F.col("status") == "picked_up") & F.col("courier_id").isNotNull())
    o = with_items_only(exists_in(exists_in(o, u, "client_id"), u, "cook_id"), t.order_lines, t.dishes)
    first = o.groupBy("courier_id").agg(F.min("id").alias("id"))
    o = t.food_orders.join(first.drop("courier_id"), "id", "left_semi").select(
        "id", "courier_id", "client_id", "cook_id", "delivery_address", "delivery_lat", "delivery_lng", "comment",
        "total_price",
    )
    o = o.join(people(u, "client", ("name", "phone")), "client_id", "inner")
    o = o.join(people(u, "cook", ("name", "phone")), "cook_id", "inner")
    o = attach_items(o, t, ("name", "quantity", "image_url"))
    return o.select(
        "courier_id", F.col("id").alias("order_id"), "delivery_address", "delivery_lat", "delivery_lng", "comment",
        "total_price", "client_name", "client_phone", "cook_name", "cook_phone", "items",
    )


COURIER_ACTIVE_ORDER_SQL = f"""
WITH {_items_sql("name := d.name, quantity := l.quantity, image_url := d.image_url")}
SELECT o.courier_id, o.id AS order_id, o.delivery_address, o.delivery_lat, o.delivery_lng, o.comment, o.total_price,
       c.name AS client_name, c.phone AS client_phone, k.name AS cook_name, k.phone AS cook_phone, it.items
FROM food_orders o JOIN app_users c ON c.id = o.client_id JOIN app_users k ON k.id = o.cook_id
JOIN it ON it.order_id = o.id
WHERE o.status = 'picked_up' AND o.courier_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.courier_id ORDER BY o.id) = 1
"""


def user_recent_orders(spark: SparkSession, source, limit: int = 5, ids: Sequence[int] | None = None) -> DataFrame:
    """Each (listed) user's newest orders in any role they hold on the order, each order once."""
    t = tables(spark, source)
    o = t.food_orders.select(
        F.col("id").alias("order_id"), "status", "total_price", "created_at",
        F.explode(F.array_distinct(F.array_compact(F.array("client_id", "cook_id", "courier_id")))).alias("user_id"),
    )
    o = listed(o, "user_id", ids).join(t.app_users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    ranked = page_per_key(o, ["user_id"], newest_first("created_at", "order_id"), limit)
    return ranked.select("user_id", "order_id", "status", "total_price", "created_at", "rank")


USER_RECENT_ORDERS_SQL = """
WITH pairs AS (
  SELECT DISTINCT u.id AS user_id, o.id AS order_id, o.status, o.total_price, o.created_at
  FROM app_users u JOIN food_orders o ON u.id IN (o.client_id, o.cook_id, o.courier_id))
SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST, order_id) AS INTEGER) AS rank
FROM pairs QUALIFY rank <= 5
"""
