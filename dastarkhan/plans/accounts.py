"""Account views: profiles, admin rosters and searches, push audiences and the user export.

None of these outputs carries a password hash; push tokens appear only in the
push audiences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.functions.geo import valid_position
from dastarkhan.functions.text import contains_term
from dastarkhan.operators.paging import listed, page
from dastarkhan.sources.tables import tables

PUBLIC_USER_FIELDS = ("id", "phone", "name", "role", "avatar_url", "rating", "created_at")


def user_directory(spark: SparkSession, source, ids: Sequence[int] | None = None) -> DataFrame:
    """Every (listed) user's public account fields, as stored."""
    return listed(tables(spark, source).app_users, "id", ids).select(*PUBLIC_USER_FIELDS)


USER_DIRECTORY_SQL = "SELECT id, phone, name, role, avatar_url, rating, created_at FROM app_users"


def cook_profile_view(spark: SparkSession, source, ids: Sequence[int] | None = None) -> DataFrame:
    """Account fields with the cook profile, for every user that has one, whatever the role."""
    t = tables(spark, source)
    p = t.cook_profiles.withColumnRenamed("user_id", "id")
    return listed(t.app_users, "id", ids).join(p, "id", "inner").select(
        "id", "phone", "name", "avatar_url", "rating", "lat", "lng", "bio", "speciality", "is_online",
        "work_start", "work_end", "total_orders", "total_earned",
    )


COOK_PROFILE_VIEW_SQL = """
SELECT u.id, u.phone, u.name, u.avatar_url, u.rating, u.lat, u.lng, p.bio, p.speciality, p.is_online,
       p.work_start, p.work_end, p.total_orders, p.total_earned
FROM app_users u JOIN cook_profiles p ON p.user_id = u.id
"""

_COOK_PROFILE = ("bio", "speciality", "is_online", "work_start", "work_end", "total_orders", "total_earned")
_COURIER_PROFILE = ("is_online", "total_deliveries", "total_earned", "vehicle_type", "updated_at")


def user_profiles(spark: SparkSession, source, ids: Sequence[int] | None = None) -> DataFrame:
    """Each (listed) user with the cook or courier profile that matches their current role, else NULL."""
    t = tables(spark, source)
    cook = t.cook_profiles.select(
        F.col("user_id").alias("id"), F.struct(*_COOK_PROFILE).alias("_cook")
    )
    courier = t.courier_profiles.select(
        F.col("user_id").alias("id"), F.struct(*_COURIER_PROFILE).alias("_courier")
    )
    u = listed(t.app_users, "id", ids).join(cook, "id", "left").join(courier, "id", "left")
    return u.select(
        "id", "phone", "name", "role", "avatar_url", "rating", "is_active", "created_at", "updated_at", "lat", "lng",
        F.when(F.col("role") == "cook", F.col("_cook")).alias("cook_profile"),
        F.when(F.col("role") == "courier", F.col("_courier")).alias("courier_profile"),
    )


USER_PROFILES_SQL = """
SELECT u.id, u.phone, u.name, u.role, u.avatar_url, u.rating, u.is_active, u.created_at, u.updated_at, u.lat, u.lng,
  CASE WHEN u.role = 'cook' AND c.user_id IS NOT NULL THEN struct_pack(bio := c.bio, speciality := c.speciality,
       is_online := c.is_online, work_start := c.work_start, work_end := c.work_end, total_orders := c.total_orders,
       total_earned := c.total_earned) END AS cook_profile,
  CASE WHEN u.role = 'courier' AND r.user_id IS NOT NULL THEN struct_pack(is_online := r.is_online,
       total_deliveries := r.total_deliveries, total_earned := r.total_earned, vehicle_type := r.vehicle_type,
       updated_at := r.updated_at) END AS courier_profile
FROM app_users u LEFT JOIN cook_profiles c ON c.user_id = u.id LEFT JOIN courier_profiles r ON r.user_id = u.id
"""


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("id")).agg(F.count("*").alias(name))


def cook_roster(
    spark: SparkSession,
    source,
    is_online: bool | None = None,
    min_rating: float | None = None,
    limit: int = 20,
    offset: int = 0,
) -> DataFrame:
    """Admin list of cooks with profile, active orders and available dishes; online first, then rating."""
    t = tables(spark, source)
    cooks = t.app_users.filter(F.col("role") == "cook").select(
        "id", "name", "phone", "avatar_url", "rating", "is_active", "created_at"
    ).join(
        t.cook_profiles.withColumnRenamed("user_id", "id").select("id", "is_online", "speciality", "total_orders", "total_earned"),
        "id",
        "inner",
    )
    if is_online is not None:
        cooks = cooks.filter(F.col("is_online") == F.lit(is_online))
    if min_rating is not None:
        cooks = cooks.filter(F.col("rating") >= F.lit(min_rating))
    order = [F.col("is_online").desc_nulls_first(), F.col("rating").desc_nulls_first(), F.col("id").asc()]
    shown = page(cooks, order, limit, offset)
    active = t.food_orders.filter(F.col("status").isin("pending", "confirmed", "cooking", "ready"))
    dishes = t.dishes.filter(F.col("is_available"))
    shown_ids = shown.select(F.col("id").alias("_k"))
    active = active.join(F.broadcast(shown_ids), active["cook_id"] == shown_ids["_k"], "left_semi")
    dishes = dishes.join(F.broadcast(shown_ids), dishes["cook_id"] == shown_ids["_k"], "left_semi")
    out = shown.join(_count_by(active, "cook_id", "active_orders"), "id", "left").join(
        _count_by(dishes, "cook_id", "active_dishes"), "id", "left"
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "id", "name", "phone", "avatar_url", "rating", "is_active", "created_at", "is_online", "speciality",
        "total_orders", "total_earned",
        F.coalesce("active_orders", zero).alias("active_orders"),
        F.coalesce("active_dishes", zero).alias("active_dishes"),
        "rank",
    )


COOK_ROSTER_SQL = """
SELECT u.id, u.name, u.phone, u.avatar_url, u.rating, u.is_active, u.created_at, p.is_online, p.speciality,
       p.total_orders, p.total_earned,
       (SELECT count(*) FROM food_orders o WHERE o.cook_id = u.id AND o.status IN ('pending','confirmed','cooking','ready')) AS active_orders,
       (SELECT count(*) FROM dishes d WHERE d.cook_id = u.id AND d.is_available) AS active_dishes,
       CAST(row_number() OVER (ORDER BY p.is_online DESC NULLS FIRST, u.rating DESC NULLS FIRST, u.id) AS INTEGER) AS rank
FROM app_users u JOIN cook_profiles p ON p.user_id = u.id
WHERE u.role = 'cook'
QUALIFY rank <= 20
"""


def stored_positions(pings: DataFrame) -> DataFrame:
    """Each courier's latest valid HTTP ping: ``courier_id, lat, lng, received_at, ts``.

    "Latest" is the greatest ``(received_at, ping_id)``; ``max_by`` keeps it a
    plain partial aggregate, so a courier who sends a tenth of all pings costs
    one partial row per map task.
    """
    valid = pings.filter((F.col("channel") == "http") & valid_position(F.col("lat"), F.col("lng")))
    best = valid.groupBy("courier_id").agg(
        F.max_by(F.struct("lat", "lng", "received_at", "ts"), F.struct("received_at", "ping_id")).alias("p")
    )
    return best.select("courier_id", "p.lat", "p.lng", "p.received_at", "p.ts")


def courier_roster(
    spark: SparkSession, source, is_online: bool | None = None, limit: int = 20, offset: int = 0
) -> DataFrame:
    """Admin list of couriers with profile, last stored position and deliveries in progress."""
    t = tables(spark, source)
    couriers = t.app_users.filter(F.col("role") == "courier").select(
        "id", "name", "phone", "avatar_url", "rating", "is_active"
    ).join(
        t.courier_profiles.withColumnRenamed("user_id", "id").drop("updated_at"), "id", "inner"
    )
    if is_online is not None:
        couriers = couriers.filter(F.col("is_online") == F.lit(is_online))
    order = [F.col("is_online").desc_nulls_first(), F.col("total_deliveries").desc_nulls_first(), F.col("id").asc()]
    shown = page(couriers, order, limit, offset)
    shown_ids = shown.select(F.col("id").alias("_k"))
    pings = t.courier_pings.join(F.broadcast(shown_ids), F.col("courier_id") == F.col("_k"), "left_semi")
    pos = stored_positions(pings).select(
        F.col("courier_id").alias("id"), "lat", "lng", F.col("received_at").alias("location_updated_at")
    )
    active = t.food_orders.filter(F.col("status") == "picked_up")
    active = active.join(F.broadcast(shown_ids), active["courier_id"] == shown_ids["_k"], "left_semi")
    out = shown.join(pos, "id", "left").join(_count_by(active, "courier_id", "active_deliveries"), "id", "left")
    return out.select(
        "id", "name", "phone", "avatar_url", "rating", "is_active", "is_online", "total_deliveries", "total_earned",
        "vehicle_type", "lat", "lng", "location_updated_at",
        F.coalesce("active_deliveries", F.lit(0).cast("bigint")).alias("active_deliveries"), "rank",
    )


COURIER_ROSTER_SQL = """
WITH pos AS (
  SELECT courier_id, lat, lng, received_at FROM courier_pings
  WHERE channel = 'http' AND lat IS NOT NULL AND lng IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY received_at DESC, ping_id DESC) = 1)
SELECT u.id, u.name, u.phone, u.avatar_url, u.rating, u.is_active, p.is_online, p.total_deliveries, p.total_earned,
       p.vehicle_type, pos.lat, pos.lng, pos.received_at AS location_updated_at,
       (SELECT count(*) FROM food_orders o WHERE o.courier_id = u.id AND o.status = 'picked_up') AS active_deliveries,
       CAST(row_number() OVER (ORDER BY p.is_online DESC NULLS FIRST, p.total_deliveries DESC NULLS FIRST, u.id) AS INTEGER) AS rank
FROM app_users u JOIN courier_profiles p ON p.user_id = u.id LEFT JOIN pos ON pos.courier_id = u.id
WHERE u.role = 'courier'
QUALIFY rank <= 20
"""


def _with_total(rows: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row total (an ungrouped aggregate) to every row of a page."""
    return rows.crossJoin(F.broadcast(total))


def broadcast_audience(spark: SparkSession, source, role: str = "courier") -> DataFrame:
    """Active users of one role holding a push token, with the audience size on every row."""
    u = tables(spark, source).app_users
    audience = u.filter((F.col("role") == role) & F.col("is_active") & F.col("fcm_token").isNotNull()).select(
        F.col("id").alias("user_id"), F.col("fcm_token").alias("token")
    )
    size = audience.agg(F.count("*").alias("audience_size"))
    return _with_total(audience, size)


BROADCAST_AUDIENCE_SQL = """
SELECT id AS user_id, fcm_token AS token, count(*) OVER () AS audience_size
FROM app_users WHERE role = 'courier' AND is_active AND fcm_token IS NOT NULL
"""


def targeted_audience(spark: SparkSession, source) -> DataFrame:
    """A push to the client of every cancelled order, for clients holding a token."""
    t = tables(spark, source)
    o = t.food_orders.filter(F.col("status") == "cancelled").select(F.col("id").alias("order_id"), F.col("client_id").alias("user_id"))
    tokens = t.app_users.filter(F.col("fcm_token").isNotNull()).select(F.col("id").alias("user_id"), F.col("fcm_token").alias("token"))
    out = o.join(tokens, "user_id", "inner")
    data = F.create_map(F.lit("order_id"), F.col("order_id").cast("string"), F.lit("status"), F.lit("cancelled"))
    return out.select("order_id", "user_id", "token", data.alias("data"))


TARGETED_AUDIENCE_SQL = """
SELECT o.id AS order_id, u.id AS user_id, u.fcm_token AS token,
       MAP {'order_id': CAST(o.id AS VARCHAR), 'status': 'cancelled'} AS data
FROM food_orders o JOIN app_users u ON u.id = o.client_id
WHERE o.status = 'cancelled' AND u.fcm_token IS NOT NULL
"""

_USER_SORTS = ("created_at", "name", "rating")


def _sort_order(sort: str, order: str) -> list[Column]:
    col = sort if sort in _USER_SORTS else "created_at"
    asc = order.upper() == "ASC" if isinstance(order, str) else False
    key = F.col(col).asc_nulls_last() if asc else F.col(col).desc_nulls_first()
    return [key, F.col("id").asc()]


def user_search(
    spark: SparkSession,
    source,
    search: str | None = "ан",
    role: str | None = None,
    is_active: bool | None = None,
    sort: str = "rating",
    order: str = "desc",
    limit: int = 20,
    offset: int = 0,
) -> DataFrame:
    """Admin user search by name or phone: one sorted page with order counts and the unpaged total.

    The page is cut before orders are counted, so counting touches the orders
    of at most ``offset + limit`` users (broadcast as a small id list).
    """
    t = tables(spark, source)
    u = t.app_users
    if search:
        u = u.filter(F.coalesce(contains_term(F.col("name"), search), F.lit(False)) | F.coalesce(contains_term(F.col("phone"), search), F.lit(False)))
    if role is not None:
        u = u.filter(F.col("role") == role)
    if is_active is not None:
        u = u.filter(F.col("is_active") == F.lit(is_active))
    u = u.select("id", "phone", "name", "role", "avatar_url", "rating", "is_active", "created_at")
    shown = page(u, _sort_order(sort, order), limit, offset)
    ids = F.broadcast(shown.select(F.col("id").alias("_k"), F.col("role").alias("_role")))
    roles = t.food_orders.select(
        F.expr("stack(3, 'client', client_id, 'cook', cook_id, 'courier', courier_id) AS (_role, _k)")
    )
    counts = roles.join(ids, ["_k", "_role"], "inner").groupBy(F.col("_k").alias("id")).agg(
        F.count("*").alias("total_orders")
    )
    total = u.agg(F.count("*").alias("total_count"))
    out = _with_total(shown.join(counts, "id", "left"), total)
    return out.select(
        "id", "phone", "name", "role", "avatar_url", "rating", "is_active", "created_at",
        F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"), "total_count", "rank",
    )


USER_SEARCH_SQL = """
WITH m AS (SELECT * FROM app_users WHERE lower(name) LIKE '%ан%' OR lower(phone) LIKE '%ан%')
SELECT m.id, m.phone, m.name, m.role, m.avatar_url, m.rating, m.is_active, m.created_at,
  CASE m.role WHEN 'client' THEN (SELECT count(*) FROM food_orders o WHERE o.client_id = m.id)
              WHEN 'cook' THEN (SELECT count(*) FROM food_orders o WHERE o.cook_id = m.id)
              WHEN 'courier' THEN (SELECT count(*) FROM food_orders o WHERE o.courier_id = m.id)
              ELSE 0 END AS total_orders,
  count(*) OVER () AS total_count,
  CAST(row_number() OVER (ORDER BY m.rating DESC NULLS FIRST, m.id) AS INTEGER) AS rank
FROM m QUALIFY rank <= 20
"""
