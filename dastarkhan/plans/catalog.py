"""Catalogue views: dish search, each cook's full menu and public storefront."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dastarkhan.functions.text import contains_term
from dastarkhan.operators.paging import listed, newest_first, page, page_per_key
from dastarkhan.sources.tables import tables


def matching_dishes(dishes: DataFrame, search: str | None, category: str | None, cook_id: int | None) -> DataFrame:
    """Available dishes matching the search term (name or description), category and cook."""
    d = dishes.filter(F.col("is_available"))
    if category is not None:
        d = d.filter(F.col("category") == category)
    if cook_id is not None:
        d = d.filter(F.col("cook_id") == cook_id)
    if search:
        hit = F.coalesce(contains_term(F.col("name"), search), F.lit(False)) | F.coalesce(
            contains_term(F.col("description"), search), F.lit(False)
        )
        d = d.filter(hit)
    return d


def dish_search(
    spark: SparkSession,
    source,
    search: str | None = "плов",
    category: str | None = None,
    cook_id: int | None = None,
    limit: int = 20,
    offset: int = 0,
) -> DataFrame:
    """One page of available dishes matching a search, newest first, with their cook."""
    t = tables(spark, source)
    d = matching_dishes(t.dishes, search, category, cook_id).select("id", "cook_id", "name", "price", "category", "created_at")
    cooks = t.app_users.select(
        F.col("id").alias("cook_id"), F.col("name").alias("cook_name"), F.col("rating").alias("cook_rating"),
        F.col("avatar_url").alias("cook_avatar"), F.col("lat").alias("cook_lat"), F.col("lng").alias("cook_lng"),
    )
    d = d.join(cooks.select("cook_id"), "cook_id", "left_semi")
    shown = page(d, newest_first(), limit, offset)
    return shown.join(cooks, "cook_id", "inner").select(
        "id", "cook_id", "name", "price", "category", "created_at", "cook_name", "cook_rating", "cook_avatar",
        "cook_lat", "cook_lng", "rank",
    )


DISH_SEARCH_SQL = """
SELECT d.id, d.cook_id, d.name, d.price, d.category, d.created_at, u.name AS cook_name, u.rating AS cook_rating,
       u.avatar_url AS cook_avatar, u.lat AS cook_lat, u.lng AS cook_lng,
       CAST(row_number() OVER (ORDER BY d.created_at DESC NULLS FIRST, d.id) AS INTEGER) AS rank
FROM dishes d JOIN app_users u ON u.id = d.cook_id
WHERE d.is_available AND (lower(d.name) LIKE '%плов%' OR lower(d.description) LIKE '%плов%')
QUALIFY rank <= 20
"""


def cook_menu(spark: SparkSession, source, ids: Sequence[int] | None = None) -> DataFrame:
    """Every dish of all or the listed cooks, available or not, with how many delivered order lines it appears on."""
    t = tables(spark, source)
    delivered = t.food_orders.filter(F.col("status") == "delivered").select(F.col("id").alias("order_id"))
    lines = t.order_lines.join(delivered, "order_id", "left_semi")
    dishes = listed(t.dishes, "cook_id", ids)
    if ids is not None:
        lines = lines.join(dishes.select(F.col("id").alias("dish_id")), "dish_id", "left_semi")
    counts = lines.groupBy(F.col("dish_id").alias("id")).agg(F.count("*").alias("times_ordered"))
    d = dishes.join(counts, "id", "left").withColumn(
        "times_ordered", F.coalesce("times_ordered", F.lit(0).cast("bigint"))
    )
    order = [F.col("category").asc_nulls_last(), F.col("name").asc_nulls_last(), F.col("id").asc()]
    ranked = d.withColumn("rank", F.row_number().over(Window.partitionBy("cook_id").orderBy(*order)))
    return ranked.select(
        "id", "cook_id", "name", "description", "price", "category", "cook_time_minutes", "image_url",
        "is_available", "times_ordered", "rank",
    )


COOK_MENU_SQL = """
SELECT d.id, d.cook_id, d.name, d.description, d.price, d.category, d.cook_time_minutes, d.image_url, d.is_available,
  (SELECT count(*) FROM order_lines l JOIN food_orders o ON o.id = l.order_id
   WHERE l.dish_id = d.id AND o.status = 'delivered') AS times_ordered,
  CAST(row_number() OVER (PARTITION BY d.cook_id ORDER BY d.category ASC NULLS LAST, d.name ASC NULLS LAST, d.id) AS INTEGER) AS rank
FROM dishes d
"""

_MENU_FIELDS = (
    "id", "name", "description", "price", "category", "cook_time_minutes", "image_url", "is_available", "total_ordered",
)


def cook_storefront(spark: SparkSession, source, menu_size: int = 20, ids: Sequence[int] | None = None) -> DataFrame:
    """Each (listed) cook's public page: profile and up to 20 available dishes, most ordered first."""
    t = tables(spark, source)
    cooks = listed(t.app_users, "id", ids).filter(F.col("role") == "cook").select("id", "name", "avatar_url", "rating", "created_at")
    cooks = cooks.join(
        t.cook_profiles.select(
            F.col("user_id").alias("id"), "bio", "speciality", "is_online", "work_start", "work_end", "total_orders"
        ),
        "id",
        "inner",
    )
    available = listed(t.dishes, "cook_id", ids).filter(F.col("is_available"))
    top = page_per_key(
        available, ["cook_id"], [F.col("total_ordered").desc_nulls_last(), F.col("id").asc()], menu_size, rank="_pos"
    )
    menus = top.groupBy(F.col("cook_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("_pos", *_MENU_FIELDS))).alias("_menu")
    )
    menus = menus.select("id", F.transform("_menu", lambda e: F.struct(*[e[f].alias(f) for f in _MENU_FIELDS])).alias("menu"))
    return cooks.join(menus, "id", "left").select(
        "id", "name", "avatar_url", "rating", "created_at", "bio", "speciality", "is_online", "work_start", "work_end",
        "total_orders", "menu",
    )


COOK_STOREFRONT_SQL = """
WITH top AS (
  SELECT *, row_number() OVER (PARTITION BY cook_id ORDER BY total_ordered DESC NULLS LAST, id) AS pos
  FROM dishes WHERE is_available QUALIFY pos <= 20),
m AS (SELECT cook_id, list(struct_pack(id := id, name := name, description := description, price := price,
        category := category, cook_time_minutes := cook_time_minutes, image_url := image_url,
        is_available := is_available, total_ordered := total_ordered) ORDER BY pos) AS menu
      FROM top GROUP BY cook_id)
SELECT u.id, u.name, u.avatar_url, u.rating, u.created_at, p.bio, p.speciality, p.is_online, p.work_start, p.work_end,
       p.total_orders, m.menu
FROM app_users u JOIN cook_profiles p ON p.user_id = u.id LEFT JOIN m ON m.cook_id = u.id
WHERE u.role = 'cook'
"""
