"""Distance searches: ready orders near a courier, and the nearest matching dishes for a client.

Search positions come from the request journal (courier order searches and
client dish searches that carried ``lat`` and ``lng``).  Both searches run on
the grid joins of ``operators.geo_grid``, so a point meets only the
candidates in the cells around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.functions.geo import cosine_law_km, haversine_km
from dastarkhan.operators.geo_grid import nearest
from dastarkhan.operators.letter_index import lookup, term_keys, text_keys
from dastarkhan.operators.paging import page_per_key
from dastarkhan.plans.views import attach_items, exists_in, people, with_items_only
from dastarkhan.session import materialize
from dastarkhan.sources.requests import query_param
from dastarkhan.sources.tables import tables

RADIUS_KM = 5.0
PAGE = 20
NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def search_points(api_requests: DataFrame, route: str) -> DataFrame:
    """GET requests of ``route`` whose query carries numeric lat and lng: ``point_id, p_lat, p_lng, query``."""
    r = api_requests.filter((F.col("method") == "GET") & (F.col("route") == route))
    lat, lng = query_param("query", "lat"), query_param("query", "lng")
    r = r.select(F.col("request_id").alias("point_id"), "query", lat.alias("_lat"), lng.alias("_lng"))
    r = r.filter(F.col("_lat").rlike(NUMBER) & F.col("_lng").rlike(NUMBER))
    return r.select("point_id", "query", F.col("_lat").cast("double").alias("p_lat"), F.col("_lng").cast("double").alias("p_lng"))


def nearby_ready_orders(spark: SparkSession, source, radius_km: float = RADIUS_KM, limit: int = PAGE) -> DataFrame:
    """Per courier search position: the nearest unassigned ready orders delivering within the radius."""
    t = tables(spark, source)
    points = search_points(t.api_requests, "/api/courier/available-orders").drop("query")
    o = t.food_orders.filter(
        (F.col("status") == "ready") & F.col("courier_id").isNull() & F.col("delivery_lat").isNotNull() & F.col("delivery_lng").isNotNull()
    ).select("id", "cook_id", F.col("delivery_lat").cast("double").alias("c_lat"), F.col("delivery_lng").cast("double").alias("c_lng"))
    o = materialize(with_items_only(exists_in(o, t.app_users, "cook_id"), t.order_lines, t.dishes), "ready-orders")
    ranked = nearest(points, o, limit, haversine_km, "id", radius_km=radius_km)
    # An order is found from many points; its cook and items are looked up once.
    shown = o.select("id", "cook_id").distinct().join(people(t.app_users, "cook", ("name", "phone")), "cook_id", "inner")
    ranked = ranked.join(attach_items(shown, t, ("name", "quantity")), ["id", "cook_id"], "inner")
    return ranked.select(
        "point_id", F.col("id").alias("order_id"), "distance_km", "cook_name", "cook_phone", "items", "rank"
    )


NEARBY_READY_ORDERS_SQL = """
WITH p AS (
  SELECT request_id AS point_id,
         CAST(regexp_extract(query, '(?:^|&)lat=([^&]*)', 1) AS DOUBLE) AS lat,
         CAST(regexp_extract(query, '(?:^|&)lng=([^&]*)', 1) AS DOUBLE) AS lng
  FROM api_requests
  WHERE method = 'GET' AND route = '/api/courier/available-orders'
    AND regexp_matches(regexp_extract(query, '(?:^|&)lat=([^&]*)', 1), '^-?[0-9]+(\\.[0-9]+)?$')
    AND regexp_matches(regexp_extract(query, '(?:^|&)lng=([^&]*)', 1), '^-?[0-9]+(\\.[0-9]+)?$')),
it AS (SELECT l.order_id, list(struct_pack(name := d.name, quantity := l.quantity) ORDER BY l.id) AS items
       FROM order_lines l JOIN dishes d ON d.id = l.dish_id GROUP BY l.order_id),
c AS (SELECT o.id, CAST(o.delivery_lat AS DOUBLE) AS lat, CAST(o.delivery_lng AS DOUBLE) AS lng, k.name AS cook_name,
             k.phone AS cook_phone, it.items
      FROM food_orders o JOIN app_users k ON k.id = o.cook_id JOIN it ON it.order_id = o.id
      WHERE o.status = 'ready' AND o.courier_id IS NULL AND o.delivery_lat IS NOT NULL AND o.delivery_lng IS NOT NULL),
d AS (SELECT p.point_id, c.*, 2 * 6371.0 * asin(sqrt(least(1.0,
        pow(sin(radians(c.lat - p.lat) / 2), 2) + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - p.lng) / 2), 2)))) AS distance_km
      FROM p, c)
SELECT point_id, id AS order_id, distance_km, cook_name, cook_phone, items,
       CAST(row_number() OVER (PARTITION BY point_id ORDER BY distance_km, id) AS INTEGER) AS rank
FROM d WHERE distance_km <= 5.0
QUALIFY rank <= 20
"""


def _filter_key(search: Column, category: Column) -> Column:
    return F.concat(
        F.coalesce(F.concat(F.lit("s:"), search), F.lit("-")), F.lit("|"), F.coalesce(F.concat(F.lit("c:"), category), F.lit("-"))
    )


def _matching_dishes(filters: DataFrame, dishes: DataFrame) -> DataFrame:
    """``_f, dish_id`` for every search filter (``_f, search, category``) and the dishes it finds."""
    term, category = F.lower("search"), F.col("category")
    by_category = F.array(F.coalesce(F.concat(F.lit("category:"), category), F.lit("")))
    terms = filters.select(F.col("_f").alias("term_id"), F.when(term.isNull(), by_category).otherwise(term_keys(term)).alias("keys"))
    of_dish = F.array_compact(F.array(F.concat(F.lit("category:"), F.col("_dish_category"))))
    keys = F.array_distinct(F.concat(text_keys(F.col("_name"), F.col("_description")), of_dish))
    pairs = lookup(terms, dishes.select(F.col("dish_id").alias("text_id"), keys.alias("keys")))

    pairs = pairs.select(F.col("term_id").alias("_f"), F.col("text_id").alias("dish_id")).join(filters, "_f").join(dishes, "dish_id")
    wild = F.contains(term, F.lit("%")) | F.contains(term, F.lit("_"))
    pattern = F.concat(F.lit("%"), F.replace(term, F.lit("\\"), F.lit("\\\\")), F.lit("%"))

    def hit(text: str) -> Column:
        return F.coalesce(F.when(wild, F.like(F.col(text), pattern)).otherwise(F.contains(F.col(text), term)), F.lit(False))

    found = (category.isNull() | (F.col("_dish_category") == category)) & (term.isNull() | hit("_name") | hit("_description"))
    return pairs.filter(found).select("_f", "dish_id")


def nearest_dishes(spark: SparkSession, source, limit: int = PAGE) -> DataFrame:
    """Per client dish search with a position: the matching available dishes whose cooks are nearest.

    Dishes of cooks without a position have no distance and come last, by dish id. Dishes are found by letter
    groups and categories, then each point looks for the nearest of those that its filter finds.
    """
    t = tables(spark, source)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = search_points(t.api_requests, "/api/dishes")
    search = query_param("query", "search")
    points = points.select(
        "point_id", "p_lat", "p_lng", F.when(search != "", search).alias("search"), query_param("query", "category").alias("category")
    ).withColumn("_f", _filter_key(F.col("search"), F.col("category"))).repartition(n, "point_id")
    dishes = t.dishes.filter(F.col("is_available")).select(
        F.col("id").alias("dish_id"), "cook_id", F.lower("name").alias("_name"), F.lower("description").alias("_description"),
        F.col("category").alias("_dish_category"),
    )
    dishes = dishes.repartition(n, "dish_id")
    found = _matching_dishes(points.select("_f", "search", "category").distinct(), dishes.drop("cook_id"))
    cooks = t.app_users.select(F.col("id").alias("cook_id"), F.col("lat").cast("double").alias("c_lat"), F.col("lng").cast("double").alias("c_lng"))
    found = materialize(found.join(dishes.select("dish_id", "cook_id"), "dish_id").join(cooks, "cook_id"), "found-dishes")
    placed = F.col("c_lat").isNotNull() & F.col("c_lng").isNotNull()

    near = nearest(points.select("point_id", "p_lat", "p_lng", "_f"), found.filter(placed), limit, cosine_law_km, "dish_id", keys=("_f",))
    located = near.select("point_id", "dish_id", "cook_id", "distance_km", F.col("rank").cast("int").alias("rank"))

    # Dishes without a cook position fill what is left of a page, by dish id.
    unplaced = page_per_key(found.filter(~placed), ["_f"], [F.col("dish_id").asc()], limit, rank="_pos")
    # With no radius a point gets min(limit, positioned dishes of its filter) positioned rows.
    counts = found.filter(placed).groupBy("_f").agg(F.least(F.count("*"), F.lit(limit)).alias("_placed"))
    short = points.select("point_id", "_f").join(counts, "_f", "left").withColumn("_placed", F.coalesce("_placed", F.lit(0)))
    short = short.filter(F.col("_placed") < limit)
    fill = short.join(unplaced, "_f", "inner").filter(F.col("_pos") <= F.lit(limit) - F.col("_placed")).select(
        "point_id", "dish_id", "cook_id", F.lit(None).cast("double").alias("distance_km"),
        (F.col("_placed") + F.col("_pos")).cast("int").alias("rank"),
    )
    return located.unionByName(fill)


NEAREST_DISHES_SQL = """
WITH q AS (
  SELECT request_id AS point_id,
         regexp_extract(query, '(?:^|&)lat=([^&]*)', 1) AS lat_s, regexp_extract(query, '(?:^|&)lng=([^&]*)', 1) AS lng_s,
         CASE WHEN regexp_matches(query, '(?:^|&)search=') THEN nullif(regexp_extract(query, '(?:^|&)search=([^&]*)', 1), '') END AS search,
         CASE WHEN regexp_matches(query, '(?:^|&)category=') THEN regexp_extract(query, '(?:^|&)category=([^&]*)', 1) END AS category
  FROM api_requests WHERE method = 'GET' AND route = '/api/dishes'),
p AS (SELECT point_id, CAST(lat_s AS DOUBLE) AS lat, CAST(lng_s AS DOUBLE) AS lng, search, category FROM q
      WHERE regexp_matches(lat_s, '^-?[0-9]+(\\.[0-9]+)?$') AND regexp_matches(lng_s, '^-?[0-9]+(\\.[0-9]+)?$')),
d AS (SELECT d.id AS dish_id, d.cook_id, d.name, d.description, d.category, CAST(u.lat AS DOUBLE) AS clat, CAST(u.lng AS DOUBLE) AS clng
      FROM dishes d JOIN app_users u ON u.id = d.cook_id WHERE d.is_available),
x AS (SELECT p.point_id, d.dish_id, d.cook_id,
        CASE WHEN d.clat IS NOT NULL AND d.clng IS NOT NULL THEN
        6371.0 * acos(greatest(-1.0, least(1.0, cos(radians(p.lat)) * cos(radians(d.clat)) * cos(radians(d.clng) - radians(p.lng))
                                              + sin(radians(p.lat)) * sin(radians(d.clat))))) END AS distance_km
      FROM p JOIN d ON (p.category IS NULL OR d.category = p.category)
                   AND (p.search IS NULL OR lower(d.name) LIKE '%' || lower(p.search) || '%'
                        OR coalesce(lower(d.description) LIKE '%' || lower(p.search) || '%', false)))
SELECT point_id, dish_id, cook_id, distance_km,
       CAST(row_number() OVER (PARTITION BY point_id ORDER BY distance_km ASC NULLS LAST, dish_id) AS INTEGER) AS rank
FROM x QUALIFY rank <= 20
"""
