"""People who signed up twice with one phone number in different formats, and the merge of their accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.functions import phones
from dastarkhan.sources.tables import tables

PARTIES = ("client_id", "cook_id", "courier_id")


def _groups(users: DataFrame) -> DataFrame:
    """Accounts that share a number: the lowest id survives, unless their roles differ."""
    users = users.select(F.col("id").alias("user_id"), phones.key(F.col("phone")).alias("phone"), "role").filter(F.col("phone") != phones.INVALID)
    shared = users.groupBy("phone").agg(
        F.min("user_id").alias("lowest"), F.max("user_id").alias("highest"), (F.min("role") == F.max("role")).alias("same_role")
    )
    rows = users.join(shared.filter("lowest < highest"), "phone")
    outcome = F.when(~F.col("same_role"), "review").when(F.col("user_id") == F.col("lowest"), "kept").otherwise("merged")
    return rows.select("user_id", "phone", outcome.alias("outcome"), F.when(F.col("same_role"), F.col("lowest")).alias("survivor_id"))


def merge_duplicate_accounts(spark: SparkSession, source) -> DataFrame:
    """Every account that shares its phone number, what becomes of it, and how many orders move to the survivor."""
    t = tables(spark, source)
    groups = _groups(t.app_users)
    named = t.food_orders.select(F.explode(F.array_distinct(F.array(*PARTIES))).alias("user_id"))
    moved = named.join(groups.filter("outcome = 'merged'"), "user_id", "left_semi").groupBy("user_id").agg(F.count("*").alias("orders_moved"))
    return groups.join(moved, "user_id", "left").select(
        "user_id", "phone", "outcome", "survivor_id", F.coalesce("orders_moved", F.lit(0)).alias("orders_moved")
    )


def accounts_to_review(spark: SparkSession, source) -> DataFrame:
    """Accounts that share a number but differ in role, with their stored fields."""
    t = tables(spark, source)
    review = _groups(t.app_users).filter("outcome = 'review'").select(F.col("user_id").alias("id"), F.col("phone").alias("shared_phone"))
    return t.app_users.join(review, "id")


def tables_after_merge(spark: SparkSession, source) -> dict[str, DataFrame]:
    """The snapshot tables without the merged accounts, ready for ``snapshots.publish``.

    Orders and dishes point at the survivors. A survivor keeps its own cook or courier profile, or
    else takes over that of the merged account with the lowest id.
    """
    t = tables(spark, source)
    merged = _groups(t.app_users).filter("outcome = 'merged'").select("user_id", "survivor_id")

    def moved(rows: DataFrame, column: str) -> DataFrame:
        found = rows.join(merged.withColumnRenamed("user_id", column), column, "left")
        return found.withColumn(column, F.coalesce("survivor_id", column)).drop("survivor_id").select(*rows.columns)

    def profiles(rows: DataFrame) -> DataFrame:
        owner = F.coalesce("survivor_id", "user_id").alias("owner")
        owned = rows.join(merged, "user_id", "left").select(owner, F.struct(*rows.columns).alias("profile"))
        # The survivor has the lowest id of its group, so its own profile comes first.
        best = owned.groupBy("owner").agg(F.min_by("profile", "profile.user_id").alias("profile"))
        return best.select(*[F.col("owner").alias(c) if c == "user_id" else F.col("profile")[c].alias(c) for c in rows.columns])

    orders = t.food_orders
    for party in PARTIES:
        orders = moved(orders, party)
    return {
        "app_users": t.app_users.join(merged.select(F.col("user_id").alias("id")), "id", "left_anti").select(*t.app_users.columns),
        "cook_profiles": profiles(t.cook_profiles),
        "courier_profiles": profiles(t.courier_profiles),
        "dishes": moved(t.dishes, "cook_id"),
        "food_orders": orders,
    }


MERGE_DUPLICATE_ACCOUNTS_SQL = r"""
WITH d AS (SELECT id, role, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM app_users),
u AS (SELECT id, role, '+' || CASE WHEN length(digits) = 11 AND digits[1] = '8' THEN '7' || digits[2:] ELSE digits END AS phone
      FROM d WHERE length(digits) BETWEEN 10 AND 15),
g AS (SELECT *, count(*) OVER w AS n, min(id) OVER w AS lowest, min(role) OVER w = max(role) OVER w AS same_role
      FROM u WINDOW w AS (PARTITION BY phone)),
r AS (SELECT id, phone, CASE WHEN NOT same_role THEN 'review' WHEN id = lowest THEN 'kept' ELSE 'merged' END AS outcome,
             CASE WHEN same_role THEN lowest END AS survivor_id
      FROM g WHERE n > 1)
SELECT id AS user_id, phone, outcome, survivor_id,
  CASE WHEN outcome = 'merged'
       THEN (SELECT count(*) FROM food_orders o WHERE r.id = o.client_id OR r.id = o.cook_id OR r.id = o.courier_id)
       ELSE 0 END AS orders_moved
FROM r
"""
