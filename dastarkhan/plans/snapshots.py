"""New snapshot tables after applying a job's accepted commands, and publishing them.

Each ``*_after_*`` function returns the full new table (or tables) a job
produces; ``publish`` writes a set of tables under one batch id, replacing that
batch if it is written again, so rerunning a batch never applies it twice.
Published batches are read back with ``sources.tables.Tables`` on the batch
folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.plans import account_edits, lifecycle, payments, reports
from dastarkhan.plans.couriers import offline_switches
from dastarkhan.plans.menu_edits import delete_dishes
from dastarkhan.sources.tables import tables


def publish(frames: dict[str, DataFrame], root: str, batch_id: str) -> str:
    """Write each table as ``<root>/batch=<batch_id>/<name>.parquet``; rewriting a batch replaces it."""
    target = os.path.join(root, f"batch={batch_id}")
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(os.path.join(target, f"{name}.parquet"))
    return target


def _patch_orders(orders: DataFrame, changes: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Replace ``cols`` (target column -> change column) on orders that have a change row (keyed ``id``)."""
    ch = changes.select("id", *[F.col(src).alias(f"_new_{dst}") for dst, src in cols.items()], F.lit(True).alias("_hit"))
    o = orders.join(ch, "id", "left")
    hit = F.col("_hit").isNotNull()
    return o.withColumns({dst: F.when(hit, F.col(f"_new_{dst}")).otherwise(F.col(dst)) for dst in cols}).select(*orders.columns)


def orders_after_status_replay(spark: SparkSession, source) -> DataFrame:
    """The order table with the replayed status moves applied."""
    t = tables(spark, source)
    return lifecycle.apply_status_changes(t.food_orders, lifecycle.final_status_changes(spark, t))


def orders_after_claims(spark: SparkSession, source) -> tuple[DataFrame, DataFrame]:
    """Orders with accepted claims applied, and one picked_up event per accepted claim."""
    t = tables(spark, source)
    acc = lifecycle.resolve_claims(spark, t).filter("accepted")
    claims = t.api_requests.select("request_id", "received_at").join(acc, "request_id", "inner")
    ch = claims.select(
        F.col("order_id").alias("id"), F.lit("picked_up").alias("status"), "courier_id", F.col("received_at").alias("updated_at")
    )
    orders = _patch_orders(t.food_orders, ch, {"status": "status", "courier_id": "courier_id", "updated_at": "updated_at"})
    snap = t.food_orders.select(F.col("id").alias("order_id"), "client_id", "cook_id")
    events = claims.join(snap, "order_id", "inner").select(
        F.col("request_id").alias("source_request_id"), "order_id", F.lit("order.status_changed").alias("routing_key"),
        F.to_json(F.struct("order_id", F.lit("picked_up").alias("status"), "client_id", "cook_id", "courier_id")).alias("body"),
    )
    return orders, events


def orders_after_deliveries(spark: SparkSession, source) -> tuple[DataFrame, DataFrame]:
    """Orders with accepted deliveries applied, and the deliveries handed to the courier totals accrual."""
    t = tables(spark, source)
    acc = lifecycle.complete_deliveries(spark, t).filter("accepted")
    proof = t.api_requests.select(
        "request_id", F.try_variant_get(F.try_parse_json("body"), "$.proof_photo_url", "string").alias("_proof")
    )
    acc = acc.join(proof, "request_id", "left")
    orders = t.food_orders.join(
        acc.select(F.col("order_id").alias("id"), F.col("delivered_at").alias("_at"), "_proof"), "id", "left"
    )
    hit = F.col("_at").isNotNull()
    orders = orders.withColumns(
        {
            "status": F.when(hit, F.lit("delivered")).otherwise(F.col("status")),
            "delivered_at": F.when(hit, F.col("_at")).otherwise(F.col("delivered_at")),
            "proof_photo_url": F.when(hit, F.coalesce(F.col("_proof"), F.col("proof_photo_url"))).otherwise(F.col("proof_photo_url")),
            "updated_at": F.when(hit, F.col("_at")).otherwise(F.col("updated_at")),
        }
    ).select(*t.food_orders.columns)
    deliveries = acc.join(t.food_orders.select(F.col("id").alias("order_id"), "delivery_fee"), "order_id", "inner").select(
        "courier_id", "delivery_fee"
    )
    return orders, deliveries


def profiles_after_deliveries(spark: SparkSession, source) -> DataFrame:
    """Courier profiles with this batch's accepted deliveries added to their totals."""
    t = tables(spark, source)
    _, deliveries = orders_after_deliveries(spark, t)
    return reports.accrue(t.courier_profiles, deliveries)


def orders_after_cancellations(spark: SparkSession, source) -> DataFrame:
    """The order table with accepted admin cancellations applied."""
    t = tables(spark, source)
    acc = lifecycle.cancel_commands(t).filter("accepted").select(
        F.col("order_id").alias("id"), F.lit("cancelled").alias("status"), F.col("received_at").alias("updated_at")
    )
    return _patch_orders(t.food_orders, acc, {"status": "status", "updated_at": "updated_at"})


def orders_after_ratings(spark: SparkSession, source) -> tuple[DataFrame, DataFrame]:
    """Orders with the last accepted rating applied, and users with rated cooks' ratings refreshed."""
    t = tables(spark, source)
    r = lifecycle.apply_ratings(spark, t).select(F.col("order_id").alias("id"), "rating", "rating_comment", "updated_at")
    orders = _patch_orders(t.food_orders, r, {"rating": "rating", "rating_comment": "rating_comment", "updated_at": "updated_at"})
    users = reports.refreshed_users(spark, t.with_tables(food_orders=orders))
    return orders, users


def dishes_after_deletions(spark: SparkSession, source) -> DataFrame:
    """The dishes table without the dishes their owners deleted."""
    t = tables(spark, source)
    gone = delete_dishes(spark, t).filter("accepted").select(F.col("dish_id").alias("id"))
    return t.dishes.join(gone, "id", "left_anti")


def accounts_after_cook_edits(spark: SparkSession, source) -> tuple[DataFrame, DataFrame]:
    """app_users and cook_profiles with accepted cook profile and location edits applied."""
    t = tables(spark, source)
    edits = account_edits.patch_cooks(spark, t)
    times = account_edits.cook_edit_commands(t).filter("accepted").groupBy("user_id").agg(F.max("received_at").alias("_at"))
    e = edits.join(times, "user_id", "left")
    u = e.select(F.col("user_id").alias("id"), "name", "avatar_url", "lat", "lng", F.col("_at").alias("updated_at"))
    users = _patch_orders(t.app_users, u, {c: c for c in ("name", "avatar_url", "lat", "lng", "updated_at")})
    p = e.select(F.col("user_id").alias("id"), "bio", "speciality", "work_start", "work_end")
    prof = t.cook_profiles.withColumnRenamed("user_id", "id")
    prof = _patch_orders(prof, p, {c: c for c in ("bio", "speciality", "work_start", "work_end")}).withColumnRenamed("id", "user_id")
    return users, prof


def profiles_after_online_switches(spark: SparkSession, source, as_of=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cook and courier profiles after the online switches, and couriers whose live position the switches cleared."""
    t = tables(spark, source)
    s = account_edits.set_online_status(spark, t)
    cook = s.filter(F.col("kind") == "cook").select(F.col("user_id").alias("id"), "is_online")
    cooks = _patch_orders(t.cook_profiles.withColumnRenamed("user_id", "id"), cook, {"is_online": "is_online"}).withColumnRenamed(
        "id", "user_id"
    )
    cour = s.filter(F.col("kind") == "courier")
    existing = _patch_orders(
        t.courier_profiles.withColumnRenamed("user_id", "id"),
        cour.filter(~F.col("created")).select(F.col("user_id").alias("id"), "is_online"),
        {"is_online": "is_online"},
    ).withColumnRenamed("id", "user_id")
    created = cour.filter("created").select(
        "user_id", "is_online", F.lit(0).alias("total_deliveries"), F.lit(0).cast("decimal(12,2)").alias("total_earned"),
        F.lit(None).cast("string").alias("vehicle_type"), F.lit(None).cast("timestamp").alias("updated_at"),
    )
    couriers = existing.unionByName(created.select(*[F.col(c).cast(t.courier_profiles.schema[c].dataType) for c in t.courier_profiles.columns]))
    cleared = offline_switches(t.api_requests, as_of or "9999-12-31 00:00:00").select("courier_id", "_cleared_at")
    return cooks, couriers, cleared


def users_after_push_tokens(spark: SparkSession, source) -> DataFrame:
    """The app_users table with each user's final push token."""
    t = tables(spark, source)
    tok = account_edits.set_push_tokens(spark, t).select(F.col("user_id").alias("id"), "fcm_token")
    return _patch_orders(t.app_users, tok, {"fcm_token": "fcm_token"})


def after_reconciliation(spark: SparkSession, source) -> tuple[DataFrame, DataFrame]:
    """Payments with reconciled statuses, and orders of newly paid payments marked paid."""
    t = tables(spark, source)
    r = payments.reconcile_payments(spark, t)
    pays = _patch_orders(t.payments, r.select(F.col("payment_id").alias("id"), F.col("new_status").alias("status")), {"status": "status"})
    paid = r.filter("order_paid").select(F.col("order_id").alias("id")).distinct().withColumn("payment_status", F.lit("paid"))
    orders = _patch_orders(t.food_orders, paid, {"payment_status": "payment_status"})
    return pays, orders


def after_refunds(spark: SparkSession, source) -> tuple[DataFrame, DataFrame]:
    """Payments refunded in full, and their orders' payment_status set to refunded."""
    t = tables(spark, source)
    r = payments.apply_refunds(spark, t).filter("accepted")
    ch = r.select(F.col("payment_id").alias("id"), F.lit("refunded").alias("status"), "refunded_at", F.col("refunded_at").alias("updated_at"))
    pays = _patch_orders(t.payments, ch, {"status": "status", "refunded_at": "refunded_at", "updated_at": "updated_at"})
    orders_hit = ch.join(t.payments.select("id", F.col("order_id")), "id", "inner").groupBy(F.col("order_id").alias("id")).agg(
        F.max("refunded_at").alias("_at")
    ).withColumn("payment_status", F.lit("refunded"))
    orders = _patch_orders(t.food_orders, orders_hit, {"payment_status": "payment_status"})
    return pays, orders


