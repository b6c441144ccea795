"""Account creation and phone changes from the request journal.

Both channels of sign-up follow the SMS rules: the number is normalised, and a
number already held is a conflict (password channel) or a login, refused when
the account is blocked (SMS channel).  SMS requests count only when they carry the
code that was sent to their number (``plans.sign_in_codes``).  A login needs no name or role; a
new account does.  Within one batch the first valid claim on a number wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.functions import json as J
from dastarkhan.functions import phones
from dastarkhan.functions.text import strip
from dastarkhan.plans.sign_in_codes import CHANGE_PHONE, SIGN_IN, code_requests, code_verdicts
from dastarkhan.sources.requests import ORDER, commands
from dastarkhan.sources.tables import tables

SIGNUP_ROLES = ("client", "cook", "courier")
NEW_ID_BASE = 1_000_000_000_000


def _code_verdicts(t, admin_phones: Sequence[str] = ()) -> DataFrame:
    """``request_id, _code``: the verdict on the code of every SMS request."""
    found = code_verdicts(code_requests(t.api_requests, admin_phones), t.sent_codes)
    return found.select("request_id", F.col("verdict").alias("_code"))


def signups(t, admin_phones: Sequence[str] = ()) -> DataFrame:
    """All sign-up requests with their channel and normalised number, whether they could open an account, and the code's verdict."""
    pw = commands(t.api_requests, "POST", "/api/auth/register").withColumn("channel", F.lit("password"))
    sms = commands(t.api_requests, "POST", SIGN_IN).withColumn("channel", F.lit("sms"))
    v = F.col("v")
    raw, name, role = J.text(v, "phone"), strip(J.text(v, "name")), J.text(v, "role")
    key = phones.normalize(raw)
    admin_ok = (F.col("channel") == "sms") & (role == "admin") & key.isin(*admin_phones)
    complete = J.is_object(v) & phones.raw_valid(raw) & (F.length(name) > 0) & (role.isin(*SIGNUP_ROLES) | admin_ok)
    s = pw.unionByName(sms).select(
        "request_id", "received_at", "channel", key.alias("phone_key"), name.alias("name"), role.alias("role"),
        F.coalesce(complete, F.lit(False)).alias("_complete"),
    )
    return s.join(_code_verdicts(t, admin_phones), "request_id", "left")


def _register(t, admin_phones: Sequence[str] = ()) -> DataFrame:
    s = signups(t, admin_phones)
    held = t.app_users.select(phones.normalize(F.col("phone")).alias("phone_key"), F.col("id").alias("_held_by"), F.col("is_active").alias("_active"))
    held = held.groupBy("phone_key").agg(F.min_by(F.struct("_held_by", "_active"), "_held_by").alias("_h")).select(
        "phone_key", "_h._held_by", "_h._active"
    )
    s = s.join(held, "phone_key", "left")
    password = F.col("channel") == "password"
    creates = F.col("_complete") & (password | (F.col("_code") == "ok")) & F.col("_held_by").isNull()
    first = s.filter(creates).groupBy("phone_key").agg(F.min(F.struct(*ORDER)).alias("_first"))
    s = s.join(first, "phone_key", "left")
    now = F.struct(*ORDER)
    known = F.col("_held_by").isNotNull() | F.coalesce(F.col("_first") < now, F.lit(False))
    new_id = (F.lit(NEW_ID_BASE) + F.col("_first.request_id")).cast("bigint")
    outcome = (
        F.when((password & ~F.col("_complete")) | (F.col("_code") == "invalid"), "invalid")
        .when(~password & ~F.coalesce(F.col("_code") == "ok", F.lit(False)), "unverified")
        .when(F.coalesce(now == F.col("_first"), F.lit(False)), "created")
        .when(known & password, "conflict")
        .when(known & F.coalesce(~F.col("_active"), F.lit(False)), "blocked")
        .when(known, "login")
        .otherwise("invalid")
    )
    user = F.when(outcome.isin("created", "login", "blocked", "conflict"), F.coalesce(F.col("_held_by"), new_id))
    return s.withColumn("outcome", outcome).withColumn("user_id", user)


def register_users(spark: SparkSession, source, admin_phones: Sequence[str] = ()) -> DataFrame:
    """One outcome per sign-up: created, login, blocked, conflict, unverified or invalid, with the account."""
    r = _register(tables(spark, source), admin_phones)
    return r.select("request_id", "channel", "phone_key", "outcome", "user_id", F.when(F.col("outcome") == "created", F.col("role")).alias("role"))


def new_accounts(spark: SparkSession, source, admin_phones: Sequence[str] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New app_users rows and the cook and courier profiles created with them."""
    r = _register(tables(spark, source), admin_phones).filter(F.col("outcome") == "created")
    users = r.select(
        F.col("user_id").alias("id"), F.col("phone_key").alias("phone"), "name", "role", F.lit(0).cast("decimal(3,2)").alias("rating"),
        F.lit(True).alias("is_active"), F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"),
    )
    cooks = r.filter(F.col("role") == "cook").select(F.col("user_id").alias("user_id"), F.lit(False).alias("is_online"), F.lit(0).alias("total_orders"), F.lit(0).cast("decimal(12,2)").alias("total_earned"))
    couriers = r.filter(F.col("role") == "courier").select(F.col("user_id").alias("user_id"), F.lit(False).alias("is_online"), F.lit(0).alias("total_deliveries"), F.lit(0).cast("decimal(12,2)").alias("total_earned"))
    return users, cooks, couriers


def _phone_changes(t) -> DataFrame:
    c = commands(t.api_requests, "POST", CHANGE_PHONE)
    v = F.col("v")
    raw = J.text(v, "phone")
    c = c.select(
        "request_id", "received_at", F.col("actor_id").alias("user_id"), phones.normalize(raw).alias("phone_key"),
        phones.raw_valid(raw).alias("_valid"),
    )
    c = c.join(t.app_users.select(F.col("id").alias("user_id"), F.lit(True).alias("_exists")), "user_id", "left")
    c = c.join(_code_verdicts(t), "request_id", "left").withColumn("_verified", F.coalesce(F.col("_code") == "ok", F.lit(False)))
    held = t.app_users.select(phones.normalize(F.col("phone")).alias("phone_key")).distinct().withColumn("_held", F.lit(True))
    c = c.join(held, "phone_key", "left")
    ok = F.col("_valid") & F.col("_exists").isNotNull() & F.col("_verified") & F.col("_held").isNull()
    c = c.withColumn("_ok", ok)
    first = c.filter("_ok").groupBy("phone_key").agg(F.min(F.struct(*ORDER)).alias("_first"))
    c = c.join(first, "phone_key", "left")
    accepted = F.col("_ok") & F.coalesce(F.struct(*ORDER) == F.col("_first"), F.lit(False))
    reason = (
        F.when(accepted, F.lit(None).cast("string"))
        .when(~F.col("_valid"), "invalid_phone")
        .when(F.col("_exists").isNull(), "unknown_user")
        .when(~F.col("_verified"), "unverified")
        .otherwise("number_taken")
    )
    return c.withColumns({"accepted": accepted, "reason": reason})


def change_phones(spark: SparkSession, source) -> DataFrame:
    """One outcome per phone change: the first verified claim on a free number wins."""
    c = _phone_changes(tables(spark, source))
    return c.select("request_id", "user_id", "phone_key", "accepted", "reason")


def users_after_phone_changes(spark: SparkSession, source) -> DataFrame:
    """The app_users table with each user's last accepted new number."""
    t = tables(spark, source)
    acc = _phone_changes(t).filter("accepted").groupBy(F.col("user_id").alias("id")).agg(
        F.max_by(F.struct("phone_key", "received_at"), F.struct(*ORDER)).alias("_n")
    )
    u = t.app_users.join(acc, "id", "left")
    hit = F.col("_n").isNotNull()
    return u.withColumns(
        {"phone": F.when(hit, F.col("_n.phone_key")).otherwise(F.col("phone")),
         "updated_at": F.when(hit, F.col("_n.received_at")).otherwise(F.col("updated_at"))}
    ).select(*t.app_users.columns)
