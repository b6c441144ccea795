"""One-time codes typed at SMS sign-ins and phone changes, checked against the codes that were sent.

A number's newest code counts, for ten minutes and three tries. Each request is matched with
the last code sent to its number before it: codes and requests are laid side by side in slices as long as a
code lives, so no step needs a number's whole history in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dastarkhan.functions import json as J
from dastarkhan.functions import phones
from dastarkhan.plans.audits import CODE_TTL_S
from dastarkhan.sources.requests import commands
from dastarkhan.sources.tables import tables

SIGN_IN, CHANGE_PHONE = "/api/auth/sms/verify", "/api/auth/sms/change-phone"
TRIES = 3
CODE_LENGTH = 6


def code_requests(api_requests: DataFrame, admin_phones: Sequence[str] = ()) -> DataFrame:
    """SMS sign-ins and phone changes: ``request_id, received_at, phone, code_digest``; the last two are NULL if the request is invalid.

    Invalid are a missing or malformed number or code, a sign-in as admin from a number outside ``admin_phones``, and a phone
    change by nobody.
    """
    r = commands(api_requests, "POST", (SIGN_IN, CHANGE_PHONE))
    v = F.col("v")
    phone, code = phones.key(J.text(v, "phone")), J.text(v, "code")
    wrong_role = (F.col("route") == SIGN_IN) & (J.text(v, "role") == "admin") & ~phone.isin(*admin_phones)
    nobody = (F.col("route") == CHANGE_PHONE) & F.col("actor_id").isNull()
    valid = (phone != phones.INVALID) & (F.length(code) == CODE_LENGTH) & ~F.coalesce(wrong_role, F.lit(False)) & ~nobody
    return r.select("request_id", "received_at", F.when(valid, phone).alias("phone"), F.when(valid, F.sha2(code, 256)).alias("code_digest"))


def code_verdicts(requests: DataFrame, sent_codes: DataFrame) -> DataFrame:
    """``request_id, phone, verdict`` for ``code_requests``: invalid, expired, too_many, wrong or ok.

    A newly sent code replaces the number's code and gives three new tries. The fourth try ends the code, as does
    the right one; what follows is expired, like a request without a living code. At one instant codes come before requests.
    """
    life = CODE_TTL_S * 1_000_000
    valid = requests.filter("phone is not null")
    part = F.floor(F.unix_micros("ts") / life)
    code = F.struct("seq", "ts", F.lower("code_digest").alias("digest")).alias("code")
    sent = sent_codes.select(phones.key(F.col("phone")).alias("phone"), F.explode(F.array(part, part + 1)).alias("part"), "ts", F.lit(0).alias("kind"), F.col("seq").alias("id"), code, F.lit(None).cast("string").alias("typed"))
    asked = valid.withColumn("ts", F.col("received_at")).select("phone", part.alias("part"), "ts", F.lit(1).alias("kind"), F.col("request_id").alias("id"), F.lit(None).alias("code"), F.col("code_digest").alias("typed"))

    until_now = Window.partitionBy("phone", "part").orderBy("ts", "kind", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = sent.union(asked).withColumn("code", F.last("code", ignorenulls=True).over(until_now)).filter("kind = 1")
    living = F.coalesce(F.unix_micros("ts") < F.unix_micros("code.ts") + life, F.lit(False))
    # Requests without a living code each stand alone.
    met = met.withColumn("try_of", F.when(living, F.col("code.seq"))).withColumn("alone", F.when(~living, F.col("id")))
    tries = Window.partitionBy("phone", "try_of", "alone")
    met = met.withColumn("n", F.row_number().over(tries.orderBy("ts", "id")))
    right = (F.col("typed") == F.col("code.digest")) & (F.col("n") <= TRIES)
    met = met.withColumn("solved", F.min(F.when(right, F.col("n"))).over(tries))
    over = F.col("try_of").isNull() | (F.col("n") > F.coalesce("solved", F.lit(TRIES + 1)))
    verdict = F.when(over, "expired").when(F.col("n") == F.col("solved"), "ok").when(F.col("n") > TRIES, "too_many").otherwise("wrong")
    invalid = requests.filter("phone is null").select("request_id", "phone", F.lit("invalid").alias("verdict"))
    return met.select(F.col("id").alias("request_id"), "phone", verdict.alias("verdict")).union(invalid)


def check_sign_in_codes(spark: SparkSession, source, admin_phones: Sequence[str] = ()) -> DataFrame:
    """The verdict on the code of every SMS sign-in and phone change; only those with ``ok`` may go through."""
    t = tables(spark, source)
    return code_verdicts(code_requests(t.api_requests, admin_phones), t.sent_codes)
