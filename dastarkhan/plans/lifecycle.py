"""Order lifecycle jobs: checkout, status moves, courier claims, deliveries, cancellations, ratings.

Each job takes the order snapshot and a table of commands from the request
journal and returns one outcome row per command (or per changed order), and
the new snapshot rows where the job changes orders.

Only the status replay is a true sequential fold (whether a move is valid
depends on the moves accepted before it); it runs as a chunked prefix scan
over a finite state machine (``operators.state_scan``).  The other jobs have a
closed form: a command's fate depends on the snapshot and on whether an
earlier command of the same key was accepted, which is a per-key ``min`` or
``max_by`` -- a partial aggregate that a hot key cannot overload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.functions import json as J
from dastarkhan.operators.state_scan import SLICE_MICROS, running_last, scan_states, time_slice
from dastarkhan.session import materialize
from dastarkhan.sources.requests import ORDER, commands, is_role
from dastarkhan.sources.tables import tables

STATUSES = ("pending", "confirmed", "cooking", "ready", "picked_up", "delivered", "cancelled")
MISSING = len(STATUSES)  # state of an order that is not in the snapshot
FINAL_STATUSES = ("delivered", "cancelled")

# Status moves each actor may make, as (from, to) pairs.
COOK_MOVES = frozenset(
    {
        ("pending", "confirmed"),
        ("confirmed", "cooking"),
        ("cooking", "ready"),
        ("pending", "cancelled"),
        ("confirmed", "cancelled"),
    }
)
CLIENT_MOVES = frozenset({("pending", "cancelled")})
COURIER_MOVES = frozenset({("ready", "picked_up"), ("picked_up", "delivered")})

# New ids of rows created by a job are derived from the request that made them,
# so a rerun of the same journal produces the same ids.  Snapshot ids are
# serial integers far below this base.
NEW_ID_BASE = 1_000_000_000_000
# More lines than a cart can have, since no dish may occur in it twice.
LINE_ID_FACTOR = 1_000_000

# The largest total that an order can hold; larger carts are refused.
TOTAL_TYPE = "decimal(12,2)"

URL_PATTERN = r"^https?://[^\s/$.?#][^\s]*$"


def _first_valid(cmds: DataFrame, key: str, valid: str) -> DataFrame:
    """Per key, the ``(received_at, request_id)`` of the first command with ``valid`` true."""
    first = cmds.filter(F.col(valid)).groupBy(key).agg(F.min(F.struct(*ORDER)).alias("_first"))
    return cmds.join(first, key, "left")


def _is_first(first: str = "_first") -> Column:
    return F.coalesce(F.struct(*ORDER) == F.col(first), F.lit(False))


def _after_first(first: str = "_first") -> Column:
    return F.coalesce(F.struct(*ORDER) > F.col(first), F.lit(False))


# ---------------------------------------------------------------- checkout


def _carts(t) -> DataFrame:
    c = commands(t.api_requests, "POST", "/api/orders")
    v = F.col("v")
    items = F.try_variant_get(v, "$.items", "array<variant>")

    def item_ok(e: Column) -> Column:
        d = F.schema_of_variant(F.call_function("variant_get", e, F.lit("$.dish_id")))
        q = F.schema_of_variant(F.call_function("variant_get", e, F.lit("$.quantity")))
        qty = F.try_variant_get(e, "$.quantity", "bigint")
        return F.coalesce(d.isin(*J.INTEGER_TYPES) & q.isin(*J.INTEGER_TYPES) & (qty >= 1), F.lit(False))

    body_ok = (
        J.is_object(v)
        & J.is_int(v, "cook_id")
        & J.is_array(v, "items")
        & F.coalesce(F.size(items) > 0, F.lit(False))
        & F.coalesce(F.forall(items, item_ok), F.lit(False))
        & J.nonempty_string(v, "delivery_address")
    )
    return c.select(
        "request_id", "received_at", F.col("actor_id").alias("client_id"), is_role("client").alias("_role_ok"),
        body_ok.alias("_body_ok"), J.get(v, "cook_id", "bigint").alias("cook_id"), items.alias("_items"),
        J.text(v, "delivery_address").alias("delivery_address"), J.text(v, "comment").alias("comment"),
    )


def _priced(t) -> DataFrame:
    carts = _carts(t)
    lines = carts.filter("_role_ok AND _body_ok").select(
        "request_id", "cook_id", F.posexplode("_items").alias("pos", "item")
    ).select(
        "request_id", "cook_id", "pos",
        F.try_variant_get("item", "$.dish_id", "bigint").alias("dish_id"),
        F.try_variant_get("item", "$.quantity", "bigint").alias("quantity"),
    )
    dishes = t.dishes.select(
        F.col("id").alias("dish_id"), F.col("cook_id").alias("_owner"), F.col("is_available").alias("_avail"),
        F.col("price").alias("_price"),
    )
    lines = lines.join(dishes, "dish_id", "left")
    per_cart = lines.groupBy("request_id").agg(
        F.count("*").alias("_n"),
        F.count_distinct("dish_id").alias("_distinct"),
        F.count_if(F.coalesce(F.col("_owner") == F.col("cook_id"), F.lit(False))).alias("_owned"),
        F.count_if(F.coalesce(F.col("_owner") == F.col("cook_id"), F.lit(False)) & F.coalesce(F.col("_avail"), F.lit(False))).alias("_ready"),
        F.sum(F.col("_price") * F.col("quantity")).alias("_total"),
    )
    out = carts.join(per_cart, "request_id", "left")
    reason = (
        F.when(~F.col("_role_ok"), "forbidden")
        .when(~F.col("_body_ok"), "invalid_body")
        .when(F.col("_distinct") < F.col("_n"), "duplicate_dish")
        .when(F.col("_owned") < F.col("_n"), "dish_not_found")
        .when(F.col("_ready") < F.col("_n"), "dish_unavailable")
        .when(F.col("_total").try_cast(TOTAL_TYPE).isNull(), "total_too_large")
    )
    return out.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def price_carts(spark: SparkSession, source) -> DataFrame:
    """Price each checkout cart, all or nothing: one outcome per cart."""
    p = _priced(tables(spark, source))
    acc = F.col("accepted")
    return p.select(
        "request_id", "accepted", "client_id", "cook_id",
        F.when(acc, F.col("_total").try_cast(TOTAL_TYPE)).alias("total_price"),
        F.when(acc, F.col("_n").cast("int")).alias("line_count"),
        "reason",
    )


def orders_from_carts(spark: SparkSession, source) -> tuple[DataFrame, DataFrame]:
    """New pending orders and their lines (prices frozen) from the accepted carts.

    Ids derive from the request: order ``NEW_ID_BASE + request_id``, line
    ``order_id * LINE_ID_FACTOR + position``.
    """
    t = tables(spark, source)
    p = _priced(t).filter("accepted")
    order_id = (F.lit(NEW_ID_BASE) + F.col("request_id")).cast("bigint")
    orders = p.select(
        order_id.alias("id"), "client_id", "cook_id", F.lit(None).cast("bigint").alias("courier_id"),
        F.lit("pending").alias("status"), F.col("_total").try_cast(TOTAL_TYPE).alias("total_price"),
        "delivery_address", "comment", F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"),
        F.lit("cash").alias("payment_method"), F.lit("pending").alias("payment_status"),
    )
    items = p.select("request_id", F.posexplode("_items").alias("pos", "item")).select(
        "request_id", "pos",
        F.try_variant_get("item", "$.dish_id", "bigint").alias("dish_id"),
        F.try_variant_get("item", "$.quantity", "bigint").alias("quantity"),
    )
    lines = items.join(t.dishes.select(F.col("id").alias("dish_id"), F.col("price").alias("price_at_order")), "dish_id")
    lines = lines.select(
        ((F.lit(NEW_ID_BASE) + F.col("request_id")) * F.lit(LINE_ID_FACTOR) + F.col("pos") + 1).cast("bigint").alias("id"),
        order_id.alias("order_id"), "dish_id", "quantity", "price_at_order",
    )
    return orders, lines


# ---------------------------------------------------------------- status replay


_STATUSES_SQL = "array(" + ", ".join(f"'{s}'" for s in STATUSES) + ")"


def _moves_sql(moves: frozenset) -> str:
    return "array(" + ", ".join(f"'{a}>{b}'" for a, b in sorted(moves)) + ")"


def _state_index(status: Column) -> Column:
    """Position of ``status`` in the machine from 0; NULL when it is not one of its statuses."""
    pos = F.array_position(F.expr(_STATUSES_SQL), status)
    return F.when(pos > 0, (pos - 1).cast("int"))


def status_commands(t) -> DataFrame:
    """Generic and cook-route status commands joined to their order, with transition vectors."""
    generic = commands(t.api_requests, "PATCH", "/api/orders/:id/status").withColumn("route", F.lit("generic"))
    cook = commands(t.api_requests, "PATCH", "/api/cook/orders/:id/status").withColumn("route", F.lit("cook"))
    c = generic.unionByName(cook)
    v = F.col("v")
    c = c.select(
        "request_id", "received_at", "actor_id", "actor_role", "route", F.col("target_id").alias("order_id"),
        (J.is_object(v) & J.is_string(v, "status")).alias("_body_ok"),
        J.text(v, "status").alias("to"),
        J.present(v, "estimated_minutes").alias("_has_est"),
        (J.is_int(v, "estimated_minutes") & F.coalesce(J.get(v, "estimated_minutes", "bigint").between(1, 180), F.lit(False))).alias("_est_ok"),
        J.get(v, "estimated_minutes", "int").alias("estimated_minutes"),
    )
    snap = t.food_orders.select(
        F.col("id").alias("order_id"), F.col("status").alias("_snap_status"), F.col("cook_id").alias("_order_cook"),
        F.col("courier_id").alias("_snap_courier"), F.col("estimated_time").alias("_snap_est"),
        "client_id", "cook_id",
    )
    c = c.join(snap, "order_id", "left")
    c = c.withColumn(
        "_cook_route_ok",
        F.coalesce(F.col("actor_role") == "cook", F.lit(False))
        & F.coalesce(F.col("actor_id") == F.col("_order_cook"), F.lit(False))
        & (~F.col("_has_est") | F.col("_est_ok")),
    )
    # For each state s the command may meet: whether it is accepted there, and the state it leaves.
    allowed = (
        f"(s < {MISSING} AND coalesce(_body_ok, false) AND CASE"
        f" WHEN route = 'cook' THEN _cook_route_ok AND array_contains({_moves_sql(COOK_MOVES)}, concat(element_at({_STATUSES_SQL}, s + 1), '>', `to`))"
        f" WHEN actor_role = 'client' THEN array_contains({_moves_sql(CLIENT_MOVES)}, concat(element_at({_STATUSES_SQL}, s + 1), '>', `to`))"
        f" WHEN actor_role = 'cook' THEN array_contains({_moves_sql(COOK_MOVES)}, concat(element_at({_STATUSES_SQL}, s + 1), '>', `to`))"
        f" WHEN actor_role = 'courier' THEN array_contains({_moves_sql(COURIER_MOVES)}, concat(element_at({_STATUSES_SQL}, s + 1), '>', `to`))"
        f" WHEN actor_role = 'admin' THEN array_contains({_STATUSES_SQL}, `to`)"
        " ELSE false END)"
    )
    states = f"sequence(0, {MISSING})"
    vectors = {
        "_ok": F.expr(f"transform({states}, s -> coalesce({allowed}, false))"),
        "_next": F.expr(f"transform({states}, s -> CASE WHEN coalesce({allowed}, false) THEN array_position({_STATUSES_SQL}, `to`) - 1 ELSE s END)").cast("array<int>"),
    }
    init = F.when(F.col("_snap_status").isNull(), F.lit(MISSING)).otherwise(_state_index(F.col("_snap_status")))
    return c.withColumns({**vectors, "_init": init})


def _status_name(idx: Column) -> Column:
    return F.try_element_at(F.array(*[F.lit(s) for s in STATUSES]), idx + 1)


def replayed_status_commands(t, slice_micros: int = SLICE_MICROS) -> DataFrame:
    """Status commands labelled with acceptance and the order's state after each one."""
    c = status_commands(t)
    # A command naming no order meets the MISSING state on its own key.
    c = c.withColumns(
        {"_key": F.coalesce(F.col("order_id"), -F.col("request_id") - 1), "_slice": time_slice("received_at", slice_micros)}
    ).drop("v", "body")
    # The labelled commands feed the scan's three passes; compute them once.
    c = materialize(c)
    # An order whose stored status is outside the machine keeps it; no move applies.
    known = c.filter(F.col("_init").isNotNull())
    unknown = c.filter(F.col("_init").isNull())
    scanned = scan_states(known, "_key", ORDER, "_init", "_next", "_ok", len(STATUSES) + 1)
    scanned = scanned.withColumn("status_after", _status_name(F.col("state_after")))
    unknown = unknown.withColumns(
        {"state_before": F.lit(None).cast("int"), "state_after": F.lit(None).cast("int"),
         "accepted": F.lit(False), "status_after": F.col("_snap_status")}
    )
    both = materialize(scanned.unionByName(unknown))
    sets_courier = F.col("accepted") & (F.col("route") == "generic") & (F.col("status_after") == "picked_up") & (
        F.col("actor_role") == "courier"
    )
    sets_est = F.col("accepted") & (F.col("route") == "cook") & F.col("_has_est")
    both = running_last(
        both, "_key", ORDER,
        {
            "_courier": F.when(sets_courier, F.col("actor_id")),
            "_est": F.when(sets_est, F.col("estimated_minutes")),
            "_accepted_at": F.when(F.col("accepted"), F.col("received_at")),
        },
    )
    return both.withColumns(
        {
            "courier_after": F.when(F.col("state_before") != MISSING, F.coalesce(F.col("_courier"), F.col("_snap_courier"))),
            "estimated_after": F.coalesce(F.col("_est"), F.col("_snap_est")),
            "updated_after": F.col("_accepted_at"),
            "new_courier": F.when(sets_courier, F.col("actor_id")),
        }
    ).drop("_key", "_slice", "_courier", "_est", "_accepted_at")


def replay_order_status(spark: SparkSession, source, slice_micros: int = SLICE_MICROS) -> DataFrame:
    """Replay generic and cook-route status commands under the order state machine.

    ``slice_micros`` sets the time slices the replay is cut into; it changes
    how the work is spread, never the result.
    """
    r = replayed_status_commands(tables(spark, source), slice_micros)
    return r.select(
        "request_id", "order_id", "route", "accepted",
        F.when(F.col("state_before") != MISSING, F.col("status_after")).alias("status_after"),
        F.col("courier_after").cast("bigint").alias("courier_after"),
    )


def final_status_changes(spark: SparkSession, source) -> DataFrame:
    """Per order with an accepted status command: final status, courier, estimate and update time."""
    r = replayed_status_commands(tables(spark, source)).filter("accepted")
    last = r.groupBy("order_id").agg(
        F.max_by(F.struct("status_after", "courier_after", "estimated_after", "updated_after"), F.struct(*ORDER)).alias("s")
    )
    return last.select(
        "order_id", F.col("s.status_after").alias("status"), F.col("s.courier_after").cast("bigint").alias("courier_id"),
        F.col("s.estimated_after").cast("int").alias("estimated_time"), F.col("s.updated_after").alias("updated_at"),
    )


def apply_status_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """The order snapshot with final status changes applied."""
    ch = changes.select(
        F.col("order_id").alias("id"), F.col("status").alias("_s"), F.col("courier_id").alias("_c"),
        F.col("estimated_time").alias("_e"), F.col("updated_at").alias("_u"),
    )
    out = orders.join(ch, "id", "left")
    hit = F.col("_s").isNotNull()
    return out.withColumns(
        {
            "status": F.when(hit, F.col("_s")).otherwise(F.col("status")),
            "courier_id": F.when(hit, F.col("_c")).otherwise(F.col("courier_id")),
            "estimated_time": F.when(hit, F.col("_e")).otherwise(F.col("estimated_time")),
            "updated_at": F.when(hit, F.col("_u")).otherwise(F.col("updated_at")),
        }
    ).select(*orders.columns)


def order_event_feed(spark: SparkSession, source) -> DataFrame:
    """One order.status_changed message per accepted status command, as compact JSON."""
    r = replayed_status_commands(tables(spark, source)).filter("accepted")
    body = F.to_json(
        F.struct(
            F.col("order_id").cast("bigint").alias("order_id"),
            F.col("status_after").alias("status"),
            F.col("client_id").cast("bigint").alias("client_id"),
            F.col("cook_id").cast("bigint").alias("cook_id"),
            F.when(F.col("status_after") == "picked_up", F.col("courier_after")).cast("bigint").alias("courier_id"),
            F.when(F.col("route") == "cook", F.col("estimated_minutes")).cast("bigint").alias("estimated_minutes"),
        )
    )
    return r.select(
        F.col("request_id").alias("source_request_id"), "order_id",
        F.lit("order.status_changed").alias("routing_key"), body.alias("body"),
    )


def write_event_feed(feed: DataFrame, path: str) -> None:
    """Write the messages in command order, read file by file in order of name.

    Rewriting the same batch replaces it, so no duplicates.
    """
    feed.repartitionByRange("source_request_id").sortWithinPartitions("source_request_id").write.mode(
        "overwrite"
    ).json(path)


# ---------------------------------------------------------------- claims, deliveries, cancellations


def resolve_claims(spark: SparkSession, source) -> DataFrame:
    """Settle courier claims on ready orders: the first valid claim per order wins."""
    t = tables(spark, source)
    c = commands(t.api_requests, "POST", "/api/courier/orders/:id/accept").select(
        "request_id", "received_at", "actor_id", "actor_role", F.col("target_id").alias("order_id")
    )
    snap = t.food_orders.select(F.col("id").alias("order_id"), F.col("status").alias("_status"), F.col("courier_id").alias("_courier"), F.lit(True).alias("_exists"))
    c = c.join(snap, "order_id", "left")
    valid = is_role("courier") & F.col("_exists").isNotNull() & F.col("_courier").isNull() & F.coalesce(F.col("_status") == "ready", F.lit(False))
    c = _first_valid(c.withColumn("_valid", valid), "order_id", "_valid")
    reason = (
        F.when(~is_role("courier"), "forbidden")
        .when(F.col("_exists").isNull(), "not_found")
        .when(F.col("_courier").isNotNull() | _after_first(), "already_taken")
        .when(F.coalesce(F.col("_status") != "ready", F.lit(True)), "wrong_status")
    )
    return c.select(
        "request_id", "order_id", F.col("actor_id").alias("courier_id"),
        (F.col("_valid") & _is_first()).alias("accepted"),
        F.when(~(F.col("_valid") & _is_first()), reason).alias("reason"),
    )


def complete_deliveries(spark: SparkSession, source) -> DataFrame:
    """Mark orders delivered on confirmation by their assigned courier, only from picked_up."""
    t = tables(spark, source)
    c = commands(t.api_requests, "POST", "/api/courier/orders/:id/deliver")
    v = F.col("v")
    proof_ok = ~J.present(v, "proof_photo_url") | F.coalesce(J.text(v, "proof_photo_url").rlike(URL_PATTERN), F.lit(False))
    c = c.select(
        "request_id", "received_at", "actor_id", "actor_role", F.col("target_id").alias("order_id"),
        (J.is_object(v) & proof_ok).alias("_body_ok"),
    )
    snap = t.food_orders.select(F.col("id").alias("order_id"), F.col("status").alias("_status"), F.col("courier_id").alias("_courier"))
    c = c.join(snap, "order_id", "left")
    valid = (
        is_role("courier") & F.col("_body_ok")
        & F.coalesce(F.col("_courier") == F.col("actor_id"), F.lit(False))
        & F.coalesce(F.col("_status") == "picked_up", F.lit(False))
    )
    c = _first_valid(c.withColumn("_valid", valid), "order_id", "_valid")
    accepted = F.col("_valid") & _is_first()
    return c.select(
        "request_id", "order_id", F.col("actor_id").alias("courier_id"), accepted.alias("accepted"),
        F.when(accepted, F.col("received_at")).alias("delivered_at"),
    )


def cancel_commands(t) -> DataFrame:
    """Admin cancellations labelled with acceptance and the status each one met."""
    c = commands(t.api_requests, "PATCH", "/api/admin/orders/:id/cancel")
    v = F.col("v")
    c = c.select(
        "request_id", "received_at", "actor_id", "actor_role", F.col("target_id").alias("order_id"),
        (J.is_object(v) & J.nonempty_string(v, "reason")).alias("_body_ok"), J.text(v, "reason").alias("reason"),
    )
    snap = t.food_orders.select(F.col("id").alias("order_id"), F.col("status").alias("_status"), "client_id", "cook_id")
    c = c.join(snap, "order_id", "left")
    valid = is_role("admin") & F.col("_body_ok") & F.col("_status").isNotNull() & ~F.col("_status").isin(*FINAL_STATUSES)
    c = _first_valid(c.withColumn("_valid", valid), "order_id", "_valid")
    accepted = F.col("_valid") & _is_first()
    previous = F.when(_after_first(), F.lit("cancelled")).otherwise(F.col("_status"))
    return c.withColumns({"accepted": accepted, "previous_status": previous})


def cancel_orders(spark: SparkSession, source) -> DataFrame:
    """Apply admin cancellations to non-final orders; one outcome per command."""
    c = cancel_commands(tables(spark, source))
    return c.select("request_id", "order_id", "accepted", "previous_status")


def cancellation_events(spark: SparkSession, source) -> DataFrame:
    """The status message each accepted cancellation publishes, with by_admin and reason."""
    c = cancel_commands(tables(spark, source)).filter("accepted")
    body = F.to_json(
        F.struct(
            "order_id", F.lit("cancelled").alias("status"), "client_id", "cook_id",
            F.lit(True).alias("by_admin"), "reason",
        )
    )
    return c.select(F.col("request_id").alias("source_request_id"), "order_id", F.lit("order.status_changed").alias("routing_key"), body.alias("body"))


def apply_ratings(spark: SparkSession, source) -> DataFrame:
    """Clients' ratings of their delivered orders; the last accepted rating per order wins."""
    t = tables(spark, source)
    c = commands(t.api_requests, "POST", "/api/orders/:id/rate")
    v = F.col("v")
    c = c.select(
        "request_id", "received_at", "actor_id", "actor_role", F.col("target_id").alias("order_id"),
        (J.is_object(v) & J.is_int(v, "rating") & F.coalesce(J.get(v, "rating", "bigint").between(1, 5), F.lit(False))).alias("_ok"),
        J.get(v, "rating", "smallint").alias("rating"), J.text(v, "comment").alias("rating_comment"),
    )
    snap = t.food_orders.select(F.col("id").alias("order_id"), "client_id", "status")
    c = c.join(snap, "order_id", "inner").filter(
        F.col("_ok") & is_role("client") & (F.col("actor_id") == F.col("client_id")) & (F.col("status") == "delivered")
    )
    per_order = c.groupBy("order_id").agg(
        F.max_by(F.struct("rating", "rating_comment", "received_at"), F.struct(*ORDER)).alias("s"),
        F.count("*").alias("accepted_count"),
    )
    return per_order.select(
        "order_id", F.col("s.rating").alias("rating"), F.col("s.rating_comment").alias("rating_comment"),
        F.col("s.received_at").alias("updated_at"), "accepted_count",
    )


RESOLVE_CLAIMS_SQL = """
WITH c AS (
  SELECT r.request_id, r.received_at, r.target_id AS order_id, r.actor_id AS courier_id, r.actor_role,
         o.id IS NOT NULL AS found, o.courier_id AS snap_courier, o.status,
         row_number() OVER (PARTITION BY r.target_id ORDER BY r.received_at, r.request_id) AS rn
  FROM api_requests r LEFT JOIN food_orders o ON o.id = r.target_id
  WHERE r.method = 'POST' AND r.route = '/api/courier/orders/:id/accept'),
v AS (SELECT *, coalesce(actor_role = 'courier', false) AND found AND snap_courier IS NULL AND coalesce(status = 'ready', false) AS valid FROM c),
f AS (SELECT *, min(rn) FILTER (WHERE valid) OVER (PARTITION BY order_id) AS first_rn FROM v)
SELECT request_id, order_id, courier_id, coalesce(valid AND rn = first_rn, false) AS accepted,
  CASE WHEN coalesce(valid AND rn = first_rn, false) THEN NULL
       WHEN NOT coalesce(actor_role = 'courier', false) THEN 'forbidden'
       WHEN NOT found THEN 'not_found'
       WHEN snap_courier IS NOT NULL OR (first_rn IS NOT NULL AND rn > first_rn) THEN 'already_taken'
       ELSE 'wrong_status' END AS reason
FROM f
"""

CANCEL_ORDERS_SQL = """
WITH c AS (
  SELECT r.request_id, r.target_id AS order_id, o.status AS snap,
    coalesce(r.actor_role = 'admin', false)
    AND CASE WHEN json_valid(r.body) THEN json_type(r.body) = 'OBJECT'
             AND coalesce(json_type(r.body, '$.reason') = 'VARCHAR', false)
             AND length(json_extract_string(r.body, '$.reason')) > 0 ELSE false END
    AND o.status IS NOT NULL AND o.status NOT IN ('delivered', 'cancelled') AS valid,
    row_number() OVER (PARTITION BY r.target_id ORDER BY r.received_at, r.request_id) AS rn
  FROM api_requests r LEFT JOIN food_orders o ON o.id = r.target_id
  WHERE r.method = 'PATCH' AND r.route = '/api/admin/orders/:id/cancel'),
f AS (SELECT *, min(rn) FILTER (WHERE valid) OVER (PARTITION BY order_id) AS first_rn FROM c)
SELECT request_id, order_id, coalesce(valid AND rn = first_rn, false) AS accepted,
       CASE WHEN first_rn IS NOT NULL AND rn > first_rn THEN 'cancelled' ELSE snap END AS previous_status
FROM f
"""

APPLY_RATINGS_SQL = """
WITH r AS (
  SELECT r.request_id, r.received_at, r.target_id AS order_id, r.body
  FROM api_requests r JOIN food_orders o ON o.id = r.target_id
  WHERE r.method = 'POST' AND r.route = '/api/orders/:id/rate' AND r.actor_role = 'client' AND r.actor_id = o.client_id
    AND o.status = 'delivered'),
ok AS (
  SELECT request_id, received_at, order_id,
         CAST(json_extract(body, '$.rating') AS SMALLINT) AS rating,
         CASE WHEN json_type(body, '$.comment') = 'VARCHAR' THEN json_extract_string(body, '$.comment') END AS rating_comment
  FROM r
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
             AND coalesce(json_type(body, '$.rating') IN ('UBIGINT', 'BIGINT'), false)
             AND CAST(json_extract(body, '$.rating') AS DOUBLE) BETWEEN 1 AND 5 ELSE false END)
SELECT order_id, rating, rating_comment, received_at AS updated_at, count(*) OVER (PARTITION BY order_id) AS accepted_count
FROM ok
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, request_id DESC) = 1
"""

COMPLETE_DELIVERIES_SQL = """
WITH c AS (
  SELECT r.request_id, r.received_at, r.target_id AS order_id, r.actor_id AS courier_id,
    coalesce(r.actor_role = 'courier', false)
    AND CASE WHEN json_valid(r.body) THEN json_type(r.body) = 'OBJECT'
             AND (json_type(r.body, '$.proof_photo_url') IS NULL
                  OR (json_type(r.body, '$.proof_photo_url') = 'VARCHAR'
                      AND regexp_matches(json_extract_string(r.body, '$.proof_photo_url'), '^https?://[^\\s/$.?#][^\\s]*$')))
             ELSE false END
    AND coalesce(o.courier_id = r.actor_id, false) AND coalesce(o.status = 'picked_up', false) AS valid,
    row_number() OVER (PARTITION BY r.target_id ORDER BY r.received_at, r.request_id) AS rn
  FROM api_requests r LEFT JOIN food_orders o ON o.id = r.target_id
  WHERE r.method = 'POST' AND r.route = '/api/courier/orders/:id/deliver'),
f AS (SELECT *, min(rn) FILTER (WHERE valid) OVER (PARTITION BY order_id) AS first_rn FROM c)
SELECT request_id, order_id, courier_id, coalesce(valid AND rn = first_rn, false) AS accepted,
       CASE WHEN coalesce(valid AND rn = first_rn, false) THEN received_at END AS delivered_at
FROM f
"""
