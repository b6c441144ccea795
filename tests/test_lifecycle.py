import json
import re

import pytest

from dastarkhan.plans import lifecycle
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_replay_order_status_matches_row_by_row(spark, root):
    want = brute.replay_status(root)
    got = {r.request_id: tuple(r) for r in lifecycle.replay_order_status(spark, root).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k] == w, (got[k], w)


@pytest.mark.parametrize("slice_micros", [1, 60_000_000, 86_400_000_000 * 30])
def test_status_replay_independent_of_slicing(spark, root, slice_micros):
    got = {r.request_id: tuple(r) for r in lifecycle.replay_order_status(spark, root, slice_micros=slice_micros).collect()}
    want = brute.replay_status(root)
    assert got == {k: tuple(v) for k, v in want.items()}


def test_resolve_claims(spark, root):
    orders = {int(o.id): o for o in brute.load(root, "food_orders").itertuples()}

    def valid(c, b):
        o = orders.get(brute.val(c["target_id"]))
        return c["actor_role"] == "courier" and o is not None and brute.val(o.courier_id) is None and o.status == "ready"

    want = brute.first_wins(root, "/api/courier/orders/:id/accept", valid)
    got = {r.request_id: r.accepted for r in lifecycle.resolve_claims(spark, root).collect()}
    assert got == want
    rows = lifecycle.resolve_claims(spark, root).collect()
    assert all((r.reason is None) == r.accepted for r in rows)


def test_complete_deliveries(spark, root):
    orders = {int(o.id): o for o in brute.load(root, "food_orders").itertuples()}

    def valid(c, b):
        o = orders.get(brute.val(c["target_id"]))
        if not isinstance(b, dict) or c["actor_role"] != "courier" or o is None:
            return False
        if "proof_photo_url" in b:
            p = b["proof_photo_url"]
            if not (isinstance(p, str) and re.match(r"^https?://[^\s/$.?#][^\s]*$", p)):
                return False
        return brute.val(o.courier_id) == brute.val(c["actor_id"]) and o.status == "picked_up"

    want = brute.first_wins(root, "/api/courier/orders/:id/deliver", valid)
    got = {r.request_id: r.accepted for r in lifecycle.complete_deliveries(spark, root).collect()}
    assert got == want


def test_cancel_orders(spark, root):
    orders = {int(o.id): o.status for o in brute.load(root, "food_orders").itertuples()}
    want = {}
    for c in brute.requests(root, "PATCH", ["/api/admin/orders/:id/cancel"]):
        oid = brute.val(c["target_id"])
        b = brute.body(c["body"])
        prev = orders.get(oid)
        ok = (
            c["actor_role"] == "admin" and isinstance(b, dict) and isinstance(b.get("reason"), str) and len(b["reason"]) > 0
            and prev is not None and prev not in ("delivered", "cancelled")
        )
        if ok:
            orders[oid] = "cancelled"
        want[c["request_id"]] = (ok, prev)
    got = {r.request_id: (r.accepted, r.previous_status) for r in lifecycle.cancel_orders(spark, root).collect()}
    assert got == want


def test_apply_ratings(spark, root):
    orders = {int(o.id): o for o in brute.load(root, "food_orders").itertuples()}
    want = {}
    for c in brute.requests(root, "POST", ["/api/orders/:id/rate"]):
        oid = brute.val(c["target_id"])
        b = brute.body(c["body"])
        o = orders.get(oid)
        if (
            o is not None and c["actor_role"] == "client" and brute.val(c["actor_id"]) == o.client_id
            and o.status == "delivered" and isinstance(b, dict) and brute.is_int(b.get("rating")) and 1 <= b["rating"] <= 5
        ):
            n = want.get(oid, (None, None, 0))[2]
            comment = b.get("comment") if isinstance(b.get("comment"), str) else None
            want[oid] = (b["rating"], comment, n + 1)
    got = {r.order_id: (r.rating, r.rating_comment, r.accepted_count) for r in lifecycle.apply_ratings(spark, root).collect()}
    assert got == want


def test_price_carts(spark, root):
    dishes = {int(d.id): d for d in brute.load(root, "dishes").itertuples()}
    want = {}
    for c in brute.requests(root, "POST", ["/api/orders"]):
        b = brute.body(c["body"])
        ok = c["actor_role"] == "client" and isinstance(b, dict)
        ok = ok and brute.is_int(b.get("cook_id")) and isinstance(b.get("items"), list) and len(b["items"]) > 0
        ok = ok and isinstance(b.get("delivery_address"), str) and len(b["delivery_address"]) > 0
        ok = ok and all(isinstance(i, dict) and brute.is_int(i.get("dish_id")) and brute.is_int(i.get("quantity")) and i["quantity"] >= 1 for i in b["items"])
        total = None
        if ok:
            ids = [i["dish_id"] for i in b["items"]]
            ok = len(set(ids)) == len(ids) and all(
                d in dishes and dishes[d].cook_id == b["cook_id"] and dishes[d].is_available is True for d in ids
            )
            if ok:
                total = sum(dishes[i["dish_id"]].price * i["quantity"] for i in b["items"])
        want[c["request_id"]] = (ok, total)
    got = {r.request_id: (r.accepted, r.total_price) for r in lifecycle.price_carts(spark, root).collect()}
    assert got == want


def test_order_event_feed_messages(spark, root):
    import json

    replay = {r.request_id: r for r in lifecycle.replay_order_status(spark, root).collect()}
    rows = lifecycle.order_event_feed(spark, root).collect()
    assert {r.source_request_id for r in rows} == {k for k, r in replay.items() if r.accepted}
    for r in rows:
        body = json.loads(r.body)
        keys = list(body)
        assert keys[:2] == ["order_id", "status"] and " " not in r.body
        assert body["status"] == replay[r.source_request_id].status_after
        assert ("courier_id" in body) == (body["status"] == "picked_up" and replay[r.source_request_id].courier_after is not None)


def test_event_feed_is_written_in_order_by_several_tasks(spark, tmp_path):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        feed = spark.range(1000).selectExpr("999 - id as source_request_id", "'{}' as body")
        lifecycle.write_event_feed(feed, str(tmp_path / "feed"))
    finally:
        spark.conf.set(coalesce, before)
    files = sorted((tmp_path / "feed").glob("part-*.json"))
    ids = [json.loads(line)["source_request_id"] for f in files for line in f.read_text().splitlines()]
    assert len(files) > 1 and ids == list(range(1000))


def test_cart_with_a_total_beyond_the_column_is_refused(spark):
    # Made-up carts.
    body = '{"cook_id": 1, "delivery_address": "x", "items": [{"dish_id": 1, "quantity": %d}]}'
    requests = spark.createDataFrame([(1, 5, body % 3_000_000_000), (2, 5, body % 30_000_000_000)], "request_id long, actor_id long, body string")
    requests = requests.selectExpr("*", "'client' as actor_role", "'POST' as method", "'/api/orders' as route", "timestamp'2024-03-26' as received_at")
    dishes = spark.createDataFrame([(1, 1, True)], "id long, cook_id long, is_available boolean").selectExpr("*", "1.5BD as price")
    source = {"api_requests": requests, "dishes": dishes}
    got = {r.request_id: (r.accepted, r.total_price, r.reason) for r in lifecycle.price_carts(spark, source).collect()}
    assert got == {1: (True, 4_500_000_000, None), 2: (False, None, "total_too_large")}
    orders, lines = lifecycle.orders_from_carts(spark, source)
    assert orders.first().total_price == 4_500_000_000 and lines.first().quantity == 3_000_000_000
