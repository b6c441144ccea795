import pytest
from pyspark.sql import functions as F

from dastarkhan.plans import lifecycle, replays
from dastarkhan.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def only(spark, root, routes, callbacks=True):
    t = Tables(spark, root)
    api = t.api_requests.filter(F.col("route").isin(*routes))
    extra = {"api_requests": api}
    if not callbacks:
        extra["payment_callbacks"] = t.payment_callbacks.limit(0)
    return t.with_tables(**extra)


def test_status_routes_alone_equal_status_replay(spark, root):
    t = only(spark, root, ["/api/orders/:id/status", "/api/cook/orders/:id/status"])
    got = {r.request_id: (r.accepted, r.status_after, r.courier_after) for r in replays.replay_order_commands(spark, t).collect()}
    want = {r.request_id: (r.accepted, r.status_after, r.courier_after) for r in lifecycle.replay_order_status(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize(
    "route,job",
    [
        ("/api/courier/orders/:id/accept", lifecycle.resolve_claims),
        ("/api/courier/orders/:id/deliver", lifecycle.complete_deliveries),
        ("/api/admin/orders/:id/cancel", lifecycle.cancel_orders),
    ],
)
def test_single_route_equals_its_job(spark, root, route, job):
    t = only(spark, root, [route])
    got = {r.request_id: r.accepted for r in replays.replay_order_commands(spark, t).collect()}
    want = {r.request_id: r.accepted for r in job(spark, root).collect()}
    assert got == want


def payments_lifecycle_rows(spark, t):
    return replays.payment_lifecycle(spark, t).collect()
