import math

import pytest
from dastarkhan.plans import geo
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_nearby_ready_orders_matches_sql(spark, root):
    assert_matches_sql(geo.nearby_ready_orders(spark, root), root, geo.NEARBY_READY_ORDERS_SQL, rel=1e-6)


def test_nearest_dishes_matches_sql(spark, root):
    assert_matches_sql(geo.nearest_dishes(spark, root), root, geo.NEAREST_DISHES_SQL, rel=1e-6)


def _grid_case(spark):
    pts = []
    cands = []
    pid = 0
    # Made-up positions: near both poles, on both sides of the antimeridian, the equator and a city.
    for lat, lng in [(89.99, 10.0), (-89.995, -170.0), (0.0, 179.999), (0.0, -179.999), (43.25, 76.9), (60.0, 0.0), (-33.9, 18.4)]:
        pid += 1
        pts.append((pid, lat, lng))
    cid = 0
    for lat, lng in [(89.98, -170.0), (-89.99, 10.0), (0.01, -179.99), (0.0, 179.98), (43.26, 76.91), (43.2, 76.8),
                     (60.02, -0.03), (60.0, 0.05), (-33.92, 18.42), (10.0, 10.0), (89.96, 100.0), (0.0, -179.95)]:
        cid += 1
        cands.append((cid, lat, lng))
    p = spark.createDataFrame(pts, "point_id long, p_lat double, p_lng double")
    c = spark.createDataFrame(cands, "cid long, c_lat double, c_lng double")
    return p, c


def _brute(p, c):
    out = []
    for pid, plat, plng in p.collect():
        for cid, clat, clng in c.collect():
            a = math.sin(math.radians(clat - plat) / 2) ** 2 + math.cos(math.radians(plat)) * math.cos(math.radians(clat)) * math.sin(math.radians(clng - plng) / 2) ** 2
            out.append((pid, cid, 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))))
    return out
