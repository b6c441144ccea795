import pytest

from dastarkhan.plans import views
from tests.compare import assert_matches_sql

CASES = [
    ("order_details", views.ORDER_DETAILS_SQL),
    ("client_orders", views.CLIENT_ORDERS_SQL),
    ("cook_orders", views.COOK_ORDERS_SQL),
    ("courier_orders", views.COURIER_ORDERS_SQL),
    ("admin_orders", views.ADMIN_ORDERS_SQL),
    ("cook_reviews", views.COOK_REVIEWS_SQL),
    ("courier_history", views.COURIER_HISTORY_SQL),
    ("ready_order_queue", views.READY_ORDER_QUEUE_SQL),
    ("courier_active_order", views.COURIER_ACTIVE_ORDER_SQL),
    ("user_recent_orders", views.USER_RECENT_ORDERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_view_matches_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(views, name)(spark, sf001), sf001, sql)
