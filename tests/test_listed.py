"""Pages of single orders, cooks and users are the same rows as in the whole result."""

import pytest

from dastarkhan.plans import accounts, catalog, views

JOBS = [
    (views.order_details, "id"), (views.user_recent_orders, "user_id"), (views.courier_active_order, "courier_id"),
    (accounts.user_directory, "id"), (accounts.user_profiles, "id"), (accounts.cook_profile_view, "id"),
    (catalog.cook_menu, "cook_id"), (catalog.cook_storefront, "id"),
]


@pytest.mark.parametrize("job,key", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_listed_ids(spark, sf0001, job, key):
    rows = job(spark, sf0001).collect()
    ids = sorted({r[key] for r in rows})[:3]
    wanted = sorted(str(r) for r in rows if r[key] in ids)
    assert sorted(str(r) for r in job(spark, sf0001, ids=ids).collect()) == wanted
