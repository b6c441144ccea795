import pytest

from dastarkhan.plans import accounts, admin, catalog
from tests.compare import assert_matches_sql

CASES = [
    (accounts, "user_directory", accounts.USER_DIRECTORY_SQL),
    (accounts, "cook_profile_view", accounts.COOK_PROFILE_VIEW_SQL),
    (accounts, "user_profiles", accounts.USER_PROFILES_SQL),
    (accounts, "cook_roster", accounts.COOK_ROSTER_SQL),
    (accounts, "courier_roster", accounts.COURIER_ROSTER_SQL),
    (accounts, "broadcast_audience", accounts.BROADCAST_AUDIENCE_SQL),
    (accounts, "targeted_audience", accounts.TARGETED_AUDIENCE_SQL),
    (accounts, "user_search", accounts.USER_SEARCH_SQL),
    (catalog, "dish_search", catalog.DISH_SEARCH_SQL),
    (catalog, "cook_menu", catalog.COOK_MENU_SQL),
    (catalog, "cook_storefront", catalog.COOK_STOREFRONT_SQL),
    (admin, "order_search", admin.ORDER_SEARCH_SQL),
    (admin, "problem_orders", admin.PROBLEM_ORDERS_SQL),
    (admin, "payment_statuses", admin.PAYMENT_STATUSES_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf001, mod, name, sql):
    assert_matches_sql(getattr(mod, name)(spark, sf001), sf001, sql)


def test_search_folds_cyrillic_case(spark):
    from dastarkhan.sources.tables import Tables
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    users = spark.createDataFrame([(1, "+77000000001", "Cook", "cook")], "id long, phone string, name string, role string")
    dishes = spark.createDataFrame(
        [(1, 1, "ПЛОВ домашний", None, True, t0), (2, 1, "Суп", "с пловом", True, t0), (3, 1, "Лагман", "x", True, t0),
         (4, 1, "плов", None, False, t0), (5, 1, "a%b", None, True, t0)],
        "id long, cook_id long, name string, description string, is_available boolean, created_at timestamp",
    )
    t = Tables(spark, {"app_users": users, "dishes": dishes})
    got = {r.id for r in catalog.dish_search(spark, t, search="плов").collect()}
    assert got == {1, 2}
    assert {r.id for r in catalog.dish_search(spark, t, search="a_b").collect()} == {5}
