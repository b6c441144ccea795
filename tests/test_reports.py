import pytest

from dastarkhan.plans import reports
from tests.compare import assert_matches_sql

CASES = [
    ("order_kpis", reports.ORDER_KPIS_SQL),
    ("user_kpis", reports.USER_KPIS_SQL),
    ("revenue_kpis", reports.REVENUE_KPIS_SQL),
    ("online_supply", reports.ONLINE_SUPPLY_SQL),
    ("avg_delivery_minutes", reports.AVG_DELIVERY_MINUTES_SQL),
    ("orders_by_period", reports.ORDERS_BY_PERIOD_SQL),
    ("orders_by_hour", reports.ORDERS_BY_HOUR_SQL),
    ("order_conversion", reports.ORDER_CONVERSION_SQL),
    ("cook_stats", reports.COOK_STATS_SQL),
    ("cook_daily_revenue", reports.COOK_DAILY_REVENUE_SQL),
    ("review_summary", reports.REVIEW_SUMMARY_SQL),
    ("cook_daily_earnings", reports.COOK_DAILY_EARNINGS_SQL),
    ("cook_monthly_earnings", reports.COOK_MONTHLY_EARNINGS_SQL),
    ("cook_earnings_report", reports.COOK_EARNINGS_REPORT_SQL),
    ("courier_stats", reports.COURIER_STATS_SQL),
    ("refresh_cook_ratings", reports.REFRESH_COOK_RATINGS_SQL),
    ("accrue_courier_totals", reports.ACCRUE_COURIER_TOTALS_SQL),
    ("top_categories", reports.TOP_CATEGORIES_SQL),
    ("cook_top_dishes", reports.COOK_TOP_DISHES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(reports, name)(spark, sf001), sf001, sql)


def test_dashboard_equals_parts(spark, sf001):
    row = reports.admin_dashboard(spark, sf001).collect()[0].asDict()
    parts = {}
    for f in ("order_kpis", "user_kpis", "revenue_kpis", "online_supply", "avg_delivery_minutes"):
        parts.update(getattr(reports, f)(spark, sf001).collect()[0].asDict())
    for k, v in parts.items():
        assert row[k] == v, k


def test_net_plus_fee_is_gross(spark, sf001):
    df = reports.cook_earnings_report(spark, sf001)
    assert df.filter("net + platform_fee != gross").count() == 0
