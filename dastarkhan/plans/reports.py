"""Operations reports: dashboard figures, analytics by period, cook and courier statistics.

Every report takes the instant it is taken at (``as_of``) instead of reading
the clock, and every per-cook or per-courier report keeps the people with no
orders (a left join from the user dimension, counts and sums coalesced to 0).

All aggregates are plain ``groupBy``/``agg`` so Spark combines partial
aggregates map-side before the shuffle; the hot cook (a tenth of the orders)
becomes one partial row per map task.  Filters on ``status`` and
``created_at`` are written as plain comparisons so they reach the Parquet
scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dastarkhan.functions.numeric import round_decimal_mean, round_ratio
from dastarkhan.functions.time import (
    AS_OF,
    bucket_unit,
    day_bounds,
    lookback_start,
    micros_between,
    minus_days,
    month_bounds,
    ts_lit,
)
from dastarkhan.operators.paging import page, page_per_key
from dastarkhan.sources.tables import tables

ACTIVE_STATUSES = ("pending", "confirmed", "cooking", "ready", "picked_up")
COOK_ACTIVE_STATUSES = ("pending", "confirmed", "cooking", "ready")
PLATFORM_FEE = Decimal("0.15")
COOK_SHARE = Decimal("0.85")


def _zero_money() -> Column:
    return F.lit(0).cast("decimal(20,2)")


def beside(frames: Sequence[DataFrame]) -> DataFrame:
    """Put one-row aggregates side by side.

    Each input is an ungrouped aggregate, which has exactly one row, so the
    product is one row; each side is broadcast.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.crossJoin(F.broadcast(f))
    return out


def _delivered() -> Column:
    return F.col("status") == "delivered"


def _money_sum(cond: Column, col: str = "total_price") -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(col))), _zero_money()).cast("decimal(20,2)")


def _order_kpi_columns(as_of) -> list[Column]:
    d0, d1 = day_bounds(as_of)
    c, s = F.col("created_at"), F.col("status")
    today = (c >= d0) & (c < d1)
    return [
        F.count_if(today).alias("today_total"),
        F.count_if(today & (s == "delivered")).alias("today_delivered"),
        F.count_if(today & (s == "cancelled")).alias("today_cancelled"),
        F.count_if(c >= minus_days(as_of, 7)).alias("week_total"),
        F.count_if(c >= minus_days(as_of, 30)).alias("month_total"),
        F.count_if(s.isin(*ACTIVE_STATUSES)).alias("active_now"),
    ]


def _revenue_columns(as_of) -> list[Column]:
    d0, d1 = day_bounds(as_of)
    c = F.col("created_at")
    delivered = _delivered()
    return [
        _money_sum(delivered & (c >= d0) & (c < d1)).alias("revenue_today"),
        _money_sum(delivered & (c >= minus_days(as_of, 7))).alias("revenue_week"),
        _money_sum(delivered & (c >= minus_days(as_of, 30))).alias("revenue_month"),
        round_decimal_mean(
            F.sum(F.when(delivered, F.col("total_price"))), F.count_if(delivered), 2, 2, "decimal(12,2)"
        ).alias("avg_order"),
    ]


def _avg_delivery_column(as_of) -> Column:
    d0, d1 = day_bounds(as_of)
    c = F.col("created_at")
    cond = _delivered() & (c >= d0) & (c < d1) & F.col("delivered_at").isNotNull()
    micros = F.when(cond, micros_between(F.col("delivered_at"), c).cast("decimal(20,0)"))
    return round_ratio(F.sum(micros), F.count(micros) * F.lit(60_000_000), 0, "bigint").alias("avg_delivery_minutes")


def order_kpis(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    """Order counts for today, the trailing 7 and 30 days, and orders in progress now."""
    return tables(spark, source).food_orders.agg(*_order_kpi_columns(as_of))


ORDER_KPIS_SQL = """
SELECT
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-03-26 00:00:00+00') AS today_total,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-03-26 00:00:00+00' AND status = 'delivered') AS today_delivered,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-03-26 00:00:00+00' AND status = 'cancelled') AS today_cancelled,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-03-18 18:00:00+00') AS week_total,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-02-24 18:00:00+00') AS month_total,
  count(*) FILTER (WHERE status IN ('pending','confirmed','cooking','ready','picked_up')) AS active_now
FROM food_orders
"""


def user_kpis(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    """Active users by role and active users who signed up today."""
    d0, d1 = day_bounds(as_of)
    users = tables(spark, source).app_users.filter(F.col("is_active"))
    r, c = F.col("role"), F.col("created_at")
    return users.agg(
        F.count_if(r == "client").alias("clients"),
        F.count_if(r == "cook").alias("cooks"),
        F.count_if(r == "courier").alias("couriers"),
        F.count_if((c >= d0) & (c < d1)).alias("new_today"),
    )


USER_KPIS_SQL = """
SELECT
  count(*) FILTER (WHERE role = 'client') AS clients,
  count(*) FILTER (WHERE role = 'cook') AS cooks,
  count(*) FILTER (WHERE role = 'courier') AS couriers,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-03-26 00:00:00+00') AS new_today
FROM app_users WHERE is_active
"""


def revenue_kpis(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    """Delivered revenue today, over 7 and 30 days, and the all-time mean delivered order."""
    return tables(spark, source).food_orders.agg(*_revenue_columns(as_of))


REVENUE_KPIS_SQL = """
SELECT
  CAST(coalesce(sum(total_price) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-03-26 00:00:00+00'), 0) AS DECIMAL(20,2)) AS revenue_today,
  CAST(coalesce(sum(total_price) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-03-18 18:00:00+00'), 0) AS DECIMAL(20,2)) AS revenue_week,
  CAST(coalesce(sum(total_price) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-02-24 18:00:00+00'), 0) AS DECIMAL(20,2)) AS revenue_month,
  CAST(((CAST(sum(total_price) * 100 AS HUGEINT) * 2 + count(*)) // (2 * count(*))) / 100 AS DECIMAL(12,2)) AS avg_order
FROM food_orders WHERE status = 'delivered'
"""


def online_supply(spark: SparkSession, source) -> DataFrame:
    """Cooks and couriers whose profile flag says online (blocked users count)."""
    t = tables(spark, source)
    cooks = t.cook_profiles.agg(F.count_if(F.col("is_online")).alias("cooks_online"))
    couriers = t.courier_profiles.agg(F.count_if(F.col("is_online")).alias("couriers_online"))
    return beside([cooks, couriers])


ONLINE_SUPPLY_SQL = """
SELECT (SELECT count(*) FROM cook_profiles WHERE is_online) AS cooks_online,
       (SELECT count(*) FROM courier_profiles WHERE is_online) AS couriers_online
"""


def avg_delivery_minutes(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    """Mean creation-to-delivery time, in whole minutes, of delivered orders created today."""
    return tables(spark, source).food_orders.agg(_avg_delivery_column(as_of))


AVG_DELIVERY_MINUTES_SQL = """
SELECT CAST((2 * sum(CAST(epoch_us(delivered_at) - epoch_us(created_at) AS HUGEINT)) + count(*) * 60000000)
              // (2 * count(*) * 60000000) AS BIGINT) AS avg_delivery_minutes
FROM food_orders
WHERE status = 'delivered' AND delivered_at IS NOT NULL
  AND created_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-03-26 00:00:00+00'
"""


def admin_dashboard(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    """The operations dashboard as one row.

    Order counts, revenue and delivery time come from a single scan of the
    orders; user counts and online supply are one-row aggregates beside it.
    """
    t = tables(spark, source)
    orders = t.food_orders.agg(*_order_kpi_columns(as_of), *_revenue_columns(as_of), _avg_delivery_column(as_of))
    users = user_kpis(spark, t, as_of)
    supply = online_supply(spark, t)
    row = beside([orders, users, supply]).withColumn("as_of", ts_lit(as_of))
    return row.select(
        "as_of", "today_total", "today_delivered", "today_cancelled", "week_total", "month_total", "active_now",
        "revenue_today", "revenue_week", "revenue_month", "avg_order", "avg_delivery_minutes",
        "clients", "cooks", "couriers", "new_today", "cooks_online", "couriers_online",
    )


def _lookback(df: DataFrame, period: str, as_of) -> DataFrame:
    return df.filter(F.col("created_at") >= lookback_start(period, as_of))


def orders_by_period(spark: SparkSession, source, period: str = "3m", as_of=AS_OF) -> DataFrame:
    """Orders, deliveries, cancellations and delivered revenue per day, week or month bucket."""
    o = _lookback(tables(spark, source).food_orders, period, as_of)
    s = F.col("status")
    return (
        o.groupBy(F.date_trunc(bucket_unit(period), "created_at").alias("bucket"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(s == "delivered").alias("delivered"),
            F.count_if(s == "cancelled").alias("cancelled"),
            _money_sum(s == "delivered").alias("revenue"),
        )
    )


ORDERS_BY_PERIOD_SQL = """
SELECT date_trunc('week', created_at AT TIME ZONE 'UTC') AS bucket,
       count(*) AS orders,
       count(*) FILTER (WHERE status = 'delivered') AS delivered,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       CAST(coalesce(sum(total_price) FILTER (WHERE status = 'delivered'), 0) AS DECIMAL(20,2)) AS revenue
FROM food_orders WHERE created_at >= TIMESTAMPTZ '2023-12-26 18:00:00+00'
GROUP BY 1
"""


def orders_by_hour(spark: SparkSession, source, period: str = "3m", as_of=AS_OF) -> DataFrame:
    """Orders per UTC hour of day over the lookback; empty hours are absent."""
    o = _lookback(tables(spark, source).food_orders, period, as_of)
    return o.groupBy(F.hour("created_at").cast("int").alias("hour")).agg(F.count("*").alias("orders"))


ORDERS_BY_HOUR_SQL = """
SELECT CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS orders
FROM food_orders WHERE created_at >= TIMESTAMPTZ '2023-12-26 18:00:00+00'
GROUP BY 1
"""


def order_conversion(spark: SparkSession, source, period: str = "3m", as_of=AS_OF) -> DataFrame:
    """Share of the lookback's orders that were delivered, in percent to one place."""
    o = _lookback(tables(spark, source).food_orders, period, as_of)
    s = F.col("status")
    agg = o.agg(
        F.count("*").alias("total"),
        F.count_if(s == "delivered").alias("delivered"),
        F.count_if(s == "cancelled").alias("cancelled"),
    )
    return agg.withColumn(
        "conversion_rate", round_ratio(F.col("delivered") * 100, F.col("total"), 1, "decimal(5,1)")
    )


ORDER_CONVERSION_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE status = 'delivered') AS delivered,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       CASE WHEN count(*) > 0 THEN CAST(((2000 * count(*) FILTER (WHERE status = 'delivered') + count(*)) // (2 * count(*))) / 10 AS DECIMAL(5,1)) END AS conversion_rate
FROM food_orders WHERE created_at >= TIMESTAMPTZ '2023-12-26 18:00:00+00'
"""


def _cooks(t) -> DataFrame:
    return t.app_users.filter(F.col("role") == "cook").select(F.col("id").alias("cook_id"))


def _couriers(t) -> DataFrame:
    return t.app_users.filter(F.col("role") == "courier").select(F.col("id").alias("courier_id"))


def _rating_mean(scale: int, result_type: str) -> Column:
    r = F.col("rating")
    return round_ratio(F.sum(r), F.count(r), scale, result_type)


def cook_stats(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    """Per cook: orders and delivered gross for today, week and month, active orders, rating summary."""
    t = tables(spark, source)
    d0, d1 = day_bounds(as_of)
    c, s = F.col("created_at"), F.col("status")
    windows = {"today": (c >= d0) & (c < d1), "week": c >= minus_days(as_of, 7), "month": c >= minus_days(as_of, 30)}
    cols = [F.count_if(w).alias(f"{k}_orders") for k, w in windows.items()]
    cols += [_money_sum(w & (s == "delivered")).alias(f"{k}_earned") for k, w in windows.items()]
    cols += [
        F.count_if(s.isin(*COOK_ACTIVE_STATUSES)).alias("active_orders"),
        _rating_mean(2, "decimal(5,2)").alias("avg_rating"),
        F.count("rating").alias("total_reviews"),
    ]
    per_cook = t.food_orders.groupBy("cook_id").agg(*cols)
    out = _cooks(t).join(per_cook, "cook_id", "left")
    counts = [f"{k}_orders" for k in windows] + ["active_orders", "total_reviews"]
    earned = [f"{k}_earned" for k in windows]
    return out.select(
        "cook_id",
        *[F.coalesce(F.col(x), F.lit(0).cast("bigint")).alias(x) for x in counts[:3]],
        *[F.coalesce(F.col(x), _zero_money()).alias(x) for x in earned],
        F.coalesce(F.col("active_orders"), F.lit(0).cast("bigint")).alias("active_orders"),
        "avg_rating",
        F.coalesce(F.col("total_reviews"), F.lit(0).cast("bigint")).alias("total_reviews"),
    )


COOK_STATS_SQL = """
SELECT u.id AS cook_id,
  count(o.id) FILTER (WHERE o.created_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AND o.created_at < TIMESTAMPTZ '2024-03-26 00:00:00+00') AS today_orders,
  count(o.id) FILTER (WHERE o.created_at >= TIMESTAMPTZ '2024-03-18 18:00:00+00') AS week_orders,
  count(o.id) FILTER (WHERE o.created_at >= TIMESTAMPTZ '2024-02-24 18:00:00+00') AS month_orders,
  CAST(coalesce(sum(o.total_price) FILTER (WHERE o.status = 'delivered' AND o.created_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AND o.created_at < TIMESTAMPTZ '2024-03-26 00:00:00+00'), 0) AS DECIMAL(20,2)) AS today_earned,
  CAST(coalesce(sum(o.total_price) FILTER (WHERE o.status = 'delivered' AND o.created_at >= TIMESTAMPTZ '2024-03-18 18:00:00+00'), 0) AS DECIMAL(20,2)) AS week_earned,
  CAST(coalesce(sum(o.total_price) FILTER (WHERE o.status = 'delivered' AND o.created_at >= TIMESTAMPTZ '2024-02-24 18:00:00+00'), 0) AS DECIMAL(20,2)) AS month_earned,
  count(o.id) FILTER (WHERE o.status IN ('pending','confirmed','cooking','ready')) AS active_orders,
  CASE WHEN count(o.rating) > 0 THEN CAST(((200 * sum(o.rating) + count(o.rating)) // (2 * count(o.rating))) / 100 AS DECIMAL(5,2)) END AS avg_rating,
  count(o.rating) AS total_reviews
FROM app_users u LEFT JOIN food_orders o ON o.cook_id = u.id
WHERE u.role = 'cook'
GROUP BY u.id
"""


def cook_daily_revenue(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    """Delivered orders and revenue per cook and creation date over the trailing seven days."""
    o = tables(spark, source).food_orders
    o = o.filter(_delivered() & (F.col("created_at") >= minus_days(as_of, 7)))
    return o.groupBy("cook_id", F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("orders"), F.sum("total_price").cast("decimal(20,2)").alias("revenue")
    )


COOK_DAILY_REVENUE_SQL = """
SELECT cook_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS orders,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
FROM food_orders WHERE status = 'delivered' AND created_at >= TIMESTAMPTZ '2024-03-18 18:00:00+00'
GROUP BY 1, 2
"""


def review_summary(spark: SparkSession, source) -> DataFrame:
    """Per cook: mean rating, number of ratings and counts by star level."""
    t = tables(spark, source)
    r = F.col("rating")
    per_cook = (
        t.food_orders.filter(r.isNotNull())
        .groupBy("cook_id")
        .agg(
            _rating_mean(2, "decimal(5,2)").alias("avg"),
            F.count("*").alias("total"),
            F.count_if(r == 5).alias("five"),
            F.count_if(r == 4).alias("four"),
            F.count_if(r == 3).alias("three"),
            F.count_if(r <= 2).alias("low"),
        )
    )
    out = _cooks(t).join(per_cook, "cook_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "cook_id", "avg", *[F.coalesce(F.col(c), zero).alias(c) for c in ("total", "five", "four", "three", "low")]
    )


REVIEW_SUMMARY_SQL = """
SELECT u.id AS cook_id,
  CASE WHEN count(o.rating) > 0 THEN CAST(((200 * sum(o.rating) + count(o.rating)) // (2 * count(o.rating))) / 100 AS DECIMAL(5,2)) END AS avg,
  count(o.rating) AS total,
  count(*) FILTER (WHERE o.rating = 5) AS five,
  count(*) FILTER (WHERE o.rating = 4) AS four,
  count(*) FILTER (WHERE o.rating = 3) AS three,
  count(*) FILTER (WHERE o.rating <= 2) AS low
FROM app_users u LEFT JOIN food_orders o ON o.cook_id = u.id AND o.rating IS NOT NULL
WHERE u.role = 'cook'
GROUP BY u.id
"""


def _month_filter(df: DataFrame, year: int, month: int) -> DataFrame:
    start, end = month_bounds(year, month)
    return df.filter(_delivered() & (F.col("created_at") >= start) & (F.col("created_at") < end))


def _net(gross: Column) -> Column:
    return (gross * F.lit(COOK_SHARE)).cast("decimal(24,4)")


def _fee(gross: Column) -> Column:
    return (gross * F.lit(PLATFORM_FEE)).cast("decimal(24,4)")


def cook_daily_earnings(spark: SparkSession, source, year: int = 2024, month: int = 2) -> DataFrame:
    """Per cook and day of a month: delivered orders, gross and net after the platform's 15%."""
    o = _month_filter(tables(spark, source).food_orders, year, month)
    daily = o.groupBy("cook_id", F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("orders"), F.sum("total_price").cast("decimal(20,2)").alias("gross")
    )
    return daily.withColumn("net", _net(F.col("gross")))


COOK_DAILY_EARNINGS_SQL = """
SELECT cook_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS orders,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS gross,
       CAST(sum(total_price) * 0.85 AS DECIMAL(24,4)) AS net
FROM food_orders
WHERE status = 'delivered' AND created_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'
GROUP BY 1, 2
"""


def _statement(cooks: DataFrame, per_cook: DataFrame, keys: list[str]) -> DataFrame:
    out = cooks.join(per_cook, keys, "left")
    gross = F.coalesce(F.col("gross"), _zero_money())
    return out.select(
        *keys,
        F.coalesce(F.col("orders"), F.lit(0).cast("bigint")).alias("orders"),
        gross.alias("gross"),
        _net(gross).alias("net"),
        _fee(gross).alias("platform_fee"),
    )


def cook_monthly_earnings(spark: SparkSession, source, year: int = 2024, month: int = 2) -> DataFrame:
    """Per cook for one month: delivered orders, gross, net payout and platform fee; zeros when idle."""
    t = tables(spark, source)
    o = _month_filter(t.food_orders, year, month)
    per_cook = o.groupBy("cook_id").agg(
        F.count("*").alias("orders"), F.sum("total_price").cast("decimal(20,2)").alias("gross")
    )
    out = _statement(_cooks(t), per_cook, ["cook_id"])
    period = f"{year:04d}-{month:02d}"
    return out.select("cook_id", F.lit(period).alias("period"), "orders", "gross", "net", "platform_fee")


COOK_MONTHLY_EARNINGS_SQL = """
SELECT u.id AS cook_id, '2024-02' AS period, count(o.id) AS orders,
       CAST(coalesce(sum(o.total_price), 0) AS DECIMAL(20,2)) AS gross,
       CAST(coalesce(sum(o.total_price), 0) * 0.85 AS DECIMAL(24,4)) AS net,
       CAST(coalesce(sum(o.total_price), 0) * 0.15 AS DECIMAL(24,4)) AS platform_fee
FROM app_users u
LEFT JOIN food_orders o ON o.cook_id = u.id AND o.status = 'delivered'
  AND o.created_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND o.created_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'
WHERE u.role = 'cook'
GROUP BY u.id
"""


def cook_earnings_report(spark: SparkSession, source) -> DataFrame:
    """Monthly statement per cook for every month that holds an order.

    The month list has one row per calendar month of the data, so it is small
    whatever the volume; it is broadcast to the cooks, and the delivered
    totals per (cook, month) are one partial aggregate over the orders.
    """
    t = tables(spark, source)
    month = F.date_format(F.date_trunc("month", "created_at"), "yyyy-MM")
    months = t.food_orders.filter(F.col("created_at").isNotNull()).select(month.alias("period")).distinct()
    grid = _cooks(t).crossJoin(F.broadcast(months))
    per_cook = (
        t.food_orders.filter(_delivered() & F.col("created_at").isNotNull())
        .groupBy("cook_id", month.alias("period"))
        .agg(F.count("*").alias("orders"), F.sum("total_price").cast("decimal(20,2)").alias("gross"))
    )
    return _statement(grid, per_cook, ["cook_id", "period"])


COOK_EARNINGS_REPORT_SQL = """
WITH months AS (SELECT DISTINCT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS period FROM food_orders WHERE created_at IS NOT NULL),
agg AS (SELECT cook_id, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS period, count(*) AS orders, sum(total_price) AS gross
        FROM food_orders WHERE status = 'delivered' AND created_at IS NOT NULL GROUP BY 1, 2)
SELECT u.id AS cook_id, m.period, coalesce(a.orders, 0) AS orders,
       CAST(coalesce(a.gross, 0) AS DECIMAL(20,2)) AS gross,
       CAST(coalesce(a.gross, 0) * 0.85 AS DECIMAL(24,4)) AS net,
       CAST(coalesce(a.gross, 0) * 0.15 AS DECIMAL(24,4)) AS platform_fee
FROM app_users u CROSS JOIN months m LEFT JOIN agg a ON a.cook_id = u.id AND a.period = m.period
WHERE u.role = 'cook'
"""


def write_earnings_statement(statement: DataFrame, path: str) -> None:
    """Write the statement partitioned by period; rewriting a period replaces only that period."""
    (
        statement.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(path)
    )


def courier_stats(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    """Per courier: deliveries and fee earnings by delivery time for today, week and month."""
    t = tables(spark, source)
    d0, d1 = day_bounds(as_of)
    d = F.col("delivered_at")
    windows = {"today": (d >= d0) & (d < d1), "week": d >= minus_days(as_of, 7), "month": d >= minus_days(as_of, 30)}
    delivered = t.food_orders.filter(_delivered() & F.col("courier_id").isNotNull())
    per_courier = delivered.groupBy("courier_id").agg(
        *[F.count_if(w).alias(f"{k}_deliveries") for k, w in windows.items()],
        *[_money_sum(w, "delivery_fee").alias(f"{k}_earned") for k, w in windows.items()],
        F.avg("rating").cast("double").alias("avg_rating"),
    )
    profiles = t.courier_profiles.select(
        F.col("user_id").alias("courier_id"), "total_deliveries", "total_earned", "is_online"
    )
    out = _couriers(t).join(per_courier, "courier_id", "left").join(profiles, "courier_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "courier_id",
        *[F.coalesce(F.col(f"{k}_deliveries"), zero).alias(f"{k}_deliveries") for k in windows],
        *[F.coalesce(F.col(f"{k}_earned"), _zero_money()).alias(f"{k}_earned") for k in windows],
        "avg_rating", "total_deliveries", "total_earned", "is_online",
    )


COURIER_STATS_SQL = """
WITH agg AS (
  SELECT courier_id,
    count(*) FILTER (WHERE delivered_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AND delivered_at < TIMESTAMPTZ '2024-03-26 00:00:00+00') AS today_deliveries,
    count(*) FILTER (WHERE delivered_at >= TIMESTAMPTZ '2024-03-18 18:00:00+00') AS week_deliveries,
    count(*) FILTER (WHERE delivered_at >= TIMESTAMPTZ '2024-02-24 18:00:00+00') AS month_deliveries,
    coalesce(sum(delivery_fee) FILTER (WHERE delivered_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AND delivered_at < TIMESTAMPTZ '2024-03-26 00:00:00+00'), 0) AS today_earned,
    coalesce(sum(delivery_fee) FILTER (WHERE delivered_at >= TIMESTAMPTZ '2024-03-18 18:00:00+00'), 0) AS week_earned,
    coalesce(sum(delivery_fee) FILTER (WHERE delivered_at >= TIMESTAMPTZ '2024-02-24 18:00:00+00'), 0) AS month_earned,
    avg(rating) AS avg_rating
  FROM food_orders WHERE status = 'delivered' AND courier_id IS NOT NULL GROUP BY courier_id)
SELECT u.id AS courier_id,
  coalesce(a.today_deliveries, 0) AS today_deliveries, coalesce(a.week_deliveries, 0) AS week_deliveries,
  coalesce(a.month_deliveries, 0) AS month_deliveries,
  CAST(coalesce(a.today_earned, 0) AS DECIMAL(20,2)) AS today_earned,
  CAST(coalesce(a.week_earned, 0) AS DECIMAL(20,2)) AS week_earned,
  CAST(coalesce(a.month_earned, 0) AS DECIMAL(20,2)) AS month_earned,
  CAST(a.avg_rating AS DOUBLE) AS avg_rating, p.total_deliveries, p.total_earned, p.is_online
FROM app_users u LEFT JOIN agg a ON a.courier_id = u.id LEFT JOIN courier_profiles p ON p.user_id = u.id
WHERE u.role = 'courier'
"""


def refreshed_users(spark: SparkSession, source) -> DataFrame:
    """The app_users table with each rated cook's rating recomputed from their orders."""
    t = tables(spark, source)
    fresh = (
        t.food_orders.filter(F.col("rating").isNotNull())
        .groupBy(F.col("cook_id").alias("id"))
        .agg(_rating_mean(2, "decimal(3,2)").alias("_fresh"))
    )
    users = t.app_users.join(fresh, "id", "left")
    return users.withColumn("rating", F.coalesce(F.col("_fresh"), F.col("rating"))).drop("_fresh").select(
        *t.app_users.columns
    )


def refresh_cook_ratings(spark: SparkSession, source) -> DataFrame:
    """Every user's rating after recomputing rated cooks' means; others keep theirs."""
    return refreshed_users(spark, source).select("id", "rating")


REFRESH_COOK_RATINGS_SQL = """
WITH fresh AS (
  SELECT cook_id, CAST(((200 * sum(rating) + count(rating)) // (2 * count(rating))) / 100 AS DECIMAL(3,2)) AS r
  FROM food_orders WHERE rating IS NOT NULL GROUP BY cook_id)
SELECT u.id, coalesce(f.r, u.rating) AS rating FROM app_users u LEFT JOIN fresh f ON f.cook_id = u.id
"""

ACCRUAL_START = "2024-03-18 18:00:00"
ACCRUAL_END = "2024-03-25 18:00:00"


def delivery_batch(orders: DataFrame, start=ACCRUAL_START, end=ACCRUAL_END) -> DataFrame:
    """Delivered orders with a courier, delivered in [start, end): one accrual batch."""
    d = F.col("delivered_at")
    return orders.filter(
        _delivered() & F.col("courier_id").isNotNull() & (d >= ts_lit(start)) & (d < ts_lit(end))
    ).select("id", "courier_id", "delivery_fee")


def accrue(profiles: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add a batch of deliveries ``(courier_id, delivery_fee)`` to the couriers' stored totals."""
    batch = deliveries.groupBy(F.col("courier_id").alias("user_id")).agg(
        F.count("*").alias("_n"), F.sum(F.coalesce(F.col("delivery_fee"), F.lit(0))).alias("_fee")
    )
    out = profiles.join(batch, "user_id", "left")
    return out.withColumns(
        {
            "total_deliveries": (F.col("total_deliveries") + F.coalesce(F.col("_n"), F.lit(0))).cast("int"),
            "total_earned": (F.col("total_earned") + F.coalesce(F.col("_fee"), F.lit(0))).cast("decimal(12,2)"),
        }
    ).select(*profiles.columns)


def accrue_courier_totals(spark: SparkSession, source, start=ACCRUAL_START, end=ACCRUAL_END) -> DataFrame:
    """Courier profiles after adding one week's completed deliveries to their stored totals.

    The result is computed from the input snapshot, never from a previous
    result, so publishing it again under the same batch id cannot add twice.
    """
    t = tables(spark, source)
    new_profiles = accrue(t.courier_profiles, delivery_batch(t.food_orders, start, end))
    return new_profiles.select("user_id", "total_deliveries", "total_earned")


ACCRUE_COURIER_TOTALS_SQL = """
WITH b AS (SELECT courier_id, count(*) AS n, sum(coalesce(delivery_fee, 0)) AS fee FROM food_orders
           WHERE status = 'delivered' AND courier_id IS NOT NULL
             AND delivered_at >= TIMESTAMPTZ '2024-03-18 18:00:00+00' AND delivered_at < TIMESTAMPTZ '2024-03-25 18:00:00+00'
           GROUP BY courier_id)
SELECT p.user_id, CAST(p.total_deliveries + coalesce(b.n, 0) AS INTEGER) AS total_deliveries,
       CAST(p.total_earned + coalesce(b.fee, 0) AS DECIMAL(12,2)) AS total_earned
FROM courier_profiles p LEFT JOIN b ON b.courier_id = p.user_id
"""


def _delivered_lines(t, since: Column) -> DataFrame:
    """Lines of delivered orders created at or after ``since``, joined to their (existing) dish."""
    orders = t.food_orders.filter(_delivered() & (F.col("created_at") >= since)).select(F.col("id").alias("order_id"))
    lines = t.order_lines.join(orders, "order_id", "left_semi")
    dishes = t.dishes.select(F.col("id").alias("dish_id"), "cook_id", "name", "image_url", "category")
    return lines.join(dishes, "dish_id", "inner")


def top_categories(spark: SparkSession, source, period: str = "3m", as_of=AS_OF) -> DataFrame:
    """The ten categories with the most units sold on delivered orders of the lookback."""
    t = tables(spark, source)
    lines = _delivered_lines(t, lookback_start(period, as_of))
    per_cat = lines.groupBy("category").agg(
        F.sum("quantity").cast("bigint").alias("qty"), F.count("*").alias("ordered")
    )
    return page(per_cat, [F.col("qty").desc(), F.col("category").asc_nulls_last()], 10)


TOP_CATEGORIES_SQL = """
WITH g AS (
  SELECT d.category, CAST(sum(l.quantity) AS BIGINT) AS qty, count(*) AS ordered
  FROM order_lines l JOIN food_orders o ON o.id = l.order_id JOIN dishes d ON d.id = l.dish_id
  WHERE o.status = 'delivered' AND o.created_at >= TIMESTAMPTZ '2023-12-26 18:00:00+00'
  GROUP BY d.category)
SELECT category, qty, ordered, CAST(row_number() OVER (ORDER BY qty DESC, category ASC NULLS LAST) AS INTEGER) AS rank
FROM g QUALIFY rank <= 10
"""


def cook_top_dishes(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    """Each dish owner's five best sellers by units over 30 days of delivered orders."""
    t = tables(spark, source)
    lines = _delivered_lines(t, minus_days(as_of, 30))
    per_dish = lines.groupBy("cook_id", "dish_id", "name", "image_url").agg(
        F.sum("quantity").cast("bigint").alias("total_sold"),
        F.sum(F.col("quantity") * F.col("price_at_order")).cast("decimal(22,2)").alias("revenue"),
    )
    return page_per_key(per_dish, ["cook_id"], [F.col("total_sold").desc(), F.col("dish_id").asc()], 5)


COOK_TOP_DISHES_SQL = """
WITH g AS (
  SELECT d.cook_id, d.id AS dish_id, d.name, d.image_url, CAST(sum(l.quantity) AS BIGINT) AS total_sold,
         CAST(sum(l.quantity * l.price_at_order) AS DECIMAL(22,2)) AS revenue
  FROM order_lines l JOIN food_orders o ON o.id = l.order_id JOIN dishes d ON d.id = l.dish_id
  WHERE o.status = 'delivered' AND o.created_at >= TIMESTAMPTZ '2024-02-24 18:00:00+00'
  GROUP BY d.cook_id, d.id, d.name, d.image_url)
SELECT *, CAST(row_number() OVER (PARTITION BY cook_id ORDER BY total_sold DESC, dish_id) AS INTEGER) AS rank
FROM g QUALIFY rank <= 5
"""
