import os

from pyspark.sql import functions as F

from dastarkhan.plans import lifecycle, snapshots
from dastarkhan.sources.tables import Tables


def test_snapshot_outputs_keep_rows_and_apply_changes(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    n_orders = t.food_orders.count()
    orders, events = snapshots.orders_after_claims(spark, t)
    assert orders.count() == n_orders
    won = {r.order_id: r.courier_id for r in lifecycle.resolve_claims(spark, t).filter("accepted").collect()}
    after = {r.id: (r.status, r.courier_id) for r in orders.filter(F.col("id").isin(list(won) or [-1])).collect()}
    assert after == {k: ("picked_up", v) for k, v in won.items()}
    assert events.count() == len(won)

    orders, deliveries = snapshots.orders_after_deliveries(spark, t)
    assert orders.count() == n_orders
    delivered = lifecycle.complete_deliveries(spark, t).filter("accepted").count()
    assert deliveries.count() == delivered
    assert snapshots.profiles_after_deliveries(spark, t).count() == t.courier_profiles.count()

    assert snapshots.orders_after_cancellations(spark, t).count() == n_orders
    orders, users = snapshots.orders_after_ratings(spark, t)
    assert orders.count() == n_orders and users.count() == t.app_users.count()
    assert snapshots.orders_after_status_replay(spark, t).count() == n_orders
    assert snapshots.dishes_after_deletions(spark, t).count() <= t.dishes.count()
    users, prof = snapshots.accounts_after_cook_edits(spark, t)
    assert users.count() == t.app_users.count() and prof.count() == t.cook_profiles.count()
    cooks, couriers, cleared = snapshots.profiles_after_online_switches(spark, t)
    assert cooks.count() == t.cook_profiles.count() and couriers.count() >= t.courier_profiles.count()
    assert snapshots.users_after_push_tokens(spark, t).count() == t.app_users.count()
    pays, orders = snapshots.after_reconciliation(spark, t)
    assert pays.count() == t.payments.count() and orders.count() == n_orders
    pays, orders = snapshots.after_refunds(spark, t)
    assert pays.count() == t.payments.count()

    target = snapshots.publish({"food_orders": orders}, str(tmp_path), "7")
    snapshots.publish({"food_orders": orders}, str(tmp_path), "7")
    assert Tables(spark, target).food_orders.count() == n_orders
    assert os.path.isdir(target)
