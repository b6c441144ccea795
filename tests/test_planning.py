"""Retention, forecasts and the merge of duplicate accounts."""

import datetime as dt

import pytest

from dastarkhan.plans import duplicate_accounts


def test_merged_accounts_leave_no_trace(spark):
    # Made-up accounts: 1 and 2 share a number, 3 and 4 share one but differ in role.
    users = [(1, "+77010000001", "cook"), (2, "8 701 000 00 01", "cook"), (3, "+77010000003", "cook"), (4, "87010000003", "client"), (5, "12", "client")]
    source = {
        "app_users": spark.createDataFrame(users, "id long, phone string, role string"),
        "cook_profiles": spark.createDataFrame([(2, "second"), (3, "third")], "user_id long, bio string"),
        "dishes": spark.createDataFrame([(1, 2), (2, 3)], "id long, cook_id long"),
        "food_orders": spark.createDataFrame([(1, 4, 2, None), (2, 2, 2, 1)], "id long, client_id long, cook_id long, courier_id long"),
    }
    after = duplicate_accounts.tables_after_merge(spark, source)
    assert {r.id for r in after["app_users"].collect()} == {1, 3, 4, 5}
    assert {(r.user_id, r.bio) for r in after["cook_profiles"].collect()} == {(1, "second"), (3, "third")}
    assert {(r.id, r.cook_id) for r in after["dishes"].collect()} == {(1, 1), (2, 3)}
    assert {(r.id, r.client_id, r.cook_id, r.courier_id) for r in after["food_orders"].collect()} == {(1, 4, 1, None), (2, 1, 1, 1)}
    assert {r.id for r in duplicate_accounts.accounts_to_review(spark, source).collect()} == {3, 4}
    again = duplicate_accounts.merge_duplicate_accounts(spark, after)
    assert again.filter("outcome <> 'review'").count() == 0
