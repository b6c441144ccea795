import datetime as dt
import hashlib
import json

from dastarkhan.plans import signups
from dastarkhan.sources.tables import Tables

T0 = dt.datetime(2024, 3, 26, 10, 0, 0)


def _req(rid, minutes, route, body, actor=None, role=None):
    return (rid, T0 + dt.timedelta(minutes=minutes), "198.51.100.1", actor, role, "POST", route, None, None, json.dumps(body))


def _tables(spark):
    # Made-up accounts, numbers and one-time codes for the test.
    users = spark.createDataFrame(
        [(1, "+77010000001", "Old", "client", True), (2, "+77010000002", "Blocked", "client", False)],
        "id long, phone string, name string, role string, is_active boolean",
    )
    reqs = [
        _req(10, 0, "/api/auth/register", {"phone": "87010000009", "name": "New", "role": "cook"}),
        _req(11, 1, "/api/auth/register", {"phone": "+77010000009", "name": "Again", "role": "client"}),
        _req(12, 2, "/api/auth/register", {"phone": "+77010000001", "name": "Dup", "role": "client"}),
        _req(13, 3, "/api/auth/sms/verify", {"phone": "+77010000002", "name": "B", "role": "client", "code": "111111"}),
        _req(14, 4, "/api/auth/sms/verify", {"phone": "+77010000005", "name": "Sms", "role": "courier", "code": "222222"}),
        _req(15, 5, "/api/auth/sms/verify", {"phone": "+77010000006", "name": "Bad", "role": "client", "code": "999999"}),
        _req(16, 6, "/api/auth/register", {"phone": "12", "name": "x", "role": "client"}),
        _req(17, 10, "/api/auth/sms/verify", {"phone": "+77010000001", "code": "777777"}),
        _req(18, 10, "/api/auth/sms/verify", {"phone": "+77010000008", "code": "888888"}),
        _req(20, 7, "/api/auth/sms/change-phone", {"phone": "+77010000007", "code": "333333"}, actor=1, role="client"),
        _req(21, 8, "/api/auth/sms/change-phone", {"phone": "+77010000007", "code": "333333"}, actor=2, role="client"),
        _req(22, 9, "/api/auth/sms/change-phone", {"phone": "+77010000002", "code": "444444"}, actor=1, role="client"),
    ]
    api = spark.createDataFrame(
        reqs,
        "request_id long, received_at timestamp, client_key string, actor_id long, actor_role string, method string, "
        "route string, target_id long, query string, body string",
    )
    d = lambda code: hashlib.sha256(code.encode()).hexdigest()
    sent = [
        (1, T0 + dt.timedelta(minutes=2), "+77010000002", d("111111")),
        (2, T0 + dt.timedelta(minutes=3), "87010000005", d("222222")),
        (3, T0 + dt.timedelta(minutes=4), "+77010000006", d("555555")),
        (4, T0 + dt.timedelta(minutes=6), "+77010000007", d("333333")),
        (5, T0 + dt.timedelta(minutes=8), "+77010000002", d("444444")),
        (6, T0 + dt.timedelta(minutes=9), "+77010000001", d("777777")),
        (7, T0 + dt.timedelta(minutes=9), "+77010000008", d("888888")),
    ]
    sent = spark.createDataFrame(sent, "seq long, ts timestamp, phone string, code_digest string")
    return Tables(spark, {"app_users": users, "api_requests": api, "sent_codes": sent})


def test_register_users(spark):
    got = {r.request_id: (r.outcome, r.user_id) for r in signups.register_users(spark, _tables(spark)).collect()}
    assert got[10] == ("created", signups.NEW_ID_BASE + 10)
    assert got[11] == ("conflict", signups.NEW_ID_BASE + 10)
    assert got[12] == ("conflict", 1)
    assert got[13] == ("blocked", 2)
    assert got[14] == ("created", signups.NEW_ID_BASE + 14)
    assert got[15][0] == "unverified"
    assert got[16][0] == "invalid"
    assert got[17] == ("login", 1)  # a known number needs no name or role
    assert got[18] == ("invalid", None)
    users, cooks, couriers = signups.new_accounts(spark, _tables(spark))
    assert {r.id for r in cooks.select("user_id").withColumnRenamed("user_id", "id").collect()} == {signups.NEW_ID_BASE + 10}
    assert {r.user_id for r in couriers.collect()} == {signups.NEW_ID_BASE + 14}
    assert users.count() == 2


def test_change_phones(spark):
    got = {r.request_id: (r.accepted, r.reason) for r in signups.change_phones(spark, _tables(spark)).collect()}
    assert got[20] == (True, None)
    assert got[21] == (False, "unverified")  # the code was used up by the first change
    assert got[22] == (False, "number_taken")
    after = {r.id: r.phone for r in signups.users_after_phone_changes(spark, _tables(spark)).collect()}
    assert after[1] == "+77010000007"
