"""The code check against a plain replay of the rules."""

import datetime as dt
import hashlib
import json
import os
import random
import re

import pytest

from dastarkhan.plans import sign_in_codes
from dastarkhan.sources.tables import Tables, tables

T0 = dt.datetime(2024, 3, 26, 10, 0, 0)
REQUESTS = (
    "request_id long, received_at timestamp, client_key string, actor_id long, actor_role string, method string, "
    "route string, target_id long, query string, body string"
)


def normal(phone):
    digits = re.sub("[^0-9]", "", phone)
    return "+" + ("7" + digits[1:] if len(digits) == 11 and digits[0] == "8" else digits)


def replay(requests, sent):
    """Every request's number and verdict, one event after another."""
    events = [(s["ts"], 0, s["seq"], s) for s in sent]
    events += [(r["received_at"], 1, r["request_id"], r) for r in requests if r["method"] == "POST" and r["route"] in (sign_in_codes.SIGN_IN, sign_in_codes.CHANGE_PHONE)]
    codes, out = {}, {}
    for ts, kind, number, e in sorted(events, key=lambda x: x[:3]):
        if kind == 0:
            codes[normal(e["phone"])] = [ts, e["code_digest"], 0]
            continue
        try:
            body = json.loads(e["body"])
        except ValueError:
            body = None
        body = body if isinstance(body, dict) else {}
        phone, code = body.get("phone"), body.get("code")
        valid = isinstance(phone, str) and isinstance(code, str) and len(code) == 6 and 11 <= len(normal(phone)) <= 16
        sign_in = e["route"] == sign_in_codes.SIGN_IN
        if not valid or (sign_in and body.get("role") == "admin") or (not sign_in and e["actor_id"] is None):
            out[number] = (None, "invalid")
            continue
        phone = normal(phone)
        known = codes.get(phone)
        if not known or ts >= known[0] + dt.timedelta(seconds=600):
            out[number] = (phone, "expired")
            continue
        known[2] += 1
        if known[2] > 3:
            verdict = "too_many"
        else:
            verdict = "ok" if hashlib.sha256(code.encode()).hexdigest() == known[1] else "wrong"
        if verdict != "wrong":
            del codes[phone]
        out[number] = (phone, verdict)
    return out


def verdicts(spark, source):
    return {r.request_id: (r.phone, r.verdict) for r in sign_in_codes.check_sign_in_codes(spark, source).collect()}


def test_random_requests_match_the_replay(spark):
    # Made-up numbers and codes; times are whole minutes, so many events fall on one instant or a code's last one.
    rng = random.Random(6)
    phones, codes = ["+77010000001", "87010000001", "+7 701 000 00 02", "77010000003"], ["111111", "222222"]
    sent = [{"seq": i, "ts": T0 + dt.timedelta(minutes=rng.randint(0, 90)), "phone": rng.choice(phones), "code_digest": hashlib.sha256(rng.choice(codes).encode()).hexdigest()} for i in range(40)]
    sent.append({"seq": 99, "ts": T0, "phone": "12", "code_digest": "x"})
    bodies = [lambda: json.dumps({"phone": rng.choice(phones), "code": rng.choice(codes)})] * 12
    bodies += [lambda: "{", lambda: "[]", lambda: '{"phone": 77010000001, "code": "111111"}', lambda: '{"phone": "+77010000001", "code": "1"}', lambda: '{"phone": "+77010000001", "code": "111111", "role": "admin"}']
    rows = []
    for i in range(400):
        route = rng.choice([sign_in_codes.SIGN_IN, sign_in_codes.CHANGE_PHONE, "/api/orders"])
        rows.append((i, T0 + dt.timedelta(minutes=rng.randint(0, 100)), "x", rng.choice([1, 2, None]), None, "POST", route, None, None, rng.choice(bodies)()))
    requests = spark.createDataFrame(rows, REQUESTS)
    source = Tables(spark, {"api_requests": requests, "sent_codes": spark.createDataFrame([tuple(s.values()) for s in sent], "seq long, ts timestamp, phone string, code_digest string")})
    found = verdicts(spark, source)
    assert found == replay([r.asDict() for r in requests.collect()], sent)
    assert {v for _, v in found.values()} == {"ok", "wrong", "too_many", "expired", "invalid"}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables_match_the_replay(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip("no such folder")
    t = tables(spark, path)
    sent = [r.asDict() for r in t.sent_codes.collect()]
    requests = [r.asDict() for r in t.api_requests.filter("route like '/api/auth/sms/%'").collect()]
    assert verdicts(spark, path) == replay(requests, sent)
