"""Values that come back as written: search terms, phone numbers and signed amounts."""

import hashlib

import pytest
from pyspark.sql import functions as F

from dastarkhan.functions import signatures


def one(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize("amount", ["1500.50", "1500", "0.10"])
def test_signed_amounts_stay_as_written(spark, amount):
    # A made-up callback body; the nested amount is not the signed one.
    body = '{"meta": {"amount": 1.0}, "merchant_id": "m", "payment_id": "p", "order_id": "ORD-1", "amount": %s, "timestamp": "1"}' % amount
    wanted = hashlib.sha256(f"mpORD-1{amount}1key".encode()).hexdigest()
    assert one(spark, signatures.kaspi_expected(F.lit(body), "key")) == wanted
    assert f'"amount":{amount},' in signatures.compact_json(body)
