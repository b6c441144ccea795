"""Provider callback signatures.

Kaspi signs the concatenation of five body fields and a shared secret with
SHA-256; that runs JVM-side with ``sha2``, but for bodies with a fraction, whose digits
only a Python parser keeps.  Halyk signs the body re-serialised
as compact JSON in its original key order with HMAC-SHA256.  Spark has no
HMAC function and its JSON writers do not keep key order, so that value is
computed by a small Arrow-batched pandas UDF.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import re
from collections.abc import Mapping
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dastarkhan.functions import json as J

# Test secrets of the two payment providers.  Deployments pass their own.
KASPI_SECRET = "kx-test-7d1f0c9a4b2e"
HALYK_SECRET = "hx-test-3a9e5c1b7f20"
SECRETS = {"kaspi": KASPI_SECRET, "halyk": HALYK_SECRET}

# The Kaspi fields signed, in signing order.
KASPI_SIGNED_FIELDS = ("merchant_id", "payment_id", "order_id", "amount", "timestamp")


def _field_text(body: Column, v: Column, field: str) -> Column:
    """A body field as JavaScript would interpolate it: text as written, 'null', or 'undefined' when absent."""
    return (
        F.when(J.is_null(v, field), F.lit("null"))
        .when(J.present(v, field), F.get_json_object(body, "$." + field))
        .otherwise(F.lit("undefined"))
    )


@F.pandas_udf(T.StringType())
def _signed_fields(bodies: pd.Series) -> pd.Series:
    """The signed fields of each body in a row, numbers with the digits they were sent with."""

    def joined(text: str | None) -> str | None:
        if text is None:
            return None
        found = json.loads(text, parse_float=str)
        values = (found.get(f, "undefined") for f in KASPI_SIGNED_FIELDS)
        return "".join(value if isinstance(value, str) else json.dumps(value, separators=(",", ":")) for value in values)

    return bodies.map(joined).astype(object)


def kaspi_expected(body: Column, secret: str = KASPI_SECRET) -> Column:
    """The signature Kaspi would send with this body; NULL unless the body is a JSON object."""
    v = J.parse(body)
    fields = F.concat(*[_field_text(body, v, f) for f in KASPI_SIGNED_FIELDS])
    # Spark drops a fraction's last zeros when it parses one; only such bodies go to Python.
    fraction = J.is_object(v) & reduce(or_, [J.is_number(v, f) & ~J.is_int(v, f) for f in KASPI_SIGNED_FIELDS])
    written = _signed_fields(F.when(fraction, body))
    return F.when(J.is_object(v), F.sha2(F.concat(F.coalesce(written, fields), F.lit(secret)), 256))


def compact_json(text: str | None) -> str | None:
    """The body as compact JSON in original key order with non-ASCII kept; None unless a JSON object."""
    if text is None:
        return None
    try:
        # Fractions are marked and later unquoted, so that they stay as written.
        obj = json.loads(text, parse_float=lambda number: "\0" + number)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    compact = json.dumps(obj, separators=(",", ":"), ensure_ascii=False)
    return re.sub(r'"\\u0000([-0-9.eE+]+)"', r"\1", compact)


def hmac_sha256_hex(key: str, message: str) -> str:
    """Lower-case hex HMAC-SHA256 of ``message`` under ``key``, both UTF-8."""
    return hmac.new(key.encode("utf-8"), message.encode("utf-8"), hashlib.sha256).hexdigest()


def halyk_expected(body: Column, secret: str = HALYK_SECRET) -> Column:
    """The signature Halyk would send with this body; NULL unless the body is a JSON object."""

    @F.pandas_udf("string")
    def sign(bodies: pd.Series) -> pd.Series:
        out = []
        for text in bodies:
            compact = compact_json(text)
            out.append(None if compact is None else hmac_sha256_hex(secret, compact))
        return pd.Series(out, dtype=object)

    return sign(body)


def expected_signature(provider: Column, body: Column, secrets: Mapping[str, str] = SECRETS) -> Column:
    """The expected signature for the callback's provider; NULL for other providers."""
    halyk = F.when(provider == "halyk", body)
    return F.when(provider == "kaspi", kaspi_expected(body, secrets["kaspi"])).otherwise(halyk_expected(halyk, secrets["halyk"]))


def signature_valid(provider: Column, body: Column, signature: Column, secrets: Mapping[str, str] = SECRETS) -> Column:
    """The callback's signature equals the expected one exactly; false when either is NULL."""
    return F.coalesce(signature == expected_signature(provider, body, secrets), F.lit(False))
