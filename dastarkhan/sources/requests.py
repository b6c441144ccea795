"""Commands taken from the API request journal.

Each write the application accepts over HTTP becomes one row of a command
table: the journal row (who, when, which target) plus its body parsed once
into a VARIANT ``v``.  Jobs apply commands in ``(received_at, request_id)``
order, which is the journal's arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dastarkhan.functions.json import parse

ORDER = ("received_at", "request_id")


def commands(api_requests: DataFrame, method: str, route: str | tuple[str, ...]) -> DataFrame:
    """Journal rows of one route (or several), with the parsed body as ``v``."""
    routes = (route,) if isinstance(route, str) else tuple(route)
    rows = api_requests.filter((F.col("method") == method) & F.col("route").isin(*routes))
    return rows.withColumn("v", parse("body"))


def is_role(role: str):
    """The caller's role is ``role`` (false when the request is anonymous)."""
    return F.coalesce(F.col("actor_role") == role, F.lit(False))


def query_param(query_col: str, name: str):
    """Value of ``name`` in a raw query string ``a=1&b=2`` (literal, not URL-decoded); NULL when absent."""
    pairs = F.split(F.coalesce(F.col(query_col), F.lit("")), "&")
    hit = F.filter(pairs, lambda p: F.split(p, "=").getItem(0) == name)
    first = F.try_element_at(hit, F.lit(1))
    return F.try_element_at(F.split(first, "=", 2), F.lit(2))
