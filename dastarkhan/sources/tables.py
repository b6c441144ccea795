"""Typed access to the marketplace tables.

Every table has a declared schema.  Reading a file casts each column to its
declared type, and a column absent from an older file takes its declared
default, so downstream jobs always see the same shape.

A ``Tables`` bundle is what every job takes.  It is built either from a folder
of Parquet files (one ``<name>.parquet`` per table) or from a mapping of
ready-made DataFrames, which is how tests hand in small hand-built tables.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared column types of the seven snapshot tables and the five journals.
SCHEMAS: dict[str, str] = {
    "app_users": (
        "id bigint, phone string, name string, role string, avatar_url string, rating decimal(3,2), "
        "is_active boolean, fcm_token string, created_at timestamp, updated_at timestamp, "
        "lat decimal(10,8), lng decimal(11,8)"
    ),
    "cook_profiles": (
        "user_id bigint, bio string, speciality string, is_online boolean, work_start string, "
        "work_end string, total_orders int, total_earned decimal(12,2)"
    ),
    "courier_profiles": (
        "user_id bigint, is_online boolean, total_deliveries int, total_earned decimal(12,2), "
        "vehicle_type string, updated_at timestamp"
    ),
    "dishes": (
        "id bigint, cook_id bigint, name string, description string, price decimal(10,2), "
        "category string, cook_time_minutes int, image_url string, is_available boolean, "
        "total_ordered int, created_at timestamp, updated_at timestamp"
    ),
    "food_orders": (
        "id bigint, client_id bigint, cook_id bigint, courier_id bigint, status string, "
        "total_price decimal(10,2), delivery_address string, delivery_lat decimal(10,8), "
        "delivery_lng decimal(11,8), comment string, rating smallint, rating_comment string, "
        "estimated_time int, created_at timestamp, updated_at timestamp, delivery_fee decimal(10,2), "
        "delivered_at timestamp, proof_photo_url string, payment_method string, "
        "payment_status string, payment_id bigint"
    ),
    "order_lines": "id bigint, order_id bigint, dish_id bigint, quantity int, price_at_order decimal(10,2)",
    "payments": (
        "id bigint, order_id bigint, provider string, provider_id string, invoice_id string, "
        "amount decimal(12,2), currency string, status string, payment_url string, qr_code string, "
        "raw_response string, paid_at timestamp, refunded_at timestamp, expires_at timestamp, "
        "created_at timestamp, updated_at timestamp"
    ),
    "api_requests": (
        "request_id bigint, received_at timestamp, client_key string, actor_id bigint, "
        "actor_role string, method string, route string, target_id bigint, query string, body string"
    ),
    "payment_callbacks": (
        "callback_id bigint, received_at timestamp, provider string, body string, signature string"
    ),
    "courier_pings": (
        "ping_id bigint, courier_id bigint, lat double, lng double, ts timestamp, "
        "received_at timestamp, channel string"
    ),
    "order_events": "event_id bigint, ts timestamp, routing_key string, body string",
    "otp_events": "seq bigint, ts timestamp, phone string, kind string, code_digest string",
    "sent_codes": "seq bigint, ts timestamp, phone string, code_digest string",
}

SNAPSHOT_TABLES = (
    "app_users",
    "cook_profiles",
    "courier_profiles",
    "dishes",
    "food_orders",
    "order_lines",
    "payments",
)

# Declared defaults of columns that were added to the schema later; older files
# lack them.  Columns not listed here default to NULL.
DEFAULTS: dict[str, dict[str, object]] = {
    "food_orders": {
        "delivery_fee": 0,
        "delivered_at": None,
        "proof_photo_url": None,
        "payment_id": None,
        "payment_method": "cash",
        "payment_status": "pending",
    },
    "app_users": {"lat": None, "lng": None},
}


def struct_type(name: str) -> T.StructType:
    """The declared schema of a table as a StructType."""
    return T._parse_datatype_string(SCHEMAS[name])


def _sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the declared schema of ``name``; absent columns take their default.

    Built as one ``selectExpr`` so a wide table costs one call to the JVM.
    """
    present = {c.lower(): c for c in df.columns}
    exprs: list[str] = []
    for field in struct_type(name).fields:
        if field.name.lower() in present:
            src = "`" + present[field.name.lower()].replace("`", "``") + "`"
        else:
            src = _sql_literal(DEFAULTS.get(name, {}).get(field.name))
        exprs.append(f"CAST({src} AS {field.dataType.simpleString()}) AS `{field.name}`")
    return df.selectExpr(*exprs)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of part files) with its declared types."""
    raw = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    return conform(raw, name) if name in SCHEMAS else raw


class Tables:
    """A lazily read bundle of named tables.

    ``Tables(spark, "/data/snapshot")`` reads Parquet on first use;
    ``Tables(spark, {"food_orders": df, ...})`` wraps DataFrames, conformed to the
    declared schemas.  ``with_tables`` returns a bundle with some tables replaced,
    which is how a job hands its new snapshot to the next one.
    """

    def __init__(self, spark: SparkSession, source: str | Mapping[str, DataFrame]):
        self.spark = spark
        self._root: str | None = None
        self._frames: dict[str, DataFrame] = {}
        if isinstance(source, str):
            self._root = source
        else:
            for name, df in source.items():
                self._frames[name] = conform(df, name) if name in SCHEMAS else df

    @property
    def root(self) -> str | None:
        return self._root

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._root is None:
                if name in SCHEMAS:
                    self._frames[name] = self.spark.createDataFrame([], struct_type(name))
                else:
                    raise KeyError(name)
            else:
                self._frames[name] = read_table(self.spark, self._root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def with_tables(self, **frames: DataFrame) -> Tables:
        out = Tables(self.spark, {})
        out._root = self._root
        out._frames = dict(self._frames)
        out._frames.update(frames)
        return out


def tables(spark: SparkSession, source: str | Mapping[str, DataFrame] | Tables) -> Tables:
    """Accept a folder, a mapping of DataFrames or an existing bundle."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, source)
