"""Nested item lists of orders.

An order's ``items`` array holds one element per order line whose dish still
exists, ordered by line id.  Lines are aggregated per order before they meet
the orders, so the join is one row per order.  Callers first narrow the orders
(to a page, a status, a courier) and pass only those ids in, so the
``collect_list`` runs for the orders that are shown, not for the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Element fields a view can ask for, and the joined column each comes from.
_FIELDS = {
    "line_id": "l.id",
    "dish_id": "l.dish_id",
    "name": "d.name",
    "quantity": "l.quantity",
    "price": "l.price_at_order",
    "image_url": "d.image_url",
}


def lines_with_dish(order_lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """Order lines whose dish exists, with the dish's current name and image."""
    return order_lines.alias("l").join(
        dishes.select("id", "name", "image_url").alias("d"), F.col("l.dish_id") == F.col("d.id"), "inner"
    )


def orders_with_items(order_lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """Distinct ids of orders having at least one line whose dish exists (``order_id``)."""
    lines = order_lines.select("order_id", "dish_id")
    return lines.join(dishes.select(F.col("id").alias("dish_id")), "dish_id", "left_semi").select("order_id").distinct()


def items(
    order_lines: DataFrame,
    dishes: DataFrame,
    fields: Sequence[str],
    orders: DataFrame | None = None,
) -> DataFrame:
    """``(order_id, items)`` where items is ``array<struct<fields>>`` sorted by line id.

    ``orders``, when given, is a DataFrame with an ``id`` column; only those
    orders are built.
    """
    lines = order_lines
    if orders is not None:
        lines = lines.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    joined = lines_with_dish(lines, dishes)
    elem_fields = ["line_id", *[f for f in fields if f != "line_id"]]
    elem = F.struct(*[F.col(_FIELDS[f]).alias(f) for f in elem_fields])
    grouped = joined.groupBy(F.col("l.order_id").alias("order_id")).agg(F.sort_array(F.collect_list(elem)).alias("_items"))
    shown = F.transform("_items", lambda e: F.struct(*[e[f].alias(f) for f in fields]))
    return grouped.select("order_id", shown.alias("items"))
