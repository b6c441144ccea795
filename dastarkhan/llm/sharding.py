"""Sharding along a Hilbert curve through several metadata dimensions.

Documents that are close in all dimensions stand close on the curve. Shards are equal runs of
it, so each covers a small box, and a filter on any of the dimensions skips most shards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dastarkhan.llm.tables import shuffle_partitions, stored


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def hilbert_index(dimensions: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a point with ``bits`` bits in each dimension.

    From the highest bit down, the curve inside a cell is a mirrored or swapped copy of the whole,
    so the lower bits are turned accordingly. The Gray code's rank of the turned bits is the place.
    """
    n = len(dimensions)
    long = lambda x: F.lit(x).cast("long")

    def turn(axes: Column, i: int, bit: Column) -> Column:
        low, one = bit - 1, axes[i].bitwiseAND(bit) != 0
        differ = axes[0].bitwiseXOR(axes[i]).bitwiseAND(low)
        first = F.when(one, low).otherwise(differ)
        own = F.when(one, long(0)).otherwise(differ)
        return F.transform(axes, lambda x, k: x.bitwiseXOR(F.when(k == 0, first).when(k == i, own).otherwise(long(0))))

    def level(axes: Column, bit: Column) -> Column:
        def turned(i: int, axes: Column) -> Column:
            return _bound(axes, lambda a: turn(a, i, bit))

        return reduce(lambda a, i: turned(i, a), range(n), axes)

    def rank(gray: Column) -> Column:
        lower = F.array(*[long(1 << b) for b in range(1, bits)]) if bits > 1 else F.array().cast("array<bigint>")
        flips = F.aggregate(lower, long(0), lambda f, bit: f.bitwiseXOR(F.when(gray[n - 1].bitwiseAND(bit) != 0, bit - 1).otherwise(long(0))))
        digit = lambda x, bit: (x.bitwiseAND(bit) != 0).cast("long")
        every = F.array(*[long(1 << b) for b in reversed(range(bits))])
        return _bound(
            F.transform(gray, lambda x: x.bitwiseXOR(flips)),
            lambda axes: F.aggregate(every, long(0), lambda total, bit: reduce(lambda t, i: t * 2 + digit(axes[i], bit), range(n), total)),
        )

    axes = F.array(*[d.cast("long") for d in dimensions])
    if bits > 1:
        axes = F.aggregate(F.array(*[long(1 << b) for b in reversed(range(1, bits))]), axes, level)
    gray = lambda a: F.array(*[reduce(lambda x, y: x.bitwiseXOR(y), [a[k] for k in range(i + 1)]) for i in range(n)])
    return _bound(_bound(axes, gray), rank)


def quantised(rows: DataFrame, column: str, bits: int) -> DataFrame:
    """``rows`` with ``column`` replaced by its bin among ``2**bits`` bins of about equal row counts, in value order.

    For columns with few distinct values, such as languages, sources or size classes. NULL is the lowest value.
    """
    counts = rows.groupBy(column).agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.orderBy(F.col(column).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("n").over(Window.partitionBy())
    bins = counts.select(F.col(column).alias("value"), F.floor((upto - F.col("n") / 2) * (1 << bits) / total).alias("bin"))
    bins = stored(bins, "bins")
    return rows.join(bins, rows[column].eqNullSafe(bins["value"])).drop("value", column).withColumnRenamed("bin", column)


def shard_rows(rows: DataFrame, dimensions: list[str], ties: list[str], shards: int, bits: int = 8) -> DataFrame:
    """``rows`` dealt to ``shards`` equal runs of the Hilbert curve through the ``dimensions``.

    Adds ``shard`` and ``slot`` (from 0 in each shard). Shards differ by at most one row. Rows at one place
    of the curve stand in the order of ``ties``, so one crowded place is spread over as many shards as
    it needs. Input columns named ``shard`` or ``slot`` are replaced; an empty table stays empty.
    """
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    values = rows.select(F.struct(*names).alias("row"), *[F.col(d).alias(f"d{i}") for i, d in enumerate(dimensions)])
    for i in range(len(dimensions)):
        values = quantised(values, f"d{i}", bits)
    curve = hilbert_index([F.col(f"d{i}") for i in range(len(dimensions))], bits)
    placed = values.select("row", curve.alias("curve"))
    order = ["curve", *[F.col("row")[t] for t in ties]]
    placed = placed.repartitionByRange(shuffle_partitions(rows.sparkSession), *order).sortWithinPartitions(*order)
    in_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = stored(placed.select("row", F.spark_partition_id().alias("part"), in_part.alias("at")), "curve-order")

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("part").agg(F.count("*").alias("n"))
    starts = counts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    place = F.col("before") + F.col("at")
    out = placed.join(starts, "part").withColumn("shard", F.expr("cast((before + at) * " + str(shards) + " div total as int)"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return out.select(*[F.col("row")[c].alias(c) for c in names], "shard", (place - first).alias("slot"))
