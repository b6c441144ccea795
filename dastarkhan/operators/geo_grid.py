"""Spatial joins on a latitude/longitude grid, without comparing every point with every candidate.

Level ``L`` cuts the sphere into square cells of ``360 / 2**L`` degrees.
Candidates fall in one cell per level; a search point expands into the cells
that can hold anything within a given distance (its *cover*), and the two meet
on an equi-join of cell ids, followed by the exact distance test.

* ``within`` -- all candidates within a fixed radius of each point.
* ``nearest`` -- the ``k`` nearest candidates of each point, with or without a radius.
  Each point belongs to the finest cell around it that holds ``k`` candidates, its
  *tile*; the k-th candidate is then no farther than the tile is wide. The candidates within
  that distance of a tile are listed once for all its points, so no pairs are shuffled but those
  of the result, and work per point stays proportional to the local density.

Covers handle the poles (a cap holding a pole takes every column) and the
antimeridian (columns wrap).  Distances depend only on the unit vector of a
position, so coordinates outside the usual ranges are folded onto the sphere
before covering, and the exact test still uses the values as given.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dastarkhan.functions.geo import EARTH_RADIUS_KM
from dastarkhan.operators.paging import page_per_key

MAX_LEVEL = 13  # finest radius-search level: cells of about 0.044 degrees (4.9 km of latitude)
NEAREST_MAX_LEVEL = 20  # finest nearest-search level: cells of about 0.00034 degrees (38 m)
LISTED = 4096  # candidates of one cell in one list; crowded cells are spread over several lists
ROUNDING_KM = 1e-3  # more than any distance formula errs by


def _lvl(level) -> Column:
    return level if isinstance(level, Column) else F.lit(level)


def cell_size(level) -> Column:
    """Cell edge in degrees at ``level`` (an int or an integer column)."""
    return F.lit(360.0) / F.pow(F.lit(2.0), _lvl(level))


def n_cols(level) -> Column:
    """Number of cell columns around the globe at ``level``."""
    return F.pow(F.lit(2.0), _lvl(level)).cast("int")


def n_rows(level) -> Column:
    """Number of cell rows from pole to pole at ``level``."""
    return F.greatest(F.lit(1), F.pow(F.lit(2.0), _lvl(level) - 1).cast("int"))


def canonical(lat: Column, lng: Column) -> tuple[Column, Column]:
    """The position on the sphere with the same unit vector, as (lat in [-90, 90], lng in [-180, 180])."""
    p, l = F.radians(lat.cast("double")), F.radians(lng.cast("double"))
    return F.degrees(F.asin(F.sin(p))), F.degrees(F.atan2(F.cos(p) * F.sin(l), F.cos(p) * F.cos(l)))


def _row(lat: Column, level) -> Column:
    r = F.floor((lat + 90.0) / cell_size(level)).cast("int")
    return F.least(F.greatest(r, F.lit(0)), n_rows(level) - 1)


def _col(lng: Column, level) -> Column:
    return F.pmod(F.floor((lng + 180.0) / cell_size(level)).cast("int"), n_cols(level))


def cell(lat: Column, lng: Column, level) -> tuple[Column, Column]:
    """(row, col) of the level's cell holding a position."""
    clat, clng = canonical(lat, lng)
    return _row(clat, level), _col(clng, level)


def cover(lat: Column, lng: Column, radius_km: Column, level) -> Column:
    """``array<struct<row,col>>`` of the level's cells that intersect the cap of ``radius_km`` around the point."""
    clat, clng = canonical(lat, lng)
    d = cell_size(level)
    ang = radius_km / F.lit(EARTH_RADIUS_KM)
    dlat = F.degrees(ang) + 1e-9
    lo, hi = clat - dlat, clat + dlat
    rows = F.sequence(_row(F.greatest(lo, F.lit(-90.0)), level), _row(F.least(hi, F.lit(90.0)), level))
    polar = (hi >= 90.0) | (lo <= -90.0) | (ang >= F.lit(math.pi / 2))
    ratio = F.sin(ang) / F.cos(F.radians(clat))
    dlng = F.when(ratio >= 1.0, F.lit(180.0)).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + 1e-9)
    c0 = F.floor((clng - dlng + 180.0) / d).cast("int")
    c1 = F.floor((clng + dlng + 180.0) / d).cast("int")
    ncols = n_cols(level)
    every = polar | (dlng >= 180.0) | (c1 - c0 + 1 >= ncols)
    cols = F.when(every, F.sequence(F.lit(0), ncols - 1)).otherwise(
        F.transform(F.sequence(c0, c1), lambda c: F.pmod(c, ncols))
    )
    grid = F.flatten(F.transform(rows, lambda r: F.transform(cols, lambda c: F.struct(r.alias("row"), c.alias("col")))))
    return F.array_distinct(grid)


def within(
    points: DataFrame,
    candidates: DataFrame,
    radius_km: float,
    distance: Callable[[Column, Column, Column, Column], Column],
    level: int | None = None,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Pairs (point, candidate) with ``distance <= radius_km``, as ``distance_km``.

    ``points`` carry ``point_id, p_lat, p_lng``; ``candidates`` carry ``c_lat, c_lng``.
    Extra equi-join ``keys`` (present on both sides) restrict the pairs further.
    """
    if level is None:
        level = max(0, min(MAX_LEVEL, int(math.floor(math.log2(360.0 / math.degrees(radius_km / EARTH_RADIUS_KM))))))
    cells = F.explode(cover(F.col("p_lat"), F.col("p_lng"), F.lit(radius_km), level)).alias("_cell")
    p = points.repartition(_parallelism(points), "point_id").select("*", cells).select("*", F.col("_cell.row").alias("_row"), F.col("_cell.col").alias("_col")).drop("_cell")
    r, c = cell(F.col("c_lat"), F.col("c_lng"), level)
    cand = candidates.filter(F.col("c_lat").isNotNull() & F.col("c_lng").isNotNull()).withColumns({"_row": r, "_col": c})
    pairs = p.join(cand, [*keys, "_row", "_col"], "inner").drop("_row", "_col")
    pairs = pairs.withColumn("distance_km", distance(F.col("p_lat"), F.col("p_lng"), F.col("c_lat"), F.col("c_lng")))
    return pairs.filter(F.col("distance_km") <= radius_km)


def _parallelism(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _around(fine: Column, level: Column) -> Column:
    """Row or column of the ``level``'s cell around a cell of the finest level."""
    return F.call_function("shiftright", fine, F.lit(NEAREST_MAX_LEVEL) - level)


def _unit_vector(lat: Column, lng: Column) -> list[Column]:
    p, l = F.radians(lat.cast("double")), F.radians(lng.cast("double"))
    return [(F.cos(p) * F.cos(l)).alias("_x"), (F.cos(p) * F.sin(l)).alias("_y"), F.sin(p).alias("_z")]


def _closest(listed: Column, k: int) -> Column:
    """Of the listed candidates, the ``k`` closest to the point and all that rounding cannot tell from the last of them."""

    def chord2(c: Column) -> Column:
        x, y, z = (F.col(f"_p{a}") - c[f"_{a}"] for a in "xyz")
        return x * x + y * y + z * z

    last = F.element_at(F.sort_array(F.transform(listed, chord2)), F.least(F.lit(k), F.size(listed)))
    limit = F.pow(F.sqrt(last) + F.lit(ROUNDING_KM / EARTH_RADIUS_KM), F.lit(2.0))
    # As a lambda variable the limit is computed once, not for every candidate.
    return F.flatten(F.transform(F.array(limit), lambda most: F.filter(listed, lambda c: chord2(c) <= most)))


def _tile_reach(distance: Callable[[Column, Column, Column, Column], Column], radius_km: float | None) -> tuple[Column, Column, Column]:
    """Centre of the tile ``L, _row, _col``, and how far from it a candidate can be one of the nearest of a point in the tile."""
    d, whole = cell_size(F.col("L")), F.lit(math.pi * EARTH_RADIUS_KM)
    south, west = F.col("_row") * d - 90.0, F.col("_col") * d - 180.0
    north, east = south + d, west + d
    lat, lng = south + d / 2, west + d / 2
    width = F.greatest(distance(south, west, north, east), distance(south, west, south, east), distance(north, west, north, east))
    bound = width * 1.000001 if radius_km is None else F.least(width * 1.000001, F.lit(radius_km))
    reach = bound + F.greatest(distance(lat, lng, south, west), distance(lat, lng, north, west)) * 1.000001 + ROUNDING_KM
    return lat, lng, F.when(d >= 30.0, whole).otherwise(F.least(reach, whole))


def nearest(
    points: DataFrame,
    candidates: DataFrame,
    k: int,
    distance: Callable[[Column, Column, Column, Column], Column],
    tiebreak: str,
    keys: tuple[str, ...] = (),
    radius_km: float | None = None,
) -> DataFrame:
    """For each point, the ``k`` positioned candidates nearest to it (ties by ``tiebreak``), as ``distance_km, rank``.

    ``points``: ``point_id, p_lat, p_lng`` and ``keys``; ``candidates``: ``c_lat, c_lng``,
    ``tiebreak`` and ``keys``, which are never NULL.  Points with fewer than ``k`` candidates,
    within ``radius_km`` if given, get all of them.
    """
    coarsest = 0 if radius_km is None else max(0, min(NEAREST_MAX_LEVEL, math.ceil(math.log2(2 * math.pi * EARTH_RADIUS_KM / radius_km))))
    levels = F.explode(F.array(*[F.lit(level) for level in range(coarsest, NEAREST_MAX_LEVEL + 1)]))
    cell_of, fine = [*keys, "L", "_row", "_col"], [*keys, "_frow", "_fcol"]

    def in_cells(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("L", levels)
        return rows.withColumns({"_row": _around(F.col("_frow"), F.col("L")), "_col": _around(F.col("_fcol"), F.col("L"))})

    # Of candidates in one place only the first ``k`` can be among the nearest.
    placed = candidates.filter(F.col("c_lat").isNotNull() & F.col("c_lng").isNotNull())
    placed = page_per_key(placed, [*keys, "c_lat", "c_lng"], [F.col(tiebreak).asc()], k, rank="_copy").drop("_copy")
    row, col = cell(F.col("c_lat"), F.col("c_lng"), NEAREST_MAX_LEVEL)
    located = in_cells(placed.withColumns({"_frow": row, "_fcol": col})).drop("_frow", "_fcol")
    counts = located.groupBy(*cell_of).agg(F.count("*").alias("n"))

    # The finest cell with ``k`` candidates around each point.
    row, col = cell(F.col("p_lat"), F.col("p_lng"), NEAREST_MAX_LEVEL)
    points = points.select("point_id", "p_lat", "p_lng", *keys, row.alias("_frow"), col.alias("_fcol"))
    full = counts.filter(F.col("n") >= k).select(*cell_of, F.col("L").alias("_full"))
    tile = in_cells(points.select(*fine).distinct()).join(full, cell_of, "left")
    tile = tile.groupBy(*fine).agg(F.coalesce(F.max("_full"), F.lit(coarsest)).alias("L"))
    around = {"_row": _around(F.col("_frow"), F.col("L")), "_col": _around(F.col("_fcol"), F.col("L"))}

    # What each tile's points can find.
    tiles = tile.withColumns(around).select(*cell_of).distinct()
    lat, lng, reach = _tile_reach(distance, radius_km)
    tiles = tiles.select(*keys, "L", F.struct("_row", "_col").alias("_tile"), lat.alias("_lat"), lng.alias("_lng"), reach.alias("_reach"))
    tiles = tiles.withColumn("_cell", F.explode(cover(F.col("_lat"), F.col("_lng"), F.col("_reach"), F.col("L"))))
    tiles = tiles.withColumns({"_row": F.col("_cell.row"), "_col": F.col("_cell.col")}).drop("_cell")
    found = tiles.join(counts, cell_of).join(located, cell_of).filter(
        distance(F.col("_lat"), F.col("_lng"), F.col("c_lat"), F.col("c_lng")) <= F.col("_reach")
    )
    fields = [c for c in candidates.columns if c not in keys]
    part = F.pmod(F.xxhash64(tiebreak, "c_lat", "c_lng"), F.ceil(F.col("n") / LISTED))
    lists = found.groupBy(*keys, "L", "_tile", part.alias("_part")).agg(F.collect_list(F.struct(*fields)).alias("_listed"))
    lists = lists.select(
        *keys, "L", F.col("_tile._row").alias("_row"), F.col("_tile._col").alias("_col"),
        F.transform("_listed", lambda c: F.struct(*[c[f].alias(f) for f in fields], *_unit_vector(c["c_lat"], c["c_lng"]))).alias("_listed"),
    )

    points = points.join(tile, fine).withColumns(around).drop("_frow", "_fcol")
    points = points.select("*", *[v.alias(f"_p{a}") for v, a in zip(_unit_vector(F.col("p_lat"), F.col("p_lng")), "xyz")])
    near = points.join(lists, cell_of).select("point_id", "p_lat", "p_lng", *keys, F.explode(_closest(F.col("_listed"), k)).alias("_c"))
    near = near.select("point_id", "p_lat", "p_lng", *keys, *[F.col(f"_c.{f}").alias(f) for f in fields])
    near = near.withColumn("distance_km", distance(F.col("p_lat"), F.col("p_lng"), F.col("c_lat"), F.col("c_lng")))
    if radius_km is not None:
        near = near.filter(F.col("distance_km") <= radius_km)
    return page_per_key(near, ["point_id"], [F.col("distance_km").asc(), F.col(tiebreak).asc()], k)
