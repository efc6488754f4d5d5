"""Neighbour search over points on the Earth with a grid.

Bands of latitude are cut into cells of about equal width. Each point is compared
only with points in the cells that a circle around it may touch, also over the
poles and across the date line. Points sharing an exact position are
collapsed first, so piles of duplicates never become pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerkit.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_xyz
from layerkit.workspace import written

# Width of a cell in reaches: wider cells make more pairs, narrower ones more rows for each point.
CELL_WIDTH = 2.25

_OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def _cells(df: DataFrame, lat: str, lon: str, side_km: float) -> list[Column]:
    x, y, z = unit_xyz(lat, lon)
    return [F.floor(c * F.lit(EARTH_RADIUS_KM / side_km)).cast("long") for c in (x, y, z)]


def positions(points: DataFrame, id_col: str = "id", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Distinct positions with their point count and two smallest ids."""
    pos = points.groupBy(lat, lon).agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("first_id"))
    second = (points.join(pos.where("n > 1").select(lat, lon, "first_id"), [lat, lon])
              .where(F.col(id_col) != F.col("first_id"))
              .groupBy(lat, lon).agg(F.min(id_col).alias("second_id")))
    return pos.join(second, [lat, lon], "left")


def _band(lat: str, side_km: float, shift_km: Column | float = 0.0) -> Column:
    return F.floor((F.radians(lat) * EARTH_RADIUS_KM + shift_km) / side_km).cast("long")


def _cells_around(band: str, side_km: float) -> Column:
    """How many cells about ``side_km`` wide a band of latitude has around the Earth."""
    length = F.cos((F.col(band) + 0.5) * (side_km / EARTH_RADIUS_KM)) * (2 * math.pi * EARTH_RADIUS_KM)
    return F.greatest(F.floor(length / side_km), F.lit(1)).cast("long")


def within_reach(query: DataFrame, lat: str, lon: str, reach_km: float, row_reach_km: str | None = None) -> DataFrame:
    """Each row once for every cell (``_band``, ``_cell``) that may hold a point at most ``reach_km`` away.

    The cells are 2.25 times as wide as the reach, so these are one or two along
    each axis, 3.6 on average; near the poles there are more. ``row_reach_km``
    names a column with a shorter reach of each row's own, which takes fewer of the same cells.
    """
    side = CELL_WIDTH * reach_km
    # A millimetre more than the reach, so that rounding loses no pair.
    reach = (F.col(row_reach_km) if row_reach_km else F.lit(reach_km)) + 1e-6
    angle = reach / EARTH_RADIUS_KM
    # How far east and west the reach goes, in turns; all around where it touches a pole.
    aside = (F.when(F.abs(F.radians(lat)) + angle < math.pi / 2, F.asin(F.sin(angle) / F.cos(F.radians(lat))) / (2 * math.pi))
             .otherwise(0.5))
    turn = F.radians(lon) / (2 * math.pi)
    around = _cells_around("_band", side)
    west, east = (F.floor((turn + sign * aside) * around).cast("long") for sign in (-1, 1))
    return (query.withColumn("_band", F.explode(F.sequence(_band(lat, side, -reach), _band(lat, side, reach))))
            .withColumn("_cell", F.explode(F.sequence(west, F.least(east, west + around - 1))))
            .withColumn("_cell", F.pmod("_cell", around)))


def candidate_pairs(query: DataFrame, target: DataFrame, lat: str, lon: str, reach_km: float,
                    row_reach_km: str | None = None) -> DataFrame:
    """Pairs of a query row and a target row, with all that are at most ``reach_km`` apart.

    With ``row_reach_km``, a column of ``query``, those within each row's own shorter reach.
    Columns of ``query`` keep their names; target columns get a ``t_`` prefix.
    """
    side = CELL_WIDTH * reach_km
    around = _cells_around("_band", side)
    t = (target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], _band(lat, side).alias("_band"))
         .withColumn("_cell", F.pmod(F.floor(F.radians(f"t_{lon}") / (2 * math.pi) * around).cast("long"), around)))
    return within_reach(query, lat, lon, reach_km, row_reach_km).join(t, ["_band", "_cell"]).drop("_band", "_cell")


def neighbourhood_sizes(pos: DataFrame, side_km: float) -> DataFrame:
    """Per cube (``_cx``, ``_cy``, ``_cz``): the positions in it and its 26 neighbours.

    Two small aggregations over cubes; no pair of points is formed.
    """
    cx, cy, cz = _cells(pos, "lat", "lon", side_km)
    counts = pos.groupBy(cx.alias("_x"), cy.alias("_y"), cz.alias("_z")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k"))
                        for i, j, k in _OFFSETS])
    spread = counts.select("_x", "_y", "_z", "_n", F.explode(offsets).alias("_o"))
    return (spread.groupBy((F.col("_x") + F.col("_o.i")).alias("_cx"), (F.col("_y") + F.col("_o.j")).alias("_cy"),
                           (F.col("_z") + F.col("_o.k")).alias("_cz"))
            .agg(F.sum("_n").alias("_around")))


def _closest(pending: DataFrame, target: DataFrame, reach: float) -> DataFrame:
    """Per pending position: the nearest other position within ``reach`` (ties: smallest id).

    The smallest distance comes first, then the id that has it: a lone number per
    position is kept in a hash table, while distance and id together would have
    every pair sorted. The second search goes no further than that distance.
    """
    def pairs(query: DataFrame, row_reach: str | None = None) -> DataFrame:
        return (candidate_pairs(query, target, "lat", "lon", reach, row_reach).where(F.col("pid") != F.col("t_pid"))
                .withColumn("dist", haversine_km("lat", "lon", "t_lat", "t_lon")))

    nearest = pairs(pending).where(F.col("dist") <= reach).groupBy("pid").agg(F.min("dist").alias("distance_km"))
    return (pairs(pending.join(nearest, "pid"), "distance_km").where("dist = distance_km")
            .groupBy("pid", "distance_km").agg(F.min("t_pid").alias("neighbor_id")).select("pid", "neighbor_id", "distance_km"))


def nearest_neighbours(points: DataFrame, max_km: float, id_col: str = "id", lat: str = "lat",
                       lon: str = "lon", levels_km: Sequence[float] = (1.0, 10.0),
                       direct_budget: int = 2000) -> DataFrame:
    """For each point, the nearest other point within ``max_km`` (ties: smallest id).

    Returns (id, neighbor_id, distance_km). Points sharing a position are each
    other's neighbours at distance 0. Other points compare with the positions
    in the cells around them, in one pass unless some 27 adjoining cubes of side ``max_km``
    hold more than ``direct_budget`` positions. Then all are first searched
    on finer grids (``levels_km``), where a match within the grid's reach is
    final, and only the rest reach the coarse grid. So the number of pairs per
    point stays small, in cities and around them.
    """
    # The points and their positions are read several times: write them once
    # instead of recomputing the input each time.
    pts = written(points.select(F.col(id_col).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon")), "points")
    # Said here, so that all reads of the points are alike and Spark shares their shuffle.
    pts = pts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    pos = written(positions(pts), "positions")
    # Positions holding several points: the neighbour is the smallest other id there.
    stacked = (pts.join(pos.where(F.col("n") > 1), ["lat", "lon"])
               .select("id", F.when(F.col("id") == F.col("first_id"), F.col("second_id"))
                       .otherwise(F.col("first_id")).alias("neighbor_id"),
                       F.lit(0.0).alias("distance_km")))
    # Other positions search all positions, each represented by its smallest id.
    target = pos.select("lat", "lon", F.col("first_id").alias("pid"))
    single = pos.where(F.col("n") == 1).select("lat", "lon", F.col("first_id").alias("pid"))
    dense = not neighbourhood_sizes(pos, max_km).where(F.col("_around") > direct_budget).isEmpty()
    pending, found = single, []
    for reach in sorted({s for s in levels_km if s < max_km}) if dense else []:
        best = written(_closest(pending, target, reach), "neighbours")
        found.append(best)
        pending = written(pending.join(best.select("pid"), "pid", "left_anti"), "pending")
    found.append(_closest(pending, target, max_km))
    out = stacked
    for f in found:
        out = out.unionByName(f.withColumnRenamed("pid", "id"))
    return out


def proximity_links(points: DataFrame, within_km: float, id_col: str = "id", lat: str = "lat",
                    lon: str = "lon") -> DataFrame:
    """Edges (src, dst) between points at most ``within_km`` apart.

    Points at one position are linked to the position's smallest id; distinct
    positions in adjacent cubes are compared once per pair.
    """
    pts = points.select(F.col(id_col).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    pos = written(positions(pts), "positions")
    same = (pts.join(pos.select("lat", "lon", "first_id"), ["lat", "lon"])
            .where(F.col("id") != F.col("first_id")).select(F.col("id").alias("src"), F.col("first_id").alias("dst")))
    reps = pos.select("lat", "lon", F.col("first_id").alias("pid"))
    pairs = candidate_pairs(reps, reps, "lat", "lon", within_km).where(F.col("pid") < F.col("t_pid"))
    near = (pairs.where(haversine_km("lat", "lon", "t_lat", "t_lon") <= within_km)
            .select(F.col("pid").alias("src"), F.col("t_pid").alias("dst")))
    return same.unionByName(near)
