"""Spatial joins between two sensor catalogues.

``pairs_within`` finds every pair closer than a radius without comparing
all pairs: each point is placed in a cube of side ``radius`` in Earth-
centred Cartesian space, the right side is copied into the 27 cubes around
its own, and the two sides are equi-joined on the cube.  A chord is never
longer than its arc, so no pair within the radius is missed, each pair
meets exactly once, and poles and the antimeridian need no special case
(the cell method of Bentley, Stanat and Williams, 1977).  The exact
great-circle distance is then computed and filtered.  The join is a plain
shuffle (or broadcast, when AQE measures a small side) on three integer
columns, so it partitions across any number of executors.

``nearest_within`` adds the ranking: per left key, rank = 1 + number of
strictly closer pairs, so ties share a rank and leave gaps.  Filtering by
the radius before ranking gives the same ranks as ranking every pair,
because every strictly closer pair is inside the radius too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import math

from kerbside.functions.geo import cell_side, grid_cell, haversine_m, neighbour_offsets


def pairs_within(left: DataFrame, right: DataFrame, radius_m: float,
                 left_point: tuple[str, str] = ("lon", "lat"),
                 right_point: tuple[str, str] = ("lon", "lat"),
                 distance_col: str = "distance") -> DataFrame:
    """Every (left, right) pair whose great-circle distance is below ``radius_m``.

    Rows with a NULL coordinate are ignored.  Output: the left columns except
    its point, the right columns except its point, and ``distance_col``.
    Other column names must not clash between the two sides.
    """
    side = cell_side(radius_m)
    llon, llat = left_point
    rlon, rlat = right_point
    lcols = [c for c in left.columns if c not in (llon, llat)]
    rcols = [c for c in right.columns if c not in (rlon, rlat)]

    l = (left.where(F.col(llon).isNotNull() & F.col(llat).isNotNull())
         .select(*lcols, F.col(llon).alias("_l_lon"), F.col(llat).alias("_l_lat"))
         .withColumn("_cell", grid_cell(F.col("_l_lon"), F.col("_l_lat"), side))
         .select(*lcols, "_l_lon", "_l_lat", F.col("_cell.cx").alias("_cx"),
                 F.col("_cell.cy").alias("_cy"), F.col("_cell.cz").alias("_cz")))

    r = (right.where(F.col(rlon).isNotNull() & F.col(rlat).isNotNull())
         .select(*rcols, F.col(rlon).alias("_r_lon"), F.col(rlat).alias("_r_lat"))
         .withColumn("_cell", grid_cell(F.col("_r_lon"), F.col("_r_lat"), side))
         .withColumn("_off", F.explode(neighbour_offsets()))
         .select(*rcols, "_r_lon", "_r_lat",
                 (F.col("_cell.cx") + F.col("_off.dx")).alias("_cx"),
                 (F.col("_cell.cy") + F.col("_off.dy")).alias("_cy"),
                 (F.col("_cell.cz") + F.col("_off.dz")).alias("_cz")))

    joined = l.join(r, ["_cx", "_cy", "_cz"], "inner")
    dist = haversine_m(F.col("_l_lon"), F.col("_l_lat"), F.col("_r_lon"), F.col("_r_lat"))
    return (joined.withColumn(distance_col, dist)
            .where(F.col(distance_col) < F.lit(float(radius_m)))
            .select(*lcols, *rcols, distance_col))


def rank_by_distance(pairs: DataFrame, key: str | Sequence[str],
                     distance_col: str = "distance", rank_col: str = "rank") -> DataFrame:
    """Rank candidates by ascending distance within each key; ties share a rank."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(distance_col).asc())
    return pairs.withColumn(rank_col, F.rank().over(w))


def nearest_within(left: DataFrame, right: DataFrame, key: str | Sequence[str], k: int,
                   radius_m: float, left_point: tuple[str, str] = ("lon", "lat"),
                   right_point: tuple[str, str] = ("lon", "lat")) -> DataFrame:
    """k-nearest right entries per left ``key`` that are closer than ``radius_m``.

    Ties are kept (a rank can repeat, so more than ``k`` rows can come back),
    left entries without a match are dropped, and the relation is not
    symmetric.  The rank filter right after the window lets Spark limit each
    key's rows before the shuffle (``WindowGroupLimit``).
    """
    pairs = pairs_within(left, right, radius_m, left_point, right_point)
    ranked = rank_by_distance(pairs, key)
    return (ranked.where(F.col("rank") <= F.lit(int(k)))
            .withColumn("rank", F.col("rank").cast("long")))


def link_edges(points: DataFrame, radius_m: float, id_col: str = "id",
               point: tuple[str, str] = ("lon", "lat")) -> DataFrame:
    """Edges (src, dst) whose connected components are those of "closer than ``radius_m``".

    Points are placed in cubes of side radius/sqrt(3), slightly shrunk, so
    any two points of one cube are closer than the radius: each cube's
    points are linked to its smallest id (a star, linear in the points) and
    no pair inside a cube is ever compared.  Pairs in different cubes, at
    most two cubes apart, are compared exactly.  A crowded spot therefore
    costs its points, not their pairs.
    """
    lon, lat = point
    side = radius_m / math.sqrt(3) * (1 - 1e-6)
    cells = (points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
             .select(F.col(id_col).alias("_id"), F.col(lon).alias("_lon"), F.col(lat).alias("_lat"),
                     grid_cell(F.col(lon), F.col(lat), side).alias("_cell"))
             .select("_id", "_lon", "_lat", F.col("_cell.cx").alias("_cx"),
                     F.col("_cell.cy").alias("_cy"), F.col("_cell.cz").alias("_cz")))
    centre = cells.groupBy("_cx", "_cy", "_cz").agg(F.min("_id").alias("_hub"))
    star = (cells.join(centre, ["_cx", "_cy", "_cz"])
            .where(F.col("_id") != F.col("_hub"))
            .select(F.col("_id").alias("src"), F.col("_hub").alias("dst")))
    reach = math.ceil(radius_m / side)
    steps = F.sequence(F.lit(-reach).cast("long"), F.lit(reach).cast("long"))
    other = (cells.withColumn("_dx", F.explode(steps)).withColumn("_dy", F.explode(steps))
             .withColumn("_dz", F.explode(steps))
             .where((F.col("_dx") != 0) | (F.col("_dy") != 0) | (F.col("_dz") != 0))
             .select(F.col("_id").alias("_oid"), F.col("_lon").alias("_olon"),
                     F.col("_lat").alias("_olat"),
                     (F.col("_cx") + F.col("_dx")).alias("_cx"),
                     (F.col("_cy") + F.col("_dy")).alias("_cy"),
                     (F.col("_cz") + F.col("_dz")).alias("_cz")))
    near = (cells.join(other, ["_cx", "_cy", "_cz"])
            .where(haversine_m(F.col("_lon"), F.col("_lat"), F.col("_olon"), F.col("_olat"))
                   < F.lit(float(radius_m)))
            .select(F.col("_id").alias("src"), F.col("_oid").alias("dst")))
    return star.unionByName(near)
