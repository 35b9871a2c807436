"""Position and distance expressions.

Positions arrive as text ``"a,b"``.  The models read the first number as
longitude and the second as latitude (``order="lonlat"``); ``"latlon"``
reads them the other way round.  A position is usable when both fields are
finite numbers with ``|lat| <= 90`` and ``|lon| <= 180``.

Distances are great-circle metres on a sphere (haversine), all built from
native column functions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6_371_008.8


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A decimal number, optionally signed and with an exponent, spaces around allowed;
# NaN and infinities are not numbers here.
DECIMAL = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _number(text: Column) -> Column:
    # Java's parser would also take forms such as '1d' or hex floats; only
    # plain decimals count as numbers.
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def position_fields(pos: str | Column) -> tuple[Column, Column]:
    """The first two comma fields of a position, as doubles (NULL if not numbers)."""
    p = _c(pos)
    first = _number(F.split_part(p, F.lit(","), F.lit(1)))
    second = _number(F.split_part(p, F.lit(","), F.lit(2)))
    return first, second


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def lon_lat(pos: str | Column, order: str = "lonlat") -> tuple[Column, Column]:
    """Longitude and latitude of a position, both NULL when it is unusable."""
    first, second = position_fields(pos)
    if order == "lonlat":
        lon, lat = first, second
    elif order == "latlon":
        lon, lat = second, first
    else:
        raise ValueError(f"order must be 'lonlat' or 'latlon', not {order!r}")
    # NaN compares above every number and NULL compares to nothing, so the
    # two range tests also reject NaN, infinities and non-numbers.
    ok = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    return F.when(ok, lon), F.when(ok, lat)


def position_problem(pos: str | Column, order: str = "lonlat") -> Column:
    """Why a position cannot be used for distances; NULL when it can."""
    p = _c(pos)
    parts = F.split(p, ",")
    first, second = position_fields(p)
    lon, lat = (first, second) if order == "lonlat" else (second, first)
    return (
        F.when(p.isNull(), F.lit("missing"))
        .when(p == "", F.lit("blank"))
        .when(F.size(parts) < 2, F.lit("one field"))
        .when(~_finite(first) | ~_finite(second), F.lit("not a finite number"))
        .when(F.abs(lat) > 90, F.lit("latitude out of range"))
        .when(F.abs(lon) > 180, F.lit("longitude out of range"))
    )


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    # Rounding can push h a hair above 1 for antipodes; clamp without
    # turning a NULL into a number (least() would).
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(h))


def earth_xyz(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates in metres of a point on the sphere."""
    phi, lmb = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi)


def grid_cell(lon: Column, lat: Column, side_m: float) -> Column:
    """Integer cube of side ``side_m`` containing the point, as a struct.

    A chord is never longer than its arc, so two points closer than
    ``side_m`` along the sphere lie in the same or in adjacent cubes.
    """
    x, y, z = earth_xyz(lon, lat)
    return F.struct(
        F.floor(x / side_m).alias("cx"),
        F.floor(y / side_m).alias("cy"),
        F.floor(z / side_m).alias("cz"),
    )


def neighbour_offsets() -> Column:
    """The 27 offsets of a cube and its neighbours, as an array of structs."""
    offsets = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
    return F.array(*[
        F.struct(F.lit(dx).cast("long").alias("dx"), F.lit(dy).cast("long").alias("dy"),
                 F.lit(dz).cast("long").alias("dz"))
        for dx, dy, dz in offsets
    ])


def cell_side(radius_m: float) -> float:
    """Cube side for a search radius, widened slightly against rounding."""
    if not (radius_m > 0 and math.isfinite(radius_m)):
        raise ValueError("radius_m must be a positive finite number")
    return float(radius_m) * (1 + 1e-9) + 1e-6
