"""Lengths of lines drawn as GeoJSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.geo import haversine_m

LINE = "type string, coordinates array<array<double>>"


def line_length_m(shape: str) -> Column:
    """Great-circle length in metres of a ``LineString`` of two or more [longitude, latitude] pairs.

    NULL for any other text and for coordinates out of range.
    """
    line = F.from_json(shape, LINE, {"allowNonNumericNumbers": "false"})
    points = line["coordinates"]
    good = F.forall(points, lambda p: F.coalesce((F.size(p) == 2) & p[0].between(-180, 180) & p[1].between(-90, 90), F.lit(False)))
    steps = F.zip_with(F.slice(points, 1, F.size(points) - 1), F.slice(points, 2, F.size(points)),
                       lambda a, b: haversine_m(a[0], a[1], b[0], b[1]))
    length = F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)
    return F.when((line["type"] == "LineString") & (F.size(points) >= 2), F.when(good, length))
