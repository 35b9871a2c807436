"""Sensor catalogues derived from the readings.

No feed ships a sensor list, so a catalogue is the distinct (id, position
string) rows of the readings.  The distinct runs before any parsing, so
positions are parsed once per sensor instead of once per reading, and the
aggregation is combined map-side before its shuffle.  A sensor that moved,
or whose position was written with another precision, has several entries.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import lon_lat, position_problem
from kerbside.functions.text import blank


def sensor_catalog(readings: DataFrame, id_cols: Sequence[str], pos_col: str,
                   nonblank: Sequence[str], order: str = "lonlat") -> DataFrame:
    """Distinct ``id_cols + [pos_col]`` rows whose ``nonblank`` columns are
    neither NULL nor ``''``, with ``lon`` and ``lat`` parsed from the position
    (both NULL when it cannot be used)."""
    keep = reduce(lambda a, b: a & b, [~blank(c) for c in nonblank]) if nonblank else F.lit(True)
    entries = readings.where(keep).groupBy(*id_cols, pos_col).agg(F.count(F.lit(1)).alias("readings"))
    return with_point(entries, pos_col, order).drop("readings")


def with_point(entries: DataFrame, pos_col: str, order: str = "lonlat") -> DataFrame:
    """Add ``lon`` and ``lat`` parsed from the position of aggregated entries.

    The parse is tied to the entry's ``readings`` count, so predicates on
    the coordinates (such as the not-NULL tests a join infers) cannot be
    pushed below the aggregation: positions are parsed once per entry, not
    once per reading.
    """
    lon, lat = lon_lat(pos_col, order)
    seen = F.col("readings") > 0
    return entries.withColumn("lon", F.when(seen, lon)).withColumn("lat", F.when(seen, lat))


def usable(catalog: DataFrame) -> DataFrame:
    """Entries whose position can be used for distances."""
    return catalog.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def road_arcs(arc_readings: DataFrame, order: str = "lonlat") -> DataFrame:
    """Road arcs: distinct (iu_ac, libelle, geo_point_2d); id and position not blank.

    An arc listed under two street names is two entries.
    """
    return sensor_catalog(arc_readings, ["iu_ac", "libelle"], "geo_point_2d",
                          ["iu_ac", "geo_point_2d"], order)


def counter_channels(counter_readings: DataFrame, order: str = "lonlat") -> DataFrame:
    """Bicycle counter channels: distinct (nom_compteur, coordinates), both not blank."""
    return sensor_catalog(counter_readings, ["nom_compteur"], "coordinates",
                          ["nom_compteur", "coordinates"], order)


def camera_sites(camera_counts: DataFrame, order: str = "lonlat") -> DataFrame:
    """Camera sites: distinct (label, coordonnees_geo) with a label that is not blank."""
    return sensor_catalog(camera_counts, ["label"], "coordonnees_geo", ["label"], order)


def feed_entries(arc_readings: DataFrame, counter_readings: DataFrame,
                 camera_counts: DataFrame, order: str = "lonlat") -> DataFrame:
    """All three catalogues in one shape: feed, sensor, position, lon, lat.

    Arcs are keyed by iu_ac alone here, counters by name, cameras by label;
    blank ids are dropped, positions are kept as stored (NULL stays NULL).
    """
    def one(df: DataFrame, feed: str, sensor: str, pos: str) -> DataFrame:
        entries = (df.where(~blank(sensor))
                   .groupBy(F.lit(feed).alias("feed"), F.col(sensor).alias("sensor"),
                            F.col(pos).alias("position"))
                   .agg(F.count(F.lit(1)).alias("readings")))
        return with_point(entries, "position", order).drop("readings")

    return (one(arc_readings, "car", "iu_ac", "geo_point_2d")
            .unionByName(one(counter_readings, "bike", "nom_compteur", "coordinates"))
            .unionByName(one(camera_counts, "cam", "label", "coordonnees_geo")))


def unusable_positions(arc_readings: DataFrame, counter_readings: DataFrame,
                       camera_counts: DataFrame, order: str = "lonlat") -> DataFrame:
    """Quarantine list: sensor entries whose position cannot be used, with why."""
    entries = feed_entries(arc_readings, counter_readings, camera_counts, order)
    return (entries.where(F.col("lon").isNull())
            .select("feed", "sensor", "position",
                    position_problem("position", order).alias("reason")))
