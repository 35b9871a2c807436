"""Data-quality operators over the feed tables.

All of them are grouped aggregations or key-partitioned windows, so they
run as one or two shuffles whatever the size of the lake.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.geo import haversine_m
from kerbside.functions.text import blank
from kerbside.functions.time import extract_period_start, extract_rank, utc_day
from kerbside.operators.catalog import feed_entries
from kerbside.operators.descriptions import row_hashes


def duplicate_counts(readings: DataFrame, table_name: str, extract_col: str = "extract") -> DataFrame:
    """Rows and exact repeats per extract (all columns compared, NULL equal to NULL).

    Rows are compared by 128 bits of hash, so that tasks need not hold them whole.
    """
    first, second = row_hashes(readings.columns)
    copies = readings.groupBy(extract_col, first.alias("_first"), second.alias("_second")).agg(F.count(F.lit(1)).alias("_n"))
    return (copies.groupBy(extract_col)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("_distinct"))
            .select(F.lit(table_name).alias("table_name"), F.col(extract_col).alias("extract"),
                    F.col("rows").cast("long").alias("rows"),
                    (F.col("rows") - F.col("_distinct")).cast("long").alias("repeated")))


def late_rows(readings: DataFrame, key: Sequence[str], ts_col: str, extract_col: str = "extract",
              order: Sequence[str] | None = None) -> DataFrame:
    """Rows that reached the lake only in an extract later than their period.

    A row is late when its time is before its extract's period start and no
    earlier extract holds its key.  Repeats collapse to one row.
    """
    w = Window.partitionBy(*key)
    ranked = (readings.where(F.col(ts_col).isNotNull())
              .withColumn("_age", extract_rank(extract_col, order))
              .withColumn("_first", F.min("_age").over(w))
              .withColumn("_start", extract_period_start(extract_col)))
    late = ranked.where(F.col("_start").isNotNull() & (F.col(ts_col) < F.col("_start"))
                        & (F.col("_age") == F.col("_first")))
    return late.select(*readings.columns).distinct()


def value_revisions(readings: DataFrame, key: Sequence[str], values: Sequence[str],
                    extract_col: str = "extract", order: Sequence[str] | None = None) -> DataFrame:
    """Keys whose set of distinct values differs between two extracts holding them.

    One row per key and ordered pair of extracts (older, newer), with the
    row counts of the key in each.  A key sits in at most a handful of
    extracts, so the self-join on the key stays small per key.
    """
    per_extract = (readings.groupBy(*key, extract_col)
                   .agg(F.array_sort(F.collect_set(F.struct(*values))).alias("_values"),
                        F.count(F.lit(1)).alias("_rows"))
                   .withColumn("_age", extract_rank(extract_col, order)))
    older = per_extract.select(*key, F.col(extract_col).alias("older"), F.col("_values").alias("_ov"),
                               F.col("_rows").alias("older_rows"), F.col("_age").alias("_oa"))
    newer = per_extract.select(*[F.col(c).alias(f"_n_{c}") for c in key],
                               F.col(extract_col).alias("newer"), F.col("_values").alias("_nv"),
                               F.col("_rows").alias("newer_rows"), F.col("_age").alias("_na"))
    cond = [F.col(c) == F.col(f"_n_{c}") for c in key]
    joined = older.join(newer, cond + [F.col("_oa") < F.col("_na")], "inner")
    changed = joined.where(~F.col("_ov").eqNullSafe(F.col("_nv")))
    return changed.select(*key, "older", "newer", "older_rows", "newer_rows")


def hourly_completeness(arc_readings: DataFrame) -> DataFrame:
    """Per arc and UTC day: distinct hours reported, hours missing, rows, hours with a flow."""
    rows = arc_readings.where(F.col("t_1h").isNotNull())
    return (rows.groupBy("iu_ac", utc_day("t_1h").alias("day"))
            .agg(F.countDistinct("t_1h").alias("hours"), F.count(F.lit(1)).alias("rows"),
                 F.countDistinct(F.when(F.col("q").isNotNull(), F.col("t_1h"))).alias("with_flow"))
            .select("iu_ac", "day", "hours", (F.lit(24) - F.col("hours")).cast("long").alias("missing"),
                    "rows", "with_flow"))


def activity_spans(arc_readings: DataFrame, counter_readings: DataFrame,
                   camera_counts: DataFrame) -> DataFrame:
    """First and last reading time, rows and distinct times of every sensor."""
    def one(df, feed, sensor, ts):
        return df.where(F.col(sensor).isNotNull() & F.col(ts).isNotNull()).select(
            F.lit(feed).alias("feed"), F.col(sensor).alias("sensor"), F.col(ts).alias("ts"))

    times = (one(arc_readings, "car", "iu_ac", "t_1h")
             .unionByName(one(counter_readings, "bike", "id_compteur", "date"))
             .unionByName(one(camera_counts, "cam", "id_site", "t")))
    return (times.groupBy("feed", "sensor")
            .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                 F.count(F.lit(1)).alias("rows"), F.countDistinct("ts").alias("hours")))


def name_history(arc_readings: DataFrame) -> DataFrame:
    """Each street name an arc carried, when the readings show it, and how many names it had."""
    rows = arc_readings.where(F.col("iu_ac").isNotNull() & F.col("libelle").isNotNull()
                              & F.col("t_1h").isNotNull())
    spans = rows.groupBy("iu_ac", "libelle").agg(
        F.min("t_1h").alias("first_seen"), F.max("t_1h").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"))
    return spans.withColumn("names", F.count(F.lit(1)).over(Window.partitionBy("iu_ac")))


def moved_sensors(arc_readings: DataFrame, counter_readings: DataFrame,
                  camera_counts: DataFrame, order: str = "lonlat") -> DataFrame:
    """Sensors seen under several position strings, and how far apart those lie.

    Distances are taken between the distinct usable points of one sensor
    only, which is its short list of installation places, not its readings.
    """
    entries = feed_entries(arc_readings, counter_readings, camera_counts, order).where(
        ~blank("position"))
    counted = (entries.groupBy("feed", "sensor").agg(F.count(F.lit(1)).alias("positions"))
               .where(F.col("positions") >= 2))
    points = (entries.join(counted.select("feed", "sensor"), ["feed", "sensor"], "left_semi")
              .where(F.col("lon").isNotNull()))
    usable_counts = points.groupBy("feed", "sensor").agg(F.count(F.lit(1)).alias("_usable"))
    spots = points.select("feed", "sensor", "lon", "lat").distinct()
    other = spots.select(F.col("feed").alias("_f"), F.col("sensor").alias("_s"),
                         F.col("lon").alias("_lon"), F.col("lat").alias("_lat"))
    spread = (spots.join(other, (F.col("feed") == F.col("_f")) & (F.col("sensor") == F.col("_s")))
              .groupBy("feed", "sensor")
              .agg(F.max(haversine_m(F.col("lon"), F.col("lat"), F.col("_lon"), F.col("_lat")))
                   .alias("max_distance")))
    spread = (spread.join(usable_counts, ["feed", "sensor"])
              .select("feed", "sensor",
                      F.when(F.col("_usable") >= 2, F.col("max_distance")).alias("max_distance")))
    return counted.join(spread, ["feed", "sensor"], "left").select(
        "feed", "sensor", "positions", "max_distance")
