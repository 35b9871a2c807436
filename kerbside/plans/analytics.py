"""Dashboard, data-quality and summary jobs over the feed tables.

Each job takes a session and the folder holding the feed tables and
returns a DataFrame.  Jobs that report on "current readings" first keep
only the newest extract's rows of each reading key
(:mod:`kerbside.operators.current`), so overlapping and revised extracts
count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.text import last_word, strip_last_word
from kerbside.functions.time import utc_day, utc_month
from kerbside.operators import catalog, quality, series, sketches, timeseries
from kerbside.operators.components import connected_components
from kerbside.operators.proximity import link_edges
from kerbside.operators.current import (
    current_arc_readings,
    current_camera_counts,
    current_counter_readings,
)
from kerbside.operators.selection import bounded
from kerbside.operators.series import merge_directions
from kerbside.plans import models as M
from kerbside.plans.jobs import Feeds
from kerbside.session import shared_dir

#: What is summed per place and hour.
PLACE_SUMS = ("car_flow", "bicycles", "camera_users", "camera_bicycles")

# ---------------------------------------------------------------- catalogues


def arc_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (iu_ac, libelle, geo_point_2d) of the road readings with parsed lon, lat."""
    return catalog.road_arcs(Feeds.load(spark, root).arc)


def counter_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (nom_compteur, coordinates) of the counter readings with parsed lon, lat."""
    return catalog.counter_channels(Feeds.load(spark, root).counter)


def camera_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (label, coordonnees_geo) of the camera counts with parsed lon, lat."""
    return catalog.camera_sites(Feeds.load(spark, root).camera)


def unusable_positions(spark: SparkSession, root: str) -> DataFrame:
    """Sensor entries whose position cannot be used for distances, with the reason."""
    f = Feeds.load(spark, root)
    return catalog.unusable_positions(f.arc, f.counter, f.camera)


def moved_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Sensors under several position strings, with the largest distance between them."""
    f = Feeds.load(spark, root)
    return quality.moved_sensors(f.arc, f.counter, f.camera)


def co_located_sensor_groups(spark: SparkSession, root: str, radius_m: float = 50.0) -> DataFrame:
    """Sites: groups of sensors of any kind chained by links shorter than ``radius_m``."""
    f = Feeds.load(spark, root)
    arcs = catalog.road_arcs(f.arc).select(F.lit("car").alias("feed"), F.col("iu_ac").alias("sensor"),
                                           F.col("geo_point_2d").alias("position"), "lon", "lat")
    counters = catalog.counter_channels(f.counter).select(
        F.lit("bike").alias("feed"), F.col("nom_compteur").alias("sensor"),
        F.col("coordinates").alias("position"), "lon", "lat")
    cams = catalog.camera_sites(f.camera).select(
        F.lit("cam").alias("feed"), F.col("label").alias("sensor"),
        F.col("coordonnees_geo").alias("position"), "lon", "lat")
    node = F.concat_ws("|", "feed", "sensor", "position")
    entries = (catalog.usable(arcs.unionByName(counters).unionByName(cams))
               .dropDuplicates(["feed", "sensor", "position"])
               .withColumn("id", node))
    # Entries at the same point are linked by definition, so links are
    # searched between distinct points only, and points sharing a small
    # cube are linked without comparing them (see link_edges).
    points = (entries.select("lon", "lat").distinct()
              .withColumn("pid", F.concat_ws("|", F.col("lon").cast("string"),
                                             F.col("lat").cast("string"))))
    edges = link_edges(points, radius_m, "pid")
    labels = connected_components(points.select(F.col("pid").alias("id")), edges)
    placed = (entries.join(points, ["lon", "lat"])
              .join(labels.withColumnRenamed("id", "pid"), "pid")
              .select("feed", "sensor", "position", "id", "component"))
    groups = placed.groupBy("component").agg(F.min("id").alias("group_id"),
                                             F.count(F.lit(1)).alias("size"))
    return placed.join(groups, "component").select("feed", "sensor", "position", "group_id", "size")


def place_mobility_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Road flow, bicycles and camera counts side by side, per place and hour.

    Places are the sites of :func:`co_located_sensor_groups` that hold sensors of
    several feeds.  A current reading counts where its sensor stood at the time.
    Each feed is summed on its own before they meet, so no sum is repeated.
    """
    f = Feeds.load(spark, root)
    shared_dir(spark)
    groups = co_located_sensor_groups(spark, root).select("feed", "sensor", "position", "group_id").checkpoint()
    shared = groups.groupBy("group_id").agg(F.count_distinct("feed").alias("feeds")).where("feeds > 1")
    places = groups.join(shared, "group_id", "left_semi")

    def hourly(feed: str, readings: DataFrame, sensor: str, position: str, hour: str, **sums) -> DataFrame:
        there = bounded(places.where(F.col("feed") == feed).select(F.col("sensor").alias(sensor), F.col("position").alias(position), "group_id"))
        none = F.lit(None).cast("double")
        return (readings.where(F.col(hour).isNotNull()).join(there, [sensor, position]).groupBy("group_id", F.col(hour).alias("hour"))
                .agg(*[F.sum(sums.get(c, none)).alias(c) for c in PLACE_SUMS]))

    arcs = bounded(places.where("feed = 'car'").select(F.col("sensor").alias("iu_ac")))
    users = F.col("nb_usagers")
    rows = (hourly("car", current_arc_readings(f.arc.join(arcs, "iu_ac", "left_semi")), "iu_ac", "geo_point_2d", "t_1h", car_flow=F.col("q"))
            .unionByName(hourly("bike", current_counter_readings(f.counter), "nom_compteur", "coordinates", "date", bicycles=F.col("sum_counts")))
            .unionByName(hourly("cam", current_camera_counts(f.camera), "label", "coordonnees_geo", "t",
                                camera_users=users, camera_bicycles=F.when(F.col("mode") == "Vélos", users))))
    return rows.groupBy("group_id", "hour").agg(*[F.sum(c).alias(c) for c in PLACE_SUMS])


# ---------------------------------------------------------------- current readings

def hourly_street_flow(spark: SparkSession, root: str) -> DataFrame:
    """Road flow per street and hour from the current readings."""
    r = current_arc_readings(Feeds.load(spark, root).arc)
    return (r.where(F.col("t_1h").isNotNull() & F.col("libelle").isNotNull())
            .groupBy("libelle", "t_1h")
            .agg(F.countDistinct("iu_ac").alias("arcs"), F.count(F.lit(1)).alias("readings"),
                 F.sum("q").alias("flow"), F.avg("k").alias("occupancy")))


def daily_counter_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bicycles per counting site and UTC day from the current readings."""
    r = current_counter_readings(Feeds.load(spark, root).counter).where(F.col("date").isNotNull())
    return (r.groupBy("id", utc_day("date").alias("day"))
            .agg(F.sum("sum_counts").alias("total"),
                 F.countDistinct(F.when(F.col("sum_counts").isNotNull(), F.col("date"))).alias("hours"),
                 F.countDistinct("id_compteur").alias("channels")))


def camera_mode_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of each vehicle class among all users per camera site and UTC day."""
    r = current_camera_counts(Feeds.load(spark, root).camera)
    per_mode = (r.where(F.col("t").isNotNull() & F.col("label").isNotNull())
                .groupBy("label", utc_day("t").alias("day"), "mode")
                .agg(F.coalesce(F.sum("nb_usagers"), F.lit(0.0)).alias("users")))
    day_total = F.sum("users").over(Window.partitionBy("label", "day"))
    return per_mode.withColumn("share", F.when(day_total != 0, F.col("users") / day_total))


def traffic_state_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours each arc spent in each traffic state per UTC day."""
    r = current_arc_readings(Feeds.load(spark, root).arc).where(F.col("t_1h").isNotNull())
    return (r.groupBy("iu_ac", utc_day("t_1h").alias("day"), "etat_trafic")
            .agg(F.countDistinct("t_1h").alias("hours")))


def peak_hour_per_arc(spark: SparkSession, root: str) -> DataFrame:
    """Hour of highest flow per arc and UTC day, with that flow and the day's flow."""
    r = current_arc_readings(Feeds.load(spark, root).arc)
    hourly = r.groupBy("iu_ac", "t_1h").agg(F.sum("q").alias("flow"))
    return timeseries.daily_peak(hourly, "iu_ac", "t_1h", "flow")


def top_streets_daily(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` busiest streets of each UTC day by total flow (a top-n report)."""
    r = current_arc_readings(Feeds.load(spark, root).arc)
    flows = (r.where(F.col("libelle").isNotNull() & F.col("t_1h").isNotNull())
             .groupBy(utc_day("t_1h").alias("day"), "libelle").agg(F.sum("q").alias("flow"))
             .where(F.col("flow").isNotNull()))
    w = Window.partitionBy("day").orderBy(F.col("flow").desc(), F.col("libelle").asc())
    ranked = flows.withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position") <= n).select("day", "position", "libelle", "flow")


def rolling_24h_flow(spark: SparkSession, root: str) -> DataFrame:
    """Flow per arc over each hour and the 23 hours before it (by time)."""
    r = current_arc_readings(Feeds.load(spark, root).arc)
    return timeseries.rolling_sum(r, "iu_ac", "t_1h", "q", 24)


def gap_fill_arc_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly flow per arc from first to last observation, gaps interpolated."""
    r = current_arc_readings(Feeds.load(spark, root).arc)
    observed = (r.where(F.col("t_1h").isNotNull() & F.col("q").isNotNull())
                .groupBy("iu_ac", "t_1h").agg(F.avg("q").alias("q")))
    return timeseries.linear_fill(observed, "iu_ac", "t_1h", "q")


def state_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often arcs move between traffic states from one hour to the next."""
    r = current_arc_readings(Feeds.load(spark, root).arc)
    return timeseries.state_transitions(r, "iu_ac", "t_1h", "etat_trafic")


def congestion_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each unbroken spell of saturated or blocked hours on a road arc."""
    r = current_arc_readings(Feeds.load(spark, root).arc)
    spells = timeseries.state_episodes(r, "iu_ac", "t_1h", "etat_trafic", ("Saturé", "Bloqué"))
    return spells.select("iu_ac", "first_hour", "last_hour", "hours", F.col("state_hours")["Bloqué"].alias("blocked_hours"))


def camera_counter_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Bicycles seen by each camera site over those of its nearby counters, per UTC month.

    Only hours with both counts enter the sums; a month in which the counters
    were silent whenever the camera counted has no ratio.
    """
    f = Feeds.load(spark, root)
    pairs = M.close_all_traffic_bike(f.camera, f.counter).select("label", "nom_compteur").distinct()
    seen = (current_camera_counts(f.camera).where((F.col("mode") == "Vélos") & F.col("t").isNotNull())
            .groupBy("label", F.col("t").alias("hour")).agg(F.sum("nb_usagers").alias("camera")).where("camera is not null"))
    seen = seen.join(pairs.select("label").distinct(), "label", "left_semi")
    counted = (current_counter_readings(f.counter).where(F.col("date").isNotNull()).join(pairs, "nom_compteur")
               .groupBy("label", F.col("date").alias("hour")).agg(F.sum("sum_counts").alias("counter")).where("counter is not null"))
    both = F.col("counter").isNotNull()
    sums = (seen.join(counted, ["label", "hour"], "left").groupBy("label", utc_month("hour").alias("month"))
            .agg(F.count_if(both).alias("hours"), F.sum(F.when(both, F.col("camera"))).alias("camera_bikes"), F.sum("counter").alias("counter_bikes")))
    return sums.withColumn("ratio", F.when(F.col("counter_bikes") != 0, F.col("camera_bikes") / F.col("counter_bikes")))


def hour_over_hour_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of each counter channel's count from the previous hour."""
    r = current_counter_readings(Feeds.load(spark, root).counter).where(F.col("date").isNotNull())
    counts = r.groupBy("id_compteur", "date").agg(F.sum("sum_counts").alias("count"))
    return timeseries.hourly_change(counts, "id_compteur", "date", "count")


def counter_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean site-hour total per counting site, weekday (1 = Monday) and hour of day."""
    r = current_counter_readings(Feeds.load(spark, root).counter).where(F.col("date").isNotNull())
    totals = (r.groupBy("id", "date")
              .agg(F.sum("sum_counts").alias("total"))
              .where(F.col("total").isNotNull()))
    return (totals.groupBy("id", (F.weekday("date") + 1).alias("weekday"),
                           F.hour("date").alias("hour"))
            .agg(F.avg("total").alias("mean_count"), F.count(F.lit(1)).alias("hours")))


# ---------------------------------------------------------------- whole feed

def counter_direction_totals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts per counter site, direction channels summed, over the whole feed."""
    bike = Feeds.load(spark, root).counter.where(F.col("nom_compteur").isNotNull())
    return merge_directions(bike, with_channels=True).select(
        "nom_compteur", "date", "sum_counts", "channels")


def counter_direction_balance(spark: SparkSession, root: str) -> DataFrame:
    """Daily split of each counter site's bicycles between its directions."""
    bike = Feeds.load(spark, root).counter.where(
        F.col("nom_compteur").isNotNull() & F.col("date").isNotNull())
    per_dir = (bike.groupBy(strip_last_word("nom_compteur").alias("site"),
                            utc_day("date").alias("day"),
                            last_word("nom_compteur").alias("direction"))
               .agg(F.coalesce(F.sum("sum_counts"), F.lit(0.0)).alias("bikes")))
    total = F.sum("bikes").over(Window.partitionBy("site", "day"))
    return per_dir.withColumn("share", F.when(total != 0, F.col("bikes") / total))


def merge_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Camera counts per site, hour and class, summed over lanes and trajectories."""
    return series.merge_lanes(Feeds.load(spark, root).camera)


def arc_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How many of the 24 hours of each UTC day each arc reported."""
    return quality.hourly_completeness(Feeds.load(spark, root).arc)


def sensor_activity_spans(spark: SparkSession, root: str) -> DataFrame:
    """First and last reading time and reading count of every sensor."""
    f = Feeds.load(spark, root)
    return quality.activity_spans(f.arc, f.counter, f.camera)


def arc_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Each street name an arc carried and when the readings show it."""
    return quality.name_history(Feeds.load(spark, root).arc)


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Road readings that first reached the lake in an extract later than their period."""
    return quality.late_rows(Feeds.load(spark, root).arc, ["iu_ac", "t_1h"], "t_1h")


def counter_outage_spells(spark: SparkSession, root: str) -> DataFrame:
    """Runs of hours in which a counter channel stopped reporting."""
    bike = Feeds.load(spark, root).counter
    return timeseries.outage_spells(bike, "id_compteur", "date", "sum_counts")


def extract_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Road readings whose values changed between two extracts holding them."""
    arc = Feeds.load(spark, root).arc.where(F.col("t_1h").isNotNull())
    return quality.value_revisions(arc, ["iu_ac", "t_1h"], ["q", "k", "etat_trafic"])


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Exactly repeated rows per feed table and extract."""
    f = Feeds.load(spark, root)
    return (quality.duplicate_counts(f.arc, "arc_readings")
            .unionByName(quality.duplicate_counts(f.counter, "counter_readings"))
            .unionByName(quality.duplicate_counts(f.camera, "camera_counts")))


# ---------------------------------------------------------------- sketches

def approx_distinct_sensors_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct sensors per feed and UTC day (HyperLogLog++)."""
    f = Feeds.load(spark, root)
    return (sketches.distinct_per_day(f.arc, "car", "iu_ac", "t_1h")
            .unionByName(sketches.distinct_per_day(f.counter, "bike", "id_compteur", "date"))
            .unionByName(sketches.distinct_per_day(f.camera, "cam", "id_site", "t")))


def approx_flow_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly flow per arc."""
    return sketches.quantiles_per_key(Feeds.load(spark, root).arc, "iu_ac", "q")


def approx_heavy_arcs(spark: SparkSession, root: str) -> DataFrame:
    """Arcs holding at least 1% of all road readings, the skew of joins on arc id."""
    return sketches.heavy_hitters(Feeds.load(spark, root).arc, "iu_ac", 0.01)
