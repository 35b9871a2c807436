"""Reports for planning: traffic volume, diversions around closed roads, and new cameras."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.shapes import line_length_m
from kerbside.functions.time import utc_day, utc_month
from kerbside.operators import catalog
from kerbside.operators.coverage import greedy_cover
from kerbside.operators.current import current_arc_readings
from kerbside.operators.proximity import pairs_within
from kerbside.operators.selection import bounded, select_readings
from kerbside.plans import models as M
from kerbside.plans.jobs import Feeds
from kerbside.session import shared_dir


def street_vehicle_kilometres(spark: SparkSession, root: str) -> DataFrame:
    """Kilometres driven per street and UTC day: hourly flow times the length of each arc's line.

    Readings of one arc and hour are averaged, as each gives a flow per hour.
    Lines are measured once each, not once per reading.
    """
    arcs = Feeds.load(spark, root).arc
    lines = bounded(arcs.groupBy("geo_shape").agg(F.count(F.lit(1)).alias("seen")).where("geo_shape is not null")
                    .select("geo_shape", line_length_m("geo_shape").alias("metres")))
    flows = current_arc_readings(arcs).where("libelle is not null and t_1h is not null and q is not null").join(lines, "geo_shape", "left")
    hours = flows.groupBy("libelle", "iu_ac", "t_1h").agg(F.avg(F.col("q") * F.col("metres") / 1000).alias("km"))
    return hours.groupBy("libelle", utc_day("t_1h").alias("day")).agg(
        F.sum("km").alias("vehicle_km"), F.count(F.lit(1)).alias("arc_hours"), F.count_if(F.col("km").isNull()).alias("unmeasured"))


def closure_diversion(spark: SparkSession, root: str, radius_m: float = 250.0) -> DataFrame:
    """Traffic on the arcs near a closed one, against their usual traffic at that hour of the day.

    An arc hour is closed when any of its readings says so, and open when all do.
    Usual traffic is that of the hours in which the other arc is open.
    """
    arcs = Feeds.load(spark, root).arc
    hours = (current_arc_readings(arcs).where("t_1h is not null").groupBy("iu_ac", "t_1h")
             .agg(F.avg("q").alias("flow"), F.bool_or(F.col("etat_barre").eqNullSafe("Barré")).alias("closed"),
                  F.bool_and(F.col("etat_barre").eqNullSafe("Ouvert")).alias("open")))
    shared_dir(spark)
    hours = hours.checkpoint()  # read three times
    closed = bounded(hours.where("closed").select("iu_ac"))
    places = catalog.usable(catalog.road_arcs(arcs)).groupBy("iu_ac", "lon", "lat").agg(F.count(F.lit(1)).alias("names"))
    ends = places.join(closed, "iu_ac", "left_semi").select(F.col("iu_ac").alias("closed_arc"), F.col("lon").alias("closed_lon"), F.col("lat").alias("closed_lat"))
    near = pairs_within(ends, places.select(F.col("iu_ac").alias("near_arc"), "lon", "lat"), radius_m, ("closed_lon", "closed_lat"))
    near = near.where("closed_arc != near_arc").select("closed_arc", "near_arc").distinct()
    states = hours.where("closed or open").select(F.col("iu_ac").alias("closed_arc"), "t_1h", "closed")
    flows = hours.where("flow is not null").select(F.col("iu_ac").alias("near_arc"), "t_1h", "flow")
    both = near.join(states, "closed_arc").join(flows, ["near_arc", "t_1h"])
    shut = F.col("closed")
    by_hour = both.groupBy("closed_arc", "near_arc", F.hour("t_1h").alias("hour")).agg(
        F.count_if(shut).alias("hours"), F.sum(F.when(shut, F.col("flow"))).alias("flow"), F.avg(F.when(~shut, F.col("flow"))).alias("usual"))
    counted = by_hour.where("hours > 0 and usual is not null").groupBy("closed_arc", "near_arc").agg(
        F.sum("hours").alias("hours"), (F.sum("flow") / F.sum("hours")).alias("flow"), (F.sum(F.col("usual") * F.col("hours")) / F.sum("hours")).alias("usual_flow"))
    return counted.withColumn("ratio", F.when(F.col("usual_flow") != 0, F.col("flow") / F.col("usual_flow")))


def new_camera_plan(spark: SparkSession, root: str, radius_m: float = 250.0) -> DataFrame:
    """Where to put further cameras so that every counter beside a road arc has one within the radius, most useful first."""
    f = Feeds.load(spark, root)
    sites = M.close_bike_car(f.counter, f.arc).groupBy("coordinates").agg(F.count(F.lit(1)).alias("readings"))
    sites = catalog.with_point(sites, "coordinates").drop("readings")
    cameras = catalog.usable(catalog.camera_sites(f.camera)).select(F.col("lon").alias("cam_lon"), F.col("lat").alias("cam_lat"))
    covered = pairs_within(sites, cameras, radius_m, right_point=("cam_lon", "cam_lat")).select("coordinates")
    shared_dir(spark)
    left = sites.join(covered, "coordinates", "left_anti").checkpoint()
    near = pairs_within(left, left.toDF("other", "other_lon", "other_lat"), radius_m, right_point=("other_lon", "other_lat"))
    plan = greedy_cover(near.select(F.col("coordinates").alias("place"), F.col("other").alias("covers")))
    return plan.select("step", F.col("place").alias("coordinates"), F.col("covers").alias("new_places"))


def traffic_year_on_year(readings: DataFrame) -> DataFrame:
    """Flow of each month against the same calendar month of the latest earlier year that has readings.

    ``readings`` are those of all years (see :func:`kerbside.plans.landing.assemble_road_readings`).
    Only arcs and hours of the day with readings in both months count, so new
    and silent arcs do not move the result.
    """
    rows = readings.where("iu_ac != '' and t_1h is not null and q is not null")
    slots = rows.groupBy(utc_month("t_1h").alias("month"), "iu_ac", F.hour("t_1h").alias("hour")).agg(F.avg("q").alias("flow"))
    shared_dir(readings.sparkSession)
    slots = slots.checkpoint()
    months = slots.select("month").distinct()
    earlier = months.select(F.col("month").alias("earlier"))
    same_month = (F.month("month") == F.month("earlier")) & (F.col("earlier") < F.col("month"))
    compared = months.join(earlier, same_month, "left").groupBy("month").agg(F.max("earlier").alias("compared_month"))  # one row per month
    before = slots.select(F.col("month").alias("compared_month"), "iu_ac", "hour", F.col("flow").alias("previous"))
    both = slots.join(F.broadcast(compared), "month").join(before, ["compared_month", "iu_ac", "hour"])
    sums = both.groupBy("month").agg(F.count(F.lit(1)).alias("slots"), F.sum("flow").alias("flow"), F.sum("previous").alias("previous_flow"))
    return compared.join(sums, "month", "left").select(
        "month", "compared_month", F.coalesce("slots", F.lit(0)).cast("long").alias("slots"), "flow", "previous_flow",
        F.when(F.col("previous_flow") != 0, F.col("flow") / F.col("previous_flow")).alias("ratio"))
