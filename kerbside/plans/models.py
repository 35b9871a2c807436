"""The proximity, selection and dashboard models.

Proximity tables find sensors of different kinds that stand close together;
selection views keep the readings of the matched sensors; dashboard tables
line the selected feeds up in time.  Each function takes DataFrames and
returns a DataFrame; :mod:`kerbside.plans.jobs` reads the tables, stores
results and wires the models in dependency order.

Positions are read as ``"longitude,latitude"`` by default (``order``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.text import strip_last_word
from kerbside.operators.catalog import camera_sites, counter_channels, road_arcs, usable
from kerbside.operators.proximity import nearest_within, pairs_within
from kerbside.operators.selection import (
    select_by_listed_ids,
    select_readings,
    smallest_keys,
)
from kerbside.operators.series import align_in_order, align_on_time, merge_directions

# Sort orders of the stored tables: column names, or (name, ascending).
CLOSE_ALL_TRAFFIC_BIKE_ORDER = [("distance", False)]
CLOSE_ALL_TRAFFIC_CAR_ORDER = ["distance"]
CLOSE_BIKE_CAR_ORDER = ["nom_compteur"]
MERGED_BIKE_CAR_ORDER = ["libelle", "etat_trafic", "nom_compteur"]
MERGED_ALL_TRAFFIC_CAR_ORDER = ["date", "label", "mode_of_transport", "libelle", "etat_trafic"]
MERGED_TRIPLE_ORDER = ["date", "label", "mode_of_transport", "libelle", "etat_trafic", "nom_compteur"]


def _cams(camera_counts: DataFrame, order: str) -> DataFrame:
    return usable(camera_sites(camera_counts, order)).withColumnsRenamed(
        {"lon": "cam_lon", "lat": "cam_lat"})


def _counters(counter_readings: DataFrame, order: str) -> DataFrame:
    return usable(counter_channels(counter_readings, order)).withColumnsRenamed(
        {"lon": "bike_lon", "lat": "bike_lat"})


def _arcs(arc_readings: DataFrame, order: str) -> DataFrame:
    return usable(road_arcs(arc_readings, order)).withColumnsRenamed(
        {"lon": "car_lon", "lat": "car_lat"})


# ---------------------------------------------------------------- proximity

def close_all_traffic_bike(camera_counts: DataFrame, counter_readings: DataFrame,
                           k: int = 3, radius_m: float = 250.0, order: str = "lonlat") -> DataFrame:
    """Per camera site, the counters ranked 1..k by distance and closer than the radius."""
    pairs = nearest_within(_cams(camera_counts, order), _counters(counter_readings, order),
                           "label", k, radius_m, ("cam_lon", "cam_lat"), ("bike_lon", "bike_lat"))
    return pairs.select("label", "coordonnees_geo", "nom_compteur", "coordinates",
                        "distance", "rank")


def close_all_traffic_car(camera_counts: DataFrame, arc_readings: DataFrame,
                          k: int = 1, radius_m: float = 100.0, order: str = "lonlat") -> DataFrame:
    """Per camera site, the nearest road arc (ties kept) closer than the radius."""
    pairs = nearest_within(_cams(camera_counts, order), _arcs(arc_readings, order),
                           "label", k, radius_m, ("cam_lon", "cam_lat"), ("car_lon", "car_lat"))
    return pairs.select("label", "coordonnees_geo", "iu_ac", "libelle", "geo_point_2d",
                        "distance", "rank")


def close_bike_car_with_arc(counter_readings: DataFrame, arc_readings: DataFrame,
                            k: int = 1, radius_m: float = 50.0, order: str = "lonlat") -> DataFrame:
    """Per counter name, the nearest road arc closer than the radius, arc id kept."""
    pairs = nearest_within(_counters(counter_readings, order), _arcs(arc_readings, order),
                           "nom_compteur", k, radius_m, ("bike_lon", "bike_lat"),
                           ("car_lon", "car_lat"))
    return pairs.select("nom_compteur", "coordinates", "iu_ac", "libelle", "geo_point_2d",
                        "distance", "rank")


def close_bike_car(counter_readings: DataFrame, arc_readings: DataFrame,
                   k: int = 1, radius_m: float = 50.0, order: str = "lonlat") -> DataFrame:
    """Per counter name, the nearest road arc closer than the radius.

    The arc id is not part of the result, so two tied arcs with the same
    street and position give two identical rows; both are kept.
    """
    return close_bike_car_with_arc(counter_readings, arc_readings, k, radius_m, order).drop("iu_ac")


def close_triple(bike_pairs: DataFrame, car_pairs: DataFrame) -> DataFrame:
    """Camera sites near both a counter and an arc: every pair of matches per label."""
    b = bike_pairs.select("label", "nom_compteur")
    c = car_pairs.select("label", "libelle", "iu_ac")
    return b.join(c, "label", "inner").select("label", "nom_compteur", "libelle", "iu_ac")


def closest_triple_site(bike_pairs: DataFrame, car_pairs: DataFrame) -> DataFrame:
    """The one camera site whose nearest counter and arc are closest in total.

    Ties are broken by label, counter name, arc id and street, ascending.
    The pick is a distributed top-1, so no group is gathered in one place.
    """
    b = bike_pairs.select("label", "nom_compteur", F.col("distance").alias("bike_distance"))
    c = car_pairs.select("label", "iu_ac", "libelle", F.col("distance").alias("car_distance"))
    scored = b.join(c, "label", "inner").withColumn(
        "total_distance", F.col("bike_distance") + F.col("car_distance"))
    return (scored.orderBy(F.col("total_distance").asc(), F.col("label").asc(),
                           F.col("nom_compteur").asc(), F.col("iu_ac").asc_nulls_first(),
                           F.col("libelle").asc_nulls_first())
            .limit(1)
            .select("label", "nom_compteur", "iu_ac", "libelle", "bike_distance",
                    "car_distance", "total_distance"))


def sensors_within_radius(counter_readings: DataFrame, arc_readings: DataFrame,
                          radius_m: float = 200.0, order: str = "lonlat") -> DataFrame:
    """Every counter entry and arc entry closer than the radius, unranked."""
    pairs = pairs_within(_counters(counter_readings, order), _arcs(arc_readings, order),
                         radius_m, ("bike_lon", "bike_lat"), ("car_lon", "car_lat"))
    return pairs.select("nom_compteur", "coordinates", "iu_ac", "libelle", "geo_point_2d",
                        "distance")


def test_run_cap(pairs: DataFrame, n: int = 100) -> DataFrame:
    """Development cap of a proximity table: its ``n`` farthest matches."""
    return pairs.orderBy(F.col("distance").desc()).limit(n)


# ---------------------------------------------------------------- selections

CAM_COLUMNS = ["t", "label", "mode", "nb_usagers", "voie"]
CAR_COLUMNS = ["iu_ac", "libelle", "t_1h", "q", "k", "etat_trafic", "geo_point_2d"]


def selected_all_traffic_car(camera_counts: DataFrame, car_pairs: DataFrame) -> DataFrame:
    """Camera readings of the sites that have a road arc nearby."""
    return select_readings(camera_counts, car_pairs, "label").select(*CAM_COLUMNS)


def selected_car_all_traffic(arc_readings: DataFrame, car_pairs: DataFrame) -> DataFrame:
    """Readings of arcs matched to a camera, once per street name listed for the arc."""
    return select_by_listed_ids(arc_readings, car_pairs, "iu_ac",
                                ["iu_ac", "libelle"]).select(*CAR_COLUMNS)


def selected_car_bike(arc_readings: DataFrame, bike_car_pairs: DataFrame) -> DataFrame:
    """Readings of every arc on a street that has an arc matched to a counter."""
    return select_readings(arc_readings, bike_car_pairs, "libelle").select(*CAR_COLUMNS[1:])


def selected_bike_car(counter_readings: DataFrame, bike_car_pairs: DataFrame) -> DataFrame:
    """Hourly counts of the matched counters, direction channels summed per site."""
    chosen = select_readings(counter_readings, bike_car_pairs, "nom_compteur")
    return merge_directions(chosen).select("nom_compteur", "date", "sum_counts")


def selected_all_traffic_triple(camera_counts: DataFrame, triple: DataFrame) -> DataFrame:
    """Camera readings of the smallest label of the three-sensor sites."""
    return select_readings(camera_counts, smallest_keys(triple, ["label"], 1), "label") \
        .select(*CAM_COLUMNS)


def selected_car_triple(arc_readings: DataFrame, triple: DataFrame) -> DataFrame:
    """Readings of the arc of the smallest (iu_ac, libelle) pair, whatever their street."""
    return select_readings(arc_readings, smallest_keys(triple, ["iu_ac", "libelle"], 1), "iu_ac") \
        .select(*CAR_COLUMNS)


def selected_bike_triple(counter_readings: DataFrame, triple: DataFrame, n: int = 2) -> DataFrame:
    """Hourly counts of the two smallest counter names of the three-sensor sites."""
    chosen = select_readings(counter_readings, smallest_keys(triple, ["nom_compteur"], n),
                             "nom_compteur")
    return merge_directions(chosen).select("nom_compteur", "date", "sum_counts")


# ---------------------------------------------------------------- dashboards

def merged_bike_car(car_sel: DataFrame, bike_sel: DataFrame) -> DataFrame:
    """Road readings and direction-summed counts of the same hour (time-only join)."""
    b = car_sel.select("libelle", F.col("q").alias("car_debit"), F.col("k").alias("road_occupation"),
                       "etat_trafic", "geo_point_2d", "t_1h")
    c = bike_sel.select("nom_compteur", F.col("sum_counts").alias("bike_users"), "date")
    return align_on_time(b, c, "t_1h", "date").select(
        "libelle", "car_debit", "road_occupation", "etat_trafic", "geo_point_2d",
        "nom_compteur", "bike_users", "date")


def merged_all_traffic_car(cam_sel: DataFrame, car_sel: DataFrame, in_order: bool = False) -> DataFrame:
    """Camera readings and road readings of the same hour (time-only join).

    With ``in_order`` the rows come in ``MERGED_ALL_TRAFFIC_CAR_ORDER``.
    """
    a = cam_sel.select(F.col("t").alias("date"), "label", F.col("mode").alias("mode_of_transport"),
                       F.col("nb_usagers").alias("multimod_users"))
    b = car_sel.select("libelle", F.col("q").alias("car_debit"), F.col("k").alias("road_occupation"),
                       "etat_trafic", "geo_point_2d", "t_1h")
    merged = (align_in_order(a, b, "date", "t_1h", ["label", "mode_of_transport"], ["libelle", "etat_trafic"])
              if in_order else align_on_time(a, b, "date", "t_1h"))
    return merged.select(
        "date", "label", "mode_of_transport", "multimod_users", "libelle", "car_debit",
        "road_occupation", "etat_trafic", "geo_point_2d", "t_1h")


def merged_triple(cam_sel: DataFrame, car_sel: DataFrame, bike_sel: DataFrame) -> DataFrame:
    """One camera, one arc and two counters lined up hour by hour."""
    a = cam_sel.select(F.col("t").alias("date"), "label", F.col("mode").alias("mode_of_transport"),
                       F.col("nb_usagers").alias("multimod_users"))
    b = car_sel.select("libelle", F.col("q").alias("car_debit"), F.col("k").alias("road_occupation"),
                       "etat_trafic", "geo_point_2d", "t_1h")
    c = bike_sel.select("nom_compteur", F.col("sum_counts").alias("bike_users"),
                        F.col("date").alias("_bike_date"))
    ab = align_on_time(a, b, "date", "t_1h")
    return align_on_time(ab, c, "date", "_bike_date").select(
        "date", "label", "mode_of_transport", "multimod_users", "libelle", "car_debit",
        "road_occupation", "etat_trafic", "geo_point_2d", "nom_compteur", "bike_users")


def first_slice(cam_sel: DataFrame, car_sel: DataFrame, mode: str | None = None, street: str | None = None) -> tuple[str, str]:
    """The first vehicle class, and its first street, with rows in the camera-car dashboard.

    A class or street that is given stays.  All readings of an hour meet, so the
    hour's first class and first street do, and the dashboard itself is not needed.
    """
    def firsts(readings: DataFrame, time: str, column: str, value: str | None) -> DataFrame:
        wanted = F.col(column).isNotNull() if value is None else F.col(column) == value
        return readings.where(wanted).groupBy(F.col(time).alias("_time")).agg(F.min(column).alias(column))

    both = firsts(cam_sel, "t", "mode", mode).join(firsts(car_sel, "t_1h", "libelle", street), "_time")
    first = both.agg(F.min(F.struct("mode", "libelle"))).first()[0] or ("", "")
    return mode or first[0], street or first[1]


def mart_slice(merged: DataFrame, mode: str, street: str) -> DataFrame:
    """One vehicle class and one street of the camera-car dashboard (byte-exact)."""
    return merged.where((F.col("mode_of_transport") == F.lit(mode)) & (F.col("libelle") == F.lit(street)))


# ---------------------------------------------------------------- paired forms

def paired_bike_car(counter_readings: DataFrame, arc_readings: DataFrame,
                    bike_car_arc_pairs: DataFrame) -> DataFrame:
    """Each counter site compared only with the arc matched to it, hour by hour.

    Counts are summed per (site, arc, hour) over the channels paired with
    that arc, then joined to that arc's readings on (arc, hour); the join
    key includes the hour, so a busy arc spreads over many partitions.
    Readings of other arcs are dropped before they are shuffled.
    """
    pairs = bike_car_arc_pairs.select("nom_compteur", "iu_ac").distinct()
    bike = (counter_readings.select("nom_compteur", "date", "sum_counts")
            .join(pairs, "nom_compteur", "inner")
            .groupBy(strip_last_word("nom_compteur").alias("site"), F.col("iu_ac").alias("_arc"),
                     F.col("date"))
            .agg(F.sum("sum_counts").alias("bike_users")))
    car = select_readings(arc_readings, pairs, "iu_ac").select(
        F.col("iu_ac").alias("_car_arc"), "t_1h", "libelle", "q", "k", "etat_trafic")
    joined = bike.join(car, (F.col("_arc") == F.col("_car_arc")) & (F.col("date") == F.col("t_1h")),
                       "inner")
    return joined.select(F.col("site").alias("nom_compteur"), F.col("_arc").alias("iu_ac"), "date",
                         "bike_users", "libelle", F.col("q").alias("car_debit"),
                         F.col("k").alias("road_occupation"), "etat_trafic")


def hourly_correlation(paired: DataFrame) -> DataFrame:
    """Per (site, arc): rows with both values, and their Pearson correlation.

    The correlation is NULL under three such rows or when either side is constant.
    """
    both = F.col("bike_users").isNotNull() & F.col("car_debit").isNotNull()
    bike = F.when(both, F.col("bike_users"))
    car = F.when(both, F.col("car_debit"))
    stats = paired.groupBy("nom_compteur", "iu_ac").agg(
        F.count(F.when(both, F.lit(1))).alias("n"), F.corr(bike, car).alias("_r"),
        F.var_samp(bike).alias("_vb"), F.var_samp(car).alias("_vc"))
    ok = (F.col("n") >= 3) & (F.col("_vb") > 0) & (F.col("_vc") > 0)
    return stats.select("nom_compteur", "iu_ac", "n", F.when(ok, F.col("_r")).alias("correlation"))


def paired_camera_car(camera_counts: DataFrame, arc_readings: DataFrame,
                      car_pairs: DataFrame) -> DataFrame:
    """Each camera site compared only with its matched arc, hour by hour, lanes merged."""
    pairs = car_pairs.select("label", "iu_ac").distinct()
    cam = (select_readings(camera_counts, pairs, "label")
           .groupBy("label", "t", "mode").agg(F.sum("nb_usagers").alias("users"))
           .join(pairs, "label", "inner"))
    car = select_readings(arc_readings, pairs, "iu_ac").select(
        F.col("iu_ac").alias("_car_arc"), "t_1h", "libelle", "q", "k", "etat_trafic")
    joined = cam.join(car, (F.col("iu_ac") == F.col("_car_arc")) & (F.col("t") == F.col("t_1h")),
                      "inner")
    return joined.select("label", "iu_ac", F.col("t").alias("date"),
                         F.col("mode").alias("mode_of_transport"),
                         F.col("users").alias("multimod_users"), "libelle",
                         F.col("q").alias("car_debit"), F.col("k").alias("road_occupation"),
                         "etat_trafic")


def paired_camera_bike(camera_counts: DataFrame, counter_readings: DataFrame,
                       bike_pairs: DataFrame, bike_mode: str = "Vélos") -> DataFrame:
    """Bicycles seen by each camera site next to the counts of its nearby counters.

    Every hour a camera reported counts as a camera row; its bicycle figure
    is NULL when that hour has no non-NULL bicycle count.
    """
    pairs = bike_pairs.select("label", "nom_compteur").distinct()
    bikes = F.when(F.col("mode") == F.lit(bike_mode), F.col("nb_usagers"))
    cam = (select_readings(camera_counts, pairs, "label")
           .groupBy("label", "t").agg(F.sum(bikes).alias("camera_bikes")))
    bike = (select_readings(counter_readings, pairs, "nom_compteur")
            .groupBy(F.col("nom_compteur").alias("_counter"), "date")
            .agg(F.sum("sum_counts").alias("counter_bikes")))
    cam_pairs = cam.join(pairs, "label", "inner")
    joined = cam_pairs.join(bike, (F.col("nom_compteur") == F.col("_counter"))
                            & (F.col("t") == F.col("date")), "inner")
    return joined.select("label", "nom_compteur", "date", "camera_bikes", "counter_bikes")
