"""Jobs of the proximity, selection and dashboard models.

Each job takes a session and the folder that holds the feed tables
(``arc_readings``, ``counter_readings``, ``camera_counts``), builds its
model from :mod:`kerbside.plans.models` and either stores it (proximity and
dashboard tables, fully replaced below the shared folder) or exposes it as
a named view (selections).  :func:`refresh_models` rebuilds all fourteen in
dependency order, reading each stored upstream table instead of recomputing
it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.plans import models as M
from kerbside.session import configure, shared_dir, warehouse_path
from kerbside.sources.lake import expose_view, read_table, store_table


@dataclass
class Feeds:
    """The three feed tables of one lake."""

    arc: DataFrame
    counter: DataFrame
    camera: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Feeds":
        configure(spark)
        return cls(read_table(spark, root, "arc_readings"),
                   read_table(spark, root, "counter_readings"),
                   read_table(spark, root, "camera_counts"))


def _store(spark: SparkSession, df: DataFrame, name: str, sort_by=None,
           path: str | None = None) -> DataFrame:
    return store_table(df, path or warehouse_path(spark, name), sort_by=sort_by)


def _once(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """Checkpoint a small proximity result that several selections reuse.

    It is computed once and read back from the shared folder, instead of
    re-running the spatial join for every selection built on it.
    """
    shared_dir(spark)
    return pairs.checkpoint()


# ---------------------------------------------------------------- proximity

def close_all_traffic_bike(spark: SparkSession, root: str, k: int = 3, radius_m: float = 250.0,
                           order: str = "lonlat") -> DataFrame:
    """Store the camera-to-counter proximity table (k=3, under 250 m)."""
    f = Feeds.load(spark, root)
    return _store(spark, M.close_all_traffic_bike(f.camera, f.counter, k, radius_m, order),
                  "close_all_traffic_bike", M.CLOSE_ALL_TRAFFIC_BIKE_ORDER)


def close_all_traffic_car(spark: SparkSession, root: str, k: int = 1, radius_m: float = 100.0,
                          order: str = "lonlat") -> DataFrame:
    """Store the camera-to-arc proximity table (nearest, under 100 m)."""
    f = Feeds.load(spark, root)
    return _store(spark, M.close_all_traffic_car(f.camera, f.arc, k, radius_m, order),
                  "close_all_traffic_car", M.CLOSE_ALL_TRAFFIC_CAR_ORDER)


def close_bike_car(spark: SparkSession, root: str, k: int = 1, radius_m: float = 50.0,
                   order: str = "lonlat") -> DataFrame:
    """Store the counter-to-arc proximity table (nearest, under 50 m)."""
    f = Feeds.load(spark, root)
    return _store(spark, M.close_bike_car(f.counter, f.arc, k, radius_m, order),
                  "close_bike_car", M.CLOSE_BIKE_CAR_ORDER)


def close_triple(spark: SparkSession, root: str) -> DataFrame:
    """Store the cameras that have both a nearby counter and a nearby arc."""
    f = Feeds.load(spark, root)
    return _store(spark, M.close_triple(M.close_all_traffic_bike(f.camera, f.counter),
                                        M.close_all_traffic_car(f.camera, f.arc)), "close_triple")


def closest_triple_site(spark: SparkSession, root: str) -> DataFrame:
    """The camera site whose nearest counter and arc are closest together."""
    f = Feeds.load(spark, root)
    return M.closest_triple_site(M.close_all_traffic_bike(f.camera, f.counter),
                                 M.close_all_traffic_car(f.camera, f.arc))


def sensors_within_radius(spark: SparkSession, root: str, radius_m: float = 200.0) -> DataFrame:
    """Every counter and arc entry pair closer than ``radius_m``."""
    f = Feeds.load(spark, root)
    return M.sensors_within_radius(f.counter, f.arc, radius_m)


def test_run_proximity(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Development run of the camera-to-counter model, its ``n`` farthest matches."""
    f = Feeds.load(spark, root)
    return M.test_run_cap(M.close_all_traffic_bike(f.camera, f.counter), n)


# ---------------------------------------------------------------- selections

def selected_all_traffic_car(spark: SparkSession, root: str) -> DataFrame:
    """Camera readings of the sites with a road arc within 100 m (named view)."""
    f = Feeds.load(spark, root)
    return expose_view(M.selected_all_traffic_car(f.camera, M.close_all_traffic_car(f.camera, f.arc)),
                       "selected_all_traffic_car")


def selected_car_all_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Road readings of the arcs matched to a camera, once per listed street name (named view)."""
    f = Feeds.load(spark, root)
    return expose_view(M.selected_car_all_traffic(f.arc, M.close_all_traffic_car(f.camera, f.arc)),
                       "selected_car_all_traffic")


def selected_car_bike(spark: SparkSession, root: str) -> DataFrame:
    """Road readings of every arc on a street with an arc matched to a counter (named view)."""
    f = Feeds.load(spark, root)
    return expose_view(M.selected_car_bike(f.arc, M.close_bike_car(f.counter, f.arc)),
                       "selected_car_bike")


def selected_bike_car(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts of the counters matched to an arc, directions summed per site (named view)."""
    f = Feeds.load(spark, root)
    return expose_view(M.selected_bike_car(f.counter, M.close_bike_car(f.counter, f.arc)),
                       "selected_bike_car")


def _triple(f: Feeds) -> DataFrame:
    triple = M.close_triple(M.close_all_traffic_bike(f.camera, f.counter),
                            M.close_all_traffic_car(f.camera, f.arc))
    return _once(f.arc.sparkSession, triple)


def selected_all_traffic_triple(spark: SparkSession, root: str) -> DataFrame:
    """Camera readings of the smallest three-sensor site label (named view)."""
    f = Feeds.load(spark, root)
    return expose_view(M.selected_all_traffic_triple(f.camera, _triple(f)),
                       "selected_all_traffic_triple")


def selected_car_triple(spark: SparkSession, root: str) -> DataFrame:
    """Road readings of the arc of the smallest three-sensor (arc, street) pair (named view)."""
    f = Feeds.load(spark, root)
    return expose_view(M.selected_car_triple(f.arc, _triple(f)), "selected_car_triple")


def selected_bike_triple(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts of the two smallest three-sensor counter names, directions summed (named view)."""
    f = Feeds.load(spark, root)
    return expose_view(M.selected_bike_triple(f.counter, _triple(f)), "selected_bike_triple")


# ---------------------------------------------------------------- dashboards

def merged_bike_car(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the road-and-bicycle dashboard table, sorted by street, state, counter.

    ``path`` overrides the table location (by default below the shared folder).
    """
    f = Feeds.load(spark, root)
    pairs = _once(spark, M.close_bike_car(f.counter, f.arc))
    return _store(spark, M.merged_bike_car(M.selected_car_bike(f.arc, pairs),
                                           M.selected_bike_car(f.counter, pairs)),
                  "merged_bike_car", M.MERGED_BIKE_CAR_ORDER, path)


def merged_all_traffic_car(spark: SparkSession, root: str) -> DataFrame:
    """Store the camera-and-road dashboard table."""
    f = Feeds.load(spark, root)
    pairs = _once(spark, M.close_all_traffic_car(f.camera, f.arc))
    return _store(spark, M.merged_all_traffic_car(M.selected_all_traffic_car(f.camera, pairs),
                                                  M.selected_car_all_traffic(f.arc, pairs), in_order=True),
                  "merged_all_traffic_car")


def merged_triple(spark: SparkSession, root: str) -> DataFrame:
    """Store the three-feed dashboard table of the three-sensor sites."""
    f = Feeds.load(spark, root)
    triple = _triple(f)
    return _store(spark, M.merged_triple(M.selected_all_traffic_triple(f.camera, triple),
                                         M.selected_car_triple(f.arc, triple),
                                         M.selected_bike_triple(f.counter, triple)),
                  "merged_triple", M.MERGED_TRIPLE_ORDER)


def mart_slice(spark: SparkSession, root: str, mode: str | None = None,
               street: str | None = None) -> DataFrame:
    """One vehicle class and street of the camera-car dashboard.

    What is left out is chosen so that there are rows: the first class in order,
    and the first street with readings of the class.
    """
    f = Feeds.load(spark, root)
    pairs = _once(spark, M.close_all_traffic_car(f.camera, f.arc))
    cameras, roads = M.selected_all_traffic_car(f.camera, pairs), M.selected_car_all_traffic(f.arc, pairs)
    if mode is None or street is None:
        mode, street = M.first_slice(cameras, roads, mode, street)
    merged = M.merged_all_traffic_car(cameras, roads)
    return M.mart_slice(merged, mode, street)


def paired_bike_car(spark: SparkSession, root: str) -> DataFrame:
    """Store each counter site next to its matched arc, hour by hour."""
    f = Feeds.load(spark, root)
    return _store(spark, M.paired_bike_car(f.counter, f.arc, M.close_bike_car_with_arc(f.counter, f.arc)),
                  "paired_bike_car")


def bike_car_hourly_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of hourly bicycle counts and matched-arc flow per counter site."""
    f = Feeds.load(spark, root)
    paired = M.paired_bike_car(f.counter, f.arc, M.close_bike_car_with_arc(f.counter, f.arc))
    return M.hourly_correlation(paired)


def paired_camera_car(spark: SparkSession, root: str) -> DataFrame:
    """Store each camera site next to its matched arc, hour by hour, lanes merged."""
    f = Feeds.load(spark, root)
    return _store(spark, M.paired_camera_car(f.camera, f.arc, M.close_all_traffic_car(f.camera, f.arc)),
                  "paired_camera_car")


def paired_camera_bike(spark: SparkSession, root: str) -> DataFrame:
    """Bicycles seen by each camera next to its nearby counters, hour by hour."""
    f = Feeds.load(spark, root)
    return M.paired_camera_bike(f.camera, f.counter, M.close_all_traffic_bike(f.camera, f.counter))


# ---------------------------------------------------------------- whole refresh

def refresh_models(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all fourteen models in dependency order.

    Proximity tables are stored first and read back, so the selections and
    dashboards start from four small stored tables instead of re-running
    the spatial joins.  Returns one row per model with its row count.
    """
    f = Feeds.load(spark, root)
    cam_bike = _store(spark, M.close_all_traffic_bike(f.camera, f.counter),
                      "close_all_traffic_bike", M.CLOSE_ALL_TRAFFIC_BIKE_ORDER)
    cam_car = _store(spark, M.close_all_traffic_car(f.camera, f.arc), "close_all_traffic_car",
                     M.CLOSE_ALL_TRAFFIC_CAR_ORDER)
    bike_car = _store(spark, M.close_bike_car(f.counter, f.arc), "close_bike_car",
                      M.CLOSE_BIKE_CAR_ORDER)
    triple = _store(spark, M.close_triple(cam_bike, cam_car), "close_triple")
    built = {
        "close_all_traffic_bike": cam_bike, "close_all_traffic_car": cam_car,
        "close_bike_car": bike_car, "close_triple": triple,
        "selected_all_traffic_car": M.selected_all_traffic_car(f.camera, cam_car),
        "selected_car_all_traffic": M.selected_car_all_traffic(f.arc, cam_car),
        "selected_car_bike": M.selected_car_bike(f.arc, bike_car),
        "selected_bike_car": M.selected_bike_car(f.counter, bike_car),
        "selected_all_traffic_triple": M.selected_all_traffic_triple(f.camera, triple),
        "selected_car_triple": M.selected_car_triple(f.arc, triple),
        "selected_bike_triple": M.selected_bike_triple(f.counter, triple),
    }
    for name in list(built)[4:]:
        built[name] = expose_view(built[name], name)
    built["merged_bike_car"] = _store(
        spark, M.merged_bike_car(built["selected_car_bike"], built["selected_bike_car"]),
        "merged_bike_car", M.MERGED_BIKE_CAR_ORDER)
    built["merged_all_traffic_car"] = _store(
        spark, M.merged_all_traffic_car(built["selected_all_traffic_car"],
                                        built["selected_car_all_traffic"], in_order=True),
        "merged_all_traffic_car")
    built["merged_triple"] = _store(
        spark, M.merged_triple(built["selected_all_traffic_triple"], built["selected_car_triple"],
                               built["selected_bike_triple"]),
        "merged_triple", M.MERGED_TRIPLE_ORDER)
    stored = {"close_all_traffic_bike", "close_all_traffic_car", "close_bike_car", "close_triple",
              "merged_bike_car", "merged_all_traffic_car", "merged_triple"}
    rows = [(name, "table" if name in stored else "view", df.count()) for name, df in built.items()]
    return spark.createDataFrame(rows, "model string, kind string, row_count bigint")
