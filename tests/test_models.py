"""The fourteen models and their paired forms against brute-force DuckDB SQL."""

from __future__ import annotations

import pytest

from kerbside.plans import jobs
from kerbside.plans import models_sql as S
from tests.conftest import assert_same_rows, duck

CASES = [
    ("close_all_traffic_bike", S.CLOSE_ALL_TRAFFIC_BIKE),
    ("close_all_traffic_car", S.CLOSE_ALL_TRAFFIC_CAR),
    ("close_bike_car", S.CLOSE_BIKE_CAR),
    ("close_triple", S.CLOSE_TRIPLE),
    ("selected_all_traffic_car", S.SELECTED_ALL_TRAFFIC_CAR),
    ("selected_car_all_traffic", S.SELECTED_CAR_ALL_TRAFFIC),
    ("selected_car_bike", S.SELECTED_CAR_BIKE),
    ("selected_bike_car", S.SELECTED_BIKE_CAR),
    ("selected_all_traffic_triple", S.SELECTED_ALL_TRAFFIC_TRIPLE),
    ("selected_car_triple", S.SELECTED_CAR_TRIPLE),
    ("selected_bike_triple", S.SELECTED_BIKE_TRIPLE),
    ("merged_bike_car", S.MERGED_BIKE_CAR),
    ("merged_all_traffic_car", S.MERGED_ALL_TRAFFIC_CAR),
    ("merged_triple", S.MERGED_TRIPLE),
    ("closest_triple_site", S.CLOSEST_TRIPLE_SITE),
    ("sensors_within_radius", S.SENSORS_WITHIN_RADIUS),
    ("paired_bike_car", S.PAIRED_BIKE_CAR),
    ("paired_camera_car", S.PAIRED_CAMERA_CAR),
    ("paired_camera_bike", S.PAIRED_CAMERA_BIKE),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_model_matches_expected_sql(spark, request, folder, name, sql):
    root = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, root)
    assert_same_rows(result, duck(sql, root))


def test_refresh_models_counts(spark, sf0001):
    summary = {r["model"]: r["row_count"] for r in jobs.refresh_models(spark, sf0001).collect()}
    assert len(summary) == 14
    for name, sql in CASES[:14]:
        assert summary[name] == len(duck(sql, sf0001)), name


def test_proximity_plan_has_no_nested_loop(spark, sf0001):
    from kerbside.plans import models as M
    f = jobs.Feeds.load(spark, sf0001)
    plan = M.close_bike_car(f.counter, f.arc)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_mart_slice_is_the_dashboard_rows_of_a_street_with_traffic_of_the_class(spark, odd):
    rows = duck(S.MERGED_ALL_TRAFFIC_CAR, odd)
    mode, street = min((r[2], r[4]) for r in rows if r[2] is not None and r[4] is not None)
    expected = [r for r in rows if (r[2], r[4]) == (mode, street)]
    assert_same_rows(jobs.mart_slice(spark, odd), expected)
    assert_same_rows(jobs.mart_slice(spark, odd, mode=mode), expected)


def test_proximity_test_run_keeps_the_farthest_matches(spark, sf0001):
    distances = sorted((r["distance"] for r in jobs.close_all_traffic_bike(spark, sf0001).collect()), reverse=True)[:100]
    assert sorted((r["distance"] for r in jobs.test_run_proximity(spark, sf0001).collect()), reverse=True) == distances


def test_stored_dashboard_files_hold_its_order(spark, sf0001):
    stored = jobs.merged_bike_car(spark, sf0001)
    files = sorted(stored.inputFiles())
    rows = [r for f in files for r in spark.read.parquet(f).collect()]
    streets = [r["libelle"] for r in rows if r["libelle"] is not None]
    assert len(rows) == stored.count() and streets == sorted(streets, key=str.encode)


def test_camera_dashboard_comes_in_order_without_moving_its_product(spark):
    from kerbside.plans import models as M
    hours = [None, *(f"2024-01-0{d} 0{h}:00:00" for d in (1, 2) for h in (0, 5))]
    cams = [(t, label, mode, float(n), "1") for t in hours for label in ("b", "a", None) for mode in ("Vélos", None) for n in (2, 1, 1)]
    roads = [(t, street, float(n), None, state, "p") for t in hours[:4] for street in ("é", "z", None) for state in ("Saturé", None) for n in (3, 3)]
    cam_sel = spark.createDataFrame(cams, "t string, label string, mode string, nb_usagers double, voie string").selectExpr("cast(t as timestamp) t", "label", "mode", "nb_usagers", "voie")
    car_sel = spark.createDataFrame(roads, "t string, libelle string, q double, k double, etat_trafic string, geo_point_2d string").selectExpr("cast(t as timestamp) t_1h", "libelle", "q", "k", "etat_trafic", "geo_point_2d")
    merged = M.merged_all_traffic_car(cam_sel, car_sel, in_order=True)
    after_lists = merged._jdf.queryExecution().executedPlan().toString().split("Window")[0]
    assert "Generate" in after_lists and "Exchange" not in after_lists and "Sort" not in after_lists
    rows = merged.collect()
    assert_same_rows(M.merged_all_traffic_car(cam_sel, car_sel), rows)
    keys = [tuple((v is not None, v.encode() if isinstance(v, str) else v) for v in map(r.__getitem__, M.MERGED_ALL_TRAFFIC_CAR_ORDER)) for r in rows]
    assert len(keys) == 3 * 18 * 12 and keys == sorted(keys)
