"""Dashboard, quality and summary jobs against expected-result SQL run in DuckDB."""

from __future__ import annotations

import math

import pytest

from kerbside.plans import analytics as A
from kerbside.plans import analytics_sql as S
from tests.conftest import assert_same_rows, duck

CASES = [
    ("arc_catalog", S.ARC_CATALOG),
    ("counter_catalog", S.COUNTER_CATALOG),
    ("camera_catalog", S.CAMERA_CATALOG),
    ("unusable_positions", S.UNUSABLE_POSITIONS),
    ("moved_sensors", S.MOVED_SENSORS),
    ("hourly_street_flow", S.HOURLY_STREET_FLOW),
    ("daily_counter_totals", S.DAILY_COUNTER_TOTALS),
    ("camera_mode_share_daily", S.CAMERA_MODE_SHARE_DAILY),
    ("traffic_state_hours", S.TRAFFIC_STATE_HOURS),
    ("arc_completeness", S.ARC_COMPLETENESS),
    ("peak_hour_per_arc", S.PEAK_HOUR_PER_ARC),
    ("top_streets_daily", S.TOP_STREETS_DAILY),
    ("rolling_24h_flow", S.ROLLING_24H_FLOW),
    ("state_transitions", S.STATE_TRANSITIONS),
    ("congestion_episodes", S.CONGESTION_EPISODES),
    ("camera_counter_calibration", S.CAMERA_COUNTER_CALIBRATION),
    ("hour_over_hour_change", S.HOUR_OVER_HOUR_CHANGE),
    ("counter_weekday_profile", S.COUNTER_WEEKDAY_PROFILE),
    ("counter_direction_totals", S.COUNTER_DIRECTION_TOTALS),
    ("counter_direction_balance", S.COUNTER_DIRECTION_BALANCE),
    ("merge_lanes", S.MERGE_LANES),
    ("sensor_activity_spans", S.SENSOR_ACTIVITY_SPANS),
    ("arc_name_history", S.ARC_NAME_HISTORY),
    ("late_readings", S.LATE_READINGS),
    ("extract_revisions", S.EXTRACT_REVISIONS),
    ("duplicate_readings", S.DUPLICATE_READINGS),
    ("counter_outage_spells", S.COUNTER_OUTAGE_SPELLS),
    ("gap_fill_arc_series", S.GAP_FILL_ARC_SERIES),
    ("approx_heavy_arcs", S.HEAVY_ARCS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_job_matches_expected_sql(spark, request, folder, name, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(getattr(A, name)(spark, root), duck(sql, root))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_approx_distinct_within_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = {(f, d): n for f, d, n in duck(S.APPROX_EXACT_DISTINCT_SENSORS_DAILY, root)}
    got = {(r.feed, r.day): r.sensors for r in A.approx_distinct_sensors_daily(spark, root).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= (1 if n < 20 else 0.05 * n), key


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_approx_quantiles_within_rank_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    values = {}
    for arc, q in duck("SELECT iu_ac, q FROM arc_readings WHERE q IS NOT NULL", root):
        values.setdefault(arc, []).append(q)
    rows = A.approx_flow_quantiles(spark, root).collect()
    assert {r.iu_ac for r in rows} == set(values)
    for r in rows:
        xs = sorted(values[r.iu_ac])
        n = len(xs)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.ceil((p - 0.01) * n), 1), n)
            hi = min(max(math.ceil((p + 0.01) * n), 1), n)
            assert xs[lo - 1] <= v <= xs[hi - 1]


def _entries(root):
    sql = f"""
    SELECT DISTINCT feed, sensor, position, lon, lat FROM (
      SELECT 'car' AS feed, iu_ac AS sensor, geo_point_2d AS position, lon, lat
      FROM ({S.ARC_CATALOG})
      UNION ALL SELECT 'bike', nom_compteur, coordinates, lon, lat FROM ({S.COUNTER_CATALOG})
      UNION ALL SELECT 'cam', label, coordonnees_geo, lon, lat FROM ({S.CAMERA_CATALOG}))
    WHERE lon IS NOT NULL"""
    return duck(sql, root)


def _haversine(a, b):
    from kerbside.functions.geo import EARTH_RADIUS_M
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2)
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_co_located_groups_match_union_find(spark, request, folder):
    root = request.getfixturevalue(folder)
    nodes = [(f"{f}|{s}|{p}", (lon, lat), (f, s, p)) for f, s, p, lon, lat in _entries(root)]
    parent = {n: n for n, _, _ in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, (a, pa, _) in enumerate(nodes):
        for b, pb, _ in nodes[i + 1:]:
            if _haversine(pa, pb) < 50:
                parent[find(a)] = find(b)
    members = {}
    for n, _, _ in nodes:
        members.setdefault(find(n), []).append(n)
    want = []
    for n, _, key in nodes:
        group = members[find(n)]
        want.append(key + (min(group), len(group)))
    assert_same_rows(A.co_located_sensor_groups(spark, root), want)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_hourly_correlation(spark, request, folder):
    from kerbside.plans import jobs, models_sql
    root = request.getfixturevalue(folder)
    assert_same_rows(jobs.bike_car_hourly_correlation(spark, root),
                     duck(models_sql.BIKE_CAR_HOURLY_CORRELATION, root))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_merges_preserve_totals(spark, request, folder):
    from pyspark.sql import functions as F
    root = request.getfixturevalue(folder)
    cam = spark.read.parquet(f"{root}/camera_counts.parquet")
    bike = spark.read.parquet(f"{root}/counter_readings.parquet")
    lanes = A.merge_lanes(spark, root).agg(F.sum("users"), F.sum("rows")).collect()[0]
    assert lanes[0] == pytest.approx(cam.agg(F.sum("nb_usagers")).collect()[0][0])
    assert lanes[1] == cam.count()
    totals = A.counter_direction_totals(spark, root).agg(F.sum("sum_counts")).collect()[0][0]
    named = bike.where(F.col("nom_compteur").isNotNull()).agg(F.sum("sum_counts")).collect()[0][0]
    assert totals == pytest.approx(named)
    shares = A.counter_direction_balance(spark, root).groupBy("site", "day").agg(F.sum("share").alias("s"))
    assert shares.where(F.col("s").isNotNull() & (F.abs(F.col("s") - 1) > 1e-9)).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_place_mobility_sums_each_feed_on_its_own(spark, request, folder):
    root = request.getfixturevalue(folder)
    place, feeds = {}, {}
    for r in A.co_located_sensor_groups(spark, root).collect():
        place[r.feed, r.sensor, r.position] = r.group_id
        feeds.setdefault(r.group_id, set()).add(r.feed)
    want = {}
    for feed, table, key, columns in (("car", "arc_readings", "iu_ac, t_1h", "iu_ac, geo_point_2d, t_1h, q, NULL"),
                                      ("bike", "counter_readings", "id_compteur, date", "nom_compteur, coordinates, date, sum_counts, NULL"),
                                      ("cam", "camera_counts", "id_trajectoire, mode, voie, t", "label, coordonnees_geo, t, nb_usagers, mode")):
        age = "CASE extract WHEN 'snapshot_2024-02-15' THEN 0 WHEN 'monthly_2024-02' THEN 1 WHEN 'monthly_2024-03' THEN 2 END"
        current = f"SELECT DISTINCT * FROM {table} QUALIFY {age} = max({age}) OVER (PARTITION BY {key})"
        for sensor, position, hour, value, mode in duck(f"SELECT {columns} FROM ({current})", root):
            group = place.get((feed, sensor, position))
            if group is None or hour is None or len(feeds[group]) < 2:
                continue
            sums = want.setdefault((group, hour), [None] * 4)
            for i in {"car": [0], "bike": [1], "cam": [2, 3] if mode == "Vélos" else [2]}[feed]:
                sums[i] = sums[i] if value is None else (sums[i] or 0.0) + value
    assert_same_rows(A.place_mobility_hourly(spark, root), [(*k, *v) for k, v in want.items()])
