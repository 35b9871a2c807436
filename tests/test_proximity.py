"""The grid-based spatial join against brute force, on made-up points.

Points are generated for the test: random clusters, points at the poles,
on both sides of the antimeridian and on exact cell boundaries.
"""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.functions.geo import EARTH_RADIUS_M
from kerbside.operators.proximity import nearest_within, pairs_within


def _dist(a, b):
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2)
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def _brute(left, right, radius):
    return {(i, j) for i, a in left for j, b in right if _dist(a, b) < radius}


def _frames(spark, left, right):
    l = spark.createDataFrame([(i, lon, lat) for i, (lon, lat) in left], "lid long, lon double, lat double")
    r = spark.createDataFrame([(j, lon, lat) for j, (lon, lat) in right],
                              "rid long, rlon double, rlat double")
    return l, r


def _near(lon, lat, metres, rng):
    dlat = rng.uniform(-metres, metres) / 111_195.0
    scale = max(math.cos(math.radians(lat)), 1e-6)
    dlon = rng.uniform(-metres, metres) / (111_195.0 * scale)
    lon2 = ((lon + dlon + 180) % 360) - 180
    return lon2, max(-90.0, min(90.0, lat + dlat))


SPECIAL = [(0.0, 90.0), (123.0, 90.0), (0.0, -90.0), (179.9999, 0.0), (-179.9999, 0.0),
           (180.0, 10.0), (-180.0, 10.0), (2.35, 48.86), (2.3500001, 48.86)]


@settings(max_examples=15, deadline=None)
@given(seed=st.integers(0, 10_000), radius=st.sampled_from([10.0, 50.0, 250.0, 5000.0]))
def test_pairs_within_equals_brute_force(spark, seed, radius):
    rng = random.Random(seed)
    centres = SPECIAL + [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(4)]
    left = [(i, _near(*rng.choice(centres), radius * 2, rng)) for i in range(40)]
    right = [(j, _near(*rng.choice(centres), radius * 2, rng)) for j in range(40)]
    l, r = _frames(spark, left, right)
    got = {(row.lid, row.rid) for row in pairs_within(l, r, radius, right_point=("rlon", "rlat")).collect()}
    assert got == _brute(left, right, radius)


def test_nearest_keeps_ties_and_ranks_like_brute_force(spark):
    rng = random.Random(3)
    left = [(i, _near(2.35, 48.86, 300, rng)) for i in range(30)]
    right = [(j, _near(2.35, 48.86, 300, rng)) for j in range(30)]
    right += [(100 + j, p) for j, p in right[:10]]  # exact duplicates make ties
    l, r = _frames(spark, left, right)
    got = {(row.lid, row.rid, row.rank)
           for row in nearest_within(l, r, "lid", 3, 250.0, right_point=("rlon", "rlat")).collect()}
    want = set()
    for i, a in left:
        ds = [(_dist(a, b), j) for j, b in right]
        for d, j in ds:
            rank = 1 + sum(1 for e, _ in ds if e < d)
            if rank <= 3 and d < 250.0:
                want.add((i, j, rank))
    assert got == want


def test_radius_equal_to_distance_excludes_pair(spark):
    left, right = [(1, (2.35, 48.86))], [(2, (2.351, 48.861))]
    d = _dist(left[0][1], right[0][1])
    l, r = _frames(spark, left, right)
    # The exact distance as Spark computes it, then used as the radius.
    exact = pairs_within(l, r, d * 2, right_point=("rlon", "rlat")).collect()[0].distance
    assert pairs_within(l, r, exact, right_point=("rlon", "rlat")).count() == 0


@pytest.mark.parametrize("name", ["close_all_traffic_bike", "merged_bike_car", "hourly_street_flow",
                                  "rolling_24h_flow", "co_located_sensor_groups"])
def test_no_python_in_plans(spark, sf0001, name):
    from kerbside.plans import analytics, jobs, models
    if name == "merged_bike_car":
        f = jobs.Feeds.load(spark, sf0001)
        pairs = models.close_bike_car(f.counter, f.arc)
        df = models.merged_bike_car(models.selected_car_bike(f.arc, pairs),
                                    models.selected_bike_car(f.counter, pairs))
    else:
        df = getattr(jobs, name, None) or getattr(analytics, name)
        df = df(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInArrow",
                        "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert python_node not in plan


@settings(max_examples=8, deadline=None)
@given(seed=st.integers(0, 10_000), radius=st.sampled_from([5.0, 50.0, 300.0]))
def test_link_edges_give_brute_force_components(spark, seed, radius):
    from kerbside.operators.components import connected_components
    from kerbside.operators.proximity import link_edges

    rng = random.Random(seed)
    centres = SPECIAL + [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(2)]
    pts = [(i, _near(*rng.choice(centres), radius * rng.choice([0.2, 1.0, 3.0]), rng))
           for i in range(60)]
    df = spark.createDataFrame([(i, lon, lat) for i, (lon, lat) in pts], "id long, lon double, lat double")
    labels = connected_components(df.select("id"), link_edges(df, radius))
    got = {}
    for r in labels.collect():
        got.setdefault(r.component, set()).add(r.id)
    parent = {i: i for i, _ in pts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in range(len(pts)):
        for b in range(a + 1, len(pts)):
            if _dist(pts[a][1], pts[b][1]) < radius:
                parent[find(a)] = find(b)
    want = {}
    for i, _ in pts:
        want.setdefault(find(i), set()).add(i)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))
