"""Planning reports and data tests against expected-result SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pytest

from kerbside.functions.geo import EARTH_RADIUS_M
from kerbside.functions.shapes import line_length_m
from kerbside.operators.coverage import greedy_cover
from kerbside.plans import data_tests, planning
from kerbside.plans import planning_sql as S
from kerbside.plans.analytics_sql import CAMERA_CATALOG
from kerbside.plans.models_sql import CLOSE_BIKE_CAR
from tests.conftest import assert_same_rows, duck

CASES = [(planning.street_vehicle_kilometres, S.STREET_VEHICLE_KILOMETRES), (planning.closure_diversion, S.CLOSURE_DIVERSION),
         (data_tests.source_data_tests, S.SOURCE_DATA_TESTS)]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_job_matches_expected_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(sql, root))


def metres(a, b):
    (lon1, lat1), (lon2, lat2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1, h)))


def test_only_lines_in_range_have_a_length(spark):
    line = [[2.0, 48.0], [2.1, 48.0], [2.1, 48.2]]
    good = json.dumps({"type": "LineString", "coordinates": line})
    bad = [None, "", "{", "[]", json.dumps({"type": "Point", "coordinates": [1, 2]}), json.dumps({"type": "LineString", "coordinates": line[:1]}),
           json.dumps({"type": "LineString", "coordinates": [[2, 48], [200, 48]]}), json.dumps({"type": "LineString", "coordinates": [[2, 48], [2, 48, 1]]}),
           json.dumps({"type": "LineString", "coordinates": [[2, 48], [None, 48]]}), json.dumps({"coordinates": line}), '{"type": "LineString", "coordinates": [[2, 48], [NaN, 48]]}']
    rows = spark.createDataFrame([(s,) for s in [good, good.replace(" ", "\n "), *bad]], "shape string").select(line_length_m("shape")).collect()
    want = metres(line[0], line[1]) + metres(line[1], line[2])
    assert [round(r[0], 6) for r in rows[:2]] == [round(want, 6)] * 2 and all(r[0] is None for r in rows[2:])


def one_by_one(covers: dict) -> list:
    plan, left = [], set(covers)
    while left:
        gain, place = min((-len(covers[p] & left), p) for p in left)
        plan.append((len(plan) + 1, place, -gain))
        left -= covers[place]
    return plan


@pytest.mark.parametrize("seed", range(4))
def test_cover_equals_the_one_by_one_method(spark, seed):
    import random
    rng = random.Random(seed)
    points = {f"p{i:03}": (rng.random() * 6, rng.random() * 6) for i in range(120)}
    near = {a: {b for b in points if math.dist(points[a], points[b]) < 0.7} for a in points}
    links = spark.createDataFrame([(a, b) for a, bs in near.items() for b in bs], "place string, covers string")
    assert sorted(tuple(r) for r in greedy_cover(links).collect()) == one_by_one(near)
    assert greedy_cover(links.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_camera_plan_equals_the_one_by_one_method(spark, request, folder):
    root = request.getfixturevalue(folder)
    point = lambda text: tuple(float(x) for x in text.split(","))
    cameras = [(lon, lat) for _, _, lon, lat in duck(CAMERA_CATALOG, root) if lon is not None]
    places = {r[1] for r in duck(CLOSE_BIKE_CAR, root)}
    places = {p for p in places if all(metres(point(p), c) >= 250 for c in cameras)}
    near = {a: {b for b in places if metres(point(a), point(b)) < 250} for a in places}
    assert sorted((r.step, r.coordinates, r.new_places) for r in planning.new_camera_plan(spark, root).collect()) == one_by_one(near)


def archive_lines() -> list[tuple]:
    """Archive lines made up for the test: formats that change, empty and missing columns, lines to leave out."""
    years = {2019: ["a;t;k;e;old", "1;2019-01-01T10:00:00+01:00;1.5;;x", "-2;2019-01-01T10:00:00+01:00;2;;", "x;too;few", ""],
             2020: ["﻿a;t;k;e", "1.0;2020-01-01 10:00:00+01:00;1,5;;", "1;2020-01-01 10:00:00+01:00;1,5;", '"3";2020-01-01 10:00:00+01:00;7;'],
             2021: ["a;t;k;e", "1.5;2021-01-01 10:00:00+01:00;1,5;1", "1;2021-01-01T10:00:00+01:00;1.5;2"]}
    return [(f"landing/history/txt_{y}.zip", f"m_capteurs_{y}_01.txt", n, line) for y, lines in years.items() for n, line in enumerate(lines, 1)]


def test_month_against_the_latest_earlier_year(spark):
    hour = lambda year, month, h: dt.datetime(year, month, 3, h)
    rows = [("1", hour(2019, 3, 8), 10.0), ("1", hour(2021, 3, 8), 20.0), ("1", hour(2021, 3, 8), 40.0), ("2", hour(2021, 3, 8), 1.0), ("1", hour(2022, 3, 8), 60.0),
            ("1", hour(2022, 3, 9), 5.0), ("3", hour(2022, 4, 9), 5.0), ("3", hour(2021, 4, 9), 0.0), ("4", hour(2021, 5, 1), 1.0), ("5", hour(2022, 5, 1), 1.0),
            ("", hour(2020, 3, 8), 1.0), (None, hour(2020, 3, 8), 1.0), ("1", None, 1.0), ("1", hour(2020, 3, 8), None)]
    found = planning.traffic_year_on_year(spark.createDataFrame(rows, "iu_ac string, t_1h timestamp, q double")).collect()
    day = dt.date
    assert {tuple(r) for r in found} == {
        (day(2019, 3, 1), None, 0, None, None, None), (day(2021, 3, 1), day(2019, 3, 1), 1, 30.0, 10.0, 3.0), (day(2022, 3, 1), day(2021, 3, 1), 1, 60.0, 30.0, 2.0),
        (day(2021, 4, 1), None, 0, None, None, None), (day(2022, 4, 1), day(2021, 4, 1), 1, 5.0, 0.0, None), (day(2021, 5, 1), None, 0, None, None, None),
        (day(2022, 5, 1), day(2021, 5, 1), 0, None, None, None)}
