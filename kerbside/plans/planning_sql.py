"""Expected-result SQL (DuckDB dialect) for the planning reports and the data tests.

Pairs of arcs are compared by brute force, and lines are measured for every reading.
"""

from __future__ import annotations

from kerbside.functions.geo import EARTH_RADIUS_M
from kerbside.plans.analytics_sql import ARC_CATALOG, CURRENT_ARCS, CURRENT_CAMERAS, CURRENT_COUNTERS
from kerbside.plans.models_sql import PAIRED_BIKE_CAR, _distance

_STEP = (f"2 * {EARTH_RADIUS_M} * asin(sqrt(least(1.0, pow(sin(radians(p[i + 1][2] - p[i][2]) / 2), 2) + cos(radians(p[i][2])) * "
         "cos(radians(p[i + 1][2])) * pow(sin(radians(p[i + 1][1] - p[i][1]) / 2), 2))))")

STREET_VEHICLE_KILOMETRES = f"""
WITH shapes AS (
  SELECT *, CASE WHEN json_valid(geo_shape) AND geo_shape ->> 'type' = 'LineString'
                 THEN TRY_CAST(geo_shape -> 'coordinates' AS DOUBLE[][]) END AS p
  FROM {CURRENT_ARCS} WHERE libelle IS NOT NULL AND t_1h IS NOT NULL AND q IS NOT NULL),
measured AS (
  SELECT *, CASE WHEN len(p) >= 2 AND len(list_filter(p, lambda c: len(c) = 2 AND abs(c[1]) <= 180 AND abs(c[2]) <= 90)) = len(p)
                 THEN list_sum(list_transform(range(1, len(p)), lambda i: {_STEP})) END AS metres FROM shapes),
hours AS (SELECT libelle, iu_ac, t_1h, avg(q * metres / 1000) AS km FROM measured GROUP BY ALL)
SELECT libelle, CAST(timezone('UTC', t_1h) AS DATE) AS day, sum(km) AS vehicle_km, count(*) AS arc_hours, count(*) FILTER (km IS NULL) AS unmeasured
FROM hours GROUP BY 1, 2"""

CLOSURE_DIVERSION = f"""
WITH hours AS (
  SELECT iu_ac, t_1h, date_part('hour', timezone('UTC', t_1h)) AS h, avg(q) AS flow, coalesce(bool_or(etat_barre = 'Barré'), false) AS closed,
         count(*) FILTER (etat_barre IS DISTINCT FROM 'Ouvert') = 0 AS open
  FROM {CURRENT_ARCS} WHERE t_1h IS NOT NULL GROUP BY ALL),
places AS (SELECT DISTINCT iu_ac, lon, lat FROM ({ARC_CATALOG}) WHERE lon IS NOT NULL),
near AS (SELECT DISTINCT a.iu_ac AS closed_arc, b.iu_ac AS near_arc FROM places a CROSS JOIN places b
         WHERE a.iu_ac <> b.iu_ac AND {_distance('a', 'b')} < 250),
paired AS (SELECT closed_arc, near_arc, a.h, a.closed, b.flow FROM near JOIN hours a ON a.iu_ac = closed_arc AND (a.closed OR a.open)
         JOIN hours b ON b.iu_ac = near_arc AND b.t_1h = a.t_1h AND b.flow IS NOT NULL),
usual AS (SELECT closed_arc, near_arc, h, avg(flow) AS usual FROM paired WHERE NOT closed GROUP BY ALL)
SELECT closed_arc, near_arc, count(*) AS hours, avg(flow) AS flow, avg(usual) AS usual_flow, CASE WHEN avg(usual) <> 0 THEN avg(flow) / avg(usual) END AS ratio
FROM paired JOIN usual USING (closed_arc, near_arc, h) WHERE closed GROUP BY 1, 2"""


def _table_tests(name: str, current: str, key: str, failures: dict[tuple[str, str], str]) -> str:
    whole = " AND ".join(f"{c} IS NOT NULL" for c in key.split(","))
    counts = ", ".join(f"count(*) FILTER ({when})" for when in failures.values())
    labels = ", ".join(f"('{test}', '{column}')" for test, column in failures)
    return f"""
SELECT '{name}' AS table_name, label[1] AS test, label[2] AS column_name, tested, failures FROM (
  SELECT unnest([{labels.replace('(', '[').replace(')', ']')}]) AS label, tested, unnest(failures) AS failures FROM (
    SELECT count(*) AS tested, [{counts}] AS failures
    FROM (SELECT *, {whole} AND count(*) OVER (PARTITION BY {key}) > 1 AS repeated FROM {current})))"""


SOURCE_DATA_TESTS = " UNION ALL ".join([
    _table_tests("arc_readings", CURRENT_ARCS, "iu_ac,t_1h", {
        ("not_null", "t_1h"): "t_1h IS NULL", ("not_null", "q"): "q IS NULL",
        ("accepted_values", "etat_trafic"): "etat_trafic NOT IN ('Fluide', 'Pré-saturé', 'Saturé', 'Bloqué', 'Inconnu')",
        ("accepted_values", "etat_barre"): "etat_barre NOT IN ('Ouvert', 'Barré', 'Invalide', 'Inconnu')",
        ("range", "q"): "q < 0 OR isnan(q)", ("range", "k"): "k < 0 OR k > 100 OR isnan(k)", ("unique", "iu_ac,t_1h"): "repeated"}),
    _table_tests("counter_readings", f"(SELECT *, min(id) OVER (PARTITION BY id_compteur) < max(id) OVER (PARTITION BY id_compteur) AS moved FROM {CURRENT_COUNTERS})", "id_compteur,date", {
        ("not_null", "date"): "date IS NULL", ("not_null", "sum_counts"): "sum_counts IS NULL", ("range", "sum_counts"): "sum_counts < 0 OR isnan(sum_counts)",
        ("unique", "id_compteur,date"): "repeated", ("one_site", "id_compteur"): "moved"}),
    _table_tests("camera_counts", CURRENT_CAMERAS, "id_trajectoire,mode,voie,t", {
        ("not_null", "t"): "t IS NULL", ("not_null", "nb_usagers"): "nb_usagers IS NULL", ("range", "nb_usagers"): "nb_usagers < 0 OR isnan(nb_usagers)",
        ("unique", "id_trajectoire,mode,voie,t"): "repeated"})])

# The paired dashboard over the current readings of both feeds.
MONTHLY_DASHBOARD_UPDATE = (f"WITH current_arcs AS {CURRENT_ARCS}, current_counters AS {CURRENT_COUNTERS}, "
                            + PAIRED_BIKE_CAR.replace("arc_readings", "current_arcs").replace("counter_readings", "current_counters").split("WITH ", 1)[1])
