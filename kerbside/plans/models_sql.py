"""Expected-result SQL (DuckDB dialect) stating what each model returns.

Tests run these over the same tables, registered as views under their
names, and compare them with the Spark jobs.  The proximity statements
compare every pair of sensors (a brute-force cross join), so they check
the grid join independently of its cell logic.
"""

from __future__ import annotations

from kerbside.functions.geo import EARTH_RADIUS_M


def _point(pos: str) -> str:
    return (f"TRY_CAST(split_part({pos}, ',', 1) AS DOUBLE) AS lon, "
            f"TRY_CAST(split_part({pos}, ',', 2) AS DOUBLE) AS lat")


_USABLE = "isfinite(lon) AND isfinite(lat) AND abs(lat) <= 90 AND abs(lon) <= 180"


def _distance(a: str, b: str) -> str:
    h = (f"pow(sin(radians({b}.lat - {a}.lat) / 2), 2) + cos(radians({a}.lat)) * "
         f"cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)")
    return f"2 * {EARTH_RADIUS_M} * asin(sqrt(least(1.0, {h})))"


_CATALOGUES = f"""
cams AS (
  SELECT label, coordonnees_geo, {_point('coordonnees_geo')}
  FROM (SELECT DISTINCT label, coordonnees_geo FROM camera_counts
        WHERE label IS NOT NULL AND label <> '')
), cams_u AS (SELECT * FROM cams WHERE {_USABLE}),
counters AS (
  SELECT nom_compteur, coordinates, {_point('coordinates')}
  FROM (SELECT DISTINCT nom_compteur, coordinates FROM counter_readings
        WHERE nom_compteur IS NOT NULL AND nom_compteur <> ''
          AND coordinates IS NOT NULL AND coordinates <> '')
), counters_u AS (SELECT * FROM counters WHERE {_USABLE}),
arcs AS (
  SELECT iu_ac, libelle, geo_point_2d, {_point('geo_point_2d')}
  FROM (SELECT DISTINCT iu_ac, libelle, geo_point_2d FROM arc_readings
        WHERE iu_ac IS NOT NULL AND iu_ac <> ''
          AND geo_point_2d IS NOT NULL AND geo_point_2d <> '')
), arcs_u AS (SELECT * FROM arcs WHERE {_USABLE}),
cam_bike AS (
  SELECT label, coordonnees_geo, nom_compteur, coordinates, distance, CAST(rnk AS BIGINT) AS rank
  FROM (SELECT c.label, c.coordonnees_geo, b.nom_compteur, b.coordinates,
               {_distance('c', 'b')} AS distance,
               rank() OVER (PARTITION BY c.label ORDER BY {_distance('c', 'b')}) AS rnk
        FROM cams_u c CROSS JOIN counters_u b)
  WHERE rnk <= 3 AND distance < 250
),
cam_car AS (
  SELECT label, coordonnees_geo, iu_ac, libelle, geo_point_2d, distance, CAST(rnk AS BIGINT) AS rank
  FROM (SELECT c.label, c.coordonnees_geo, a.iu_ac, a.libelle, a.geo_point_2d,
               {_distance('c', 'a')} AS distance,
               rank() OVER (PARTITION BY c.label ORDER BY {_distance('c', 'a')}) AS rnk
        FROM cams_u c CROSS JOIN arcs_u a)
  WHERE rnk <= 1 AND distance < 100
),
bike_car AS (
  SELECT nom_compteur, coordinates, iu_ac, libelle, geo_point_2d, distance, CAST(rnk AS BIGINT) AS rank
  FROM (SELECT b.nom_compteur, b.coordinates, a.iu_ac, a.libelle, a.geo_point_2d,
               {_distance('b', 'a')} AS distance,
               rank() OVER (PARTITION BY b.nom_compteur ORDER BY {_distance('b', 'a')}) AS rnk
        FROM counters_u b CROSS JOIN arcs_u a)
  WHERE rnk <= 1 AND distance < 50
),
triple AS (
  SELECT b.label, b.nom_compteur, c.libelle, c.iu_ac
  FROM cam_bike b JOIN cam_car c ON b.label = c.label
),
sel_cam_car AS (
  SELECT t, label, mode, nb_usagers, voie FROM camera_counts
  WHERE label IN (SELECT label FROM cam_car)
),
sel_car_cam AS (
  SELECT r.iu_ac, r.libelle, r.t_1h, r.q, r.k, r.etat_trafic, r.geo_point_2d
  FROM arc_readings r JOIN (SELECT DISTINCT iu_ac, libelle FROM cam_car) p ON r.iu_ac = p.iu_ac
),
sel_car_bike AS (
  SELECT libelle, t_1h, q, k, etat_trafic, geo_point_2d FROM arc_readings
  WHERE libelle IN (SELECT libelle FROM bike_car)
),
sel_bike_car AS (
  SELECT regexp_replace(nom_compteur, '[^ ]+$', '') AS nom_compteur, date,
         SUM(sum_counts) AS sum_counts
  FROM counter_readings WHERE nom_compteur IN (SELECT nom_compteur FROM bike_car)
  GROUP BY 1, 2
),
sel_cam_triple AS (
  SELECT t, label, mode, nb_usagers, voie FROM camera_counts
  WHERE label = (SELECT min(label) FROM triple)
),
sel_car_triple AS (
  SELECT iu_ac, libelle, t_1h, q, k, etat_trafic, geo_point_2d FROM arc_readings
  WHERE iu_ac = (SELECT iu_ac FROM triple ORDER BY iu_ac, libelle LIMIT 1)
),
sel_bike_triple AS (
  SELECT regexp_replace(nom_compteur, '[^ ]+$', '') AS nom_compteur, date,
         SUM(sum_counts) AS sum_counts
  FROM counter_readings
  WHERE nom_compteur IN (SELECT DISTINCT nom_compteur FROM triple ORDER BY 1 LIMIT 2)
  GROUP BY 1, 2
)
"""


def _with(select: str) -> str:
    return f"WITH {_CATALOGUES.strip()}\n{select}"


CLOSE_ALL_TRAFFIC_BIKE = _with("SELECT * FROM cam_bike")
CLOSE_ALL_TRAFFIC_CAR = _with("SELECT * FROM cam_car")
CLOSE_BIKE_CAR = _with(
    "SELECT nom_compteur, coordinates, libelle, geo_point_2d, distance, rank FROM bike_car")
CLOSE_TRIPLE = _with("SELECT * FROM triple")
SELECTED_ALL_TRAFFIC_CAR = _with("SELECT * FROM sel_cam_car")
SELECTED_CAR_ALL_TRAFFIC = _with("SELECT * FROM sel_car_cam")
SELECTED_CAR_BIKE = _with("SELECT * FROM sel_car_bike")
SELECTED_BIKE_CAR = _with("SELECT * FROM sel_bike_car")
SELECTED_ALL_TRAFFIC_TRIPLE = _with("SELECT * FROM sel_cam_triple")
SELECTED_CAR_TRIPLE = _with("SELECT * FROM sel_car_triple")
SELECTED_BIKE_TRIPLE = _with("SELECT * FROM sel_bike_triple")
MERGED_BIKE_CAR = _with("""
SELECT b.libelle, b.q AS car_debit, b.k AS road_occupation, b.etat_trafic, b.geo_point_2d,
       c.nom_compteur, c.sum_counts AS bike_users, c.date
FROM sel_car_bike b JOIN sel_bike_car c ON b.t_1h = c.date""")
MERGED_ALL_TRAFFIC_CAR = _with("""
SELECT a.t AS date, a.label, a.mode AS mode_of_transport, a.nb_usagers AS multimod_users,
       b.libelle, b.q AS car_debit, b.k AS road_occupation, b.etat_trafic, b.geo_point_2d, b.t_1h
FROM sel_cam_car a JOIN sel_car_cam b ON a.t = b.t_1h""")
MERGED_TRIPLE = _with("""
SELECT a.t AS date, a.label, a.mode AS mode_of_transport, a.nb_usagers AS multimod_users,
       b.libelle, b.q AS car_debit, b.k AS road_occupation, b.etat_trafic, b.geo_point_2d,
       c.nom_compteur, c.sum_counts AS bike_users
FROM sel_cam_triple a JOIN sel_car_triple b ON a.t = b.t_1h JOIN sel_bike_triple c ON a.t = c.date""")
CLOSEST_TRIPLE_SITE = _with("""
SELECT b.label, b.nom_compteur, c.iu_ac, c.libelle, b.distance AS bike_distance,
       c.distance AS car_distance, b.distance + c.distance AS total_distance
FROM cam_bike b JOIN cam_car c ON b.label = c.label
ORDER BY total_distance, b.label, b.nom_compteur, c.iu_ac NULLS FIRST, c.libelle NULLS FIRST
LIMIT 1""")
SENSORS_WITHIN_RADIUS = _with(f"""
SELECT b.nom_compteur, b.coordinates, a.iu_ac, a.libelle, a.geo_point_2d,
       {_distance('b', 'a')} AS distance
FROM counters_u b CROSS JOIN arcs_u a
WHERE {_distance('b', 'a')} < 200""")
PAIRED_BIKE_CAR = _with("""
SELECT s.site AS nom_compteur, s.iu_ac, s.date, s.bike_users, r.libelle, r.q AS car_debit,
       r.k AS road_occupation, r.etat_trafic
FROM (SELECT regexp_replace(c.nom_compteur, '[^ ]+$', '') AS site, p.iu_ac, c.date,
             SUM(c.sum_counts) AS bike_users
      FROM counter_readings c JOIN (SELECT DISTINCT nom_compteur, iu_ac FROM bike_car) p
        ON c.nom_compteur = p.nom_compteur
      GROUP BY 1, 2, 3) s
JOIN arc_readings r ON r.iu_ac = s.iu_ac AND r.t_1h = s.date""")
PAIRED_CAMERA_CAR = _with("""
SELECT c.label, p.iu_ac, c.t AS date, c.mode AS mode_of_transport, c.users AS multimod_users,
       r.libelle, r.q AS car_debit, r.k AS road_occupation, r.etat_trafic
FROM (SELECT label, t, mode, SUM(nb_usagers) AS users FROM camera_counts GROUP BY 1, 2, 3) c
JOIN (SELECT DISTINCT label, iu_ac FROM cam_car) p ON c.label = p.label
JOIN arc_readings r ON r.iu_ac = p.iu_ac AND r.t_1h = c.t""")
PAIRED_CAMERA_BIKE = _with("""
SELECT p.label, p.nom_compteur, c.t AS date, c.camera_bikes, b.counter_bikes
FROM (SELECT DISTINCT label, nom_compteur FROM cam_bike) p
JOIN (SELECT label, t, SUM(nb_usagers) FILTER (WHERE mode = 'Vélos') AS camera_bikes
      FROM camera_counts GROUP BY 1, 2) c ON c.label = p.label
JOIN (SELECT nom_compteur, date, SUM(sum_counts) AS counter_bikes FROM counter_readings
      GROUP BY 1, 2) b ON b.nom_compteur = p.nom_compteur AND b.date = c.t""")
BIKE_CAR_HOURLY_CORRELATION = f"""
WITH p AS ({PAIRED_BIKE_CAR.replace('WITH ', 'WITH ', 1)})
SELECT nom_compteur, iu_ac,
       count(*) FILTER (WHERE bike_users IS NOT NULL AND car_debit IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE bike_users IS NOT NULL AND car_debit IS NOT NULL) >= 3
             AND var_samp(CASE WHEN car_debit IS NOT NULL THEN bike_users END) > 0
             AND var_samp(CASE WHEN bike_users IS NOT NULL THEN car_debit END) > 0
            THEN corr(bike_users, car_debit) END AS correlation
FROM p GROUP BY 1, 2"""
