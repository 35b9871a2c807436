"""Expected-result SQL (DuckDB dialect) for the jobs in :mod:`kerbside.plans.analytics`.

Tests run these over the same tables registered as views under their names
and compare the rows with the Spark jobs.  Days are UTC days whatever the
DuckDB session zone.
"""

from __future__ import annotations

from kerbside.plans.models_sql import CLOSE_ALL_TRAFFIC_BIKE

from kerbside.plans.models_sql import _USABLE, _distance, _point


def _day(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


_AGE = ("CASE extract WHEN 'snapshot_2024-02-15' THEN 0 WHEN 'monthly_2024-02' THEN 1 "
        "WHEN 'monthly_2024-03' THEN 2 END")


def _current(table: str, key: str) -> str:
    return f"""(SELECT DISTINCT * EXCLUDE (age, newest) FROM (
      SELECT *, max(age) OVER (PARTITION BY {key}) AS newest
      FROM (SELECT *, {_AGE} AS age FROM {table})) WHERE age = newest)"""


CURRENT_ARCS = _current("arc_readings", "iu_ac, t_1h")
CURRENT_COUNTERS = _current("counter_readings", "id_compteur, date")
CURRENT_CAMERAS = _current("camera_counts", "id_trajectoire, mode, voie, t")

ARC_CATALOG = f"""
SELECT iu_ac, libelle, geo_point_2d,
       CASE WHEN {_USABLE} THEN lon END AS lon, CASE WHEN {_USABLE} THEN lat END AS lat
FROM (SELECT *, {_point('geo_point_2d')} FROM (
  SELECT DISTINCT iu_ac, libelle, geo_point_2d FROM arc_readings
  WHERE iu_ac IS NOT NULL AND iu_ac <> '' AND geo_point_2d IS NOT NULL AND geo_point_2d <> ''))"""

COUNTER_CATALOG = f"""
SELECT nom_compteur, coordinates,
       CASE WHEN {_USABLE} THEN lon END AS lon, CASE WHEN {_USABLE} THEN lat END AS lat
FROM (SELECT *, {_point('coordinates')} FROM (
  SELECT DISTINCT nom_compteur, coordinates FROM counter_readings
  WHERE nom_compteur IS NOT NULL AND nom_compteur <> ''
    AND coordinates IS NOT NULL AND coordinates <> ''))"""

CAMERA_CATALOG = f"""
SELECT label, coordonnees_geo,
       CASE WHEN {_USABLE} THEN lon END AS lon, CASE WHEN {_USABLE} THEN lat END AS lat
FROM (SELECT *, {_point('coordonnees_geo')} FROM (
  SELECT DISTINCT label, coordonnees_geo FROM camera_counts
  WHERE label IS NOT NULL AND label <> ''))"""

_ENTRIES = """
entries AS (
  SELECT DISTINCT 'car' AS feed, iu_ac AS sensor, geo_point_2d AS position FROM arc_readings
  WHERE iu_ac IS NOT NULL AND iu_ac <> ''
  UNION ALL
  SELECT DISTINCT 'bike', nom_compteur, coordinates FROM counter_readings
  WHERE nom_compteur IS NOT NULL AND nom_compteur <> ''
  UNION ALL
  SELECT DISTINCT 'cam', label, coordonnees_geo FROM camera_counts
  WHERE label IS NOT NULL AND label <> ''
)"""

UNUSABLE_POSITIONS = f"""
WITH {_ENTRIES.strip()},
parsed AS (SELECT *, {_point('position')}, len(string_split(position, ',')) AS fields FROM entries)
SELECT feed, sensor, position,
  CASE WHEN position IS NULL THEN 'missing'
       WHEN position = '' THEN 'blank'
       WHEN fields < 2 THEN 'one field'
       WHEN NOT coalesce(isfinite(lon), false) OR NOT coalesce(isfinite(lat), false)
         THEN 'not a finite number'
       WHEN abs(lat) > 90 THEN 'latitude out of range'
       ELSE 'longitude out of range' END AS reason
FROM parsed WHERE NOT coalesce({_USABLE}, false)"""

MOVED_SENSORS = f"""
WITH {_ENTRIES.strip()},
named AS (SELECT * FROM entries WHERE position IS NOT NULL AND position <> ''),
counted AS (SELECT feed, sensor, count(*) AS positions FROM named GROUP BY 1, 2 HAVING count(*) >= 2),
pts AS (SELECT DISTINCT n.feed, n.sensor, n.position, lon, lat FROM
          (SELECT *, {_point('position')} FROM named) n
        JOIN counted c ON n.feed = c.feed AND n.sensor = c.sensor WHERE {_USABLE}),
spread AS (SELECT a.feed, a.sensor, max({_distance('a', 'b')}) AS d,
                  count(DISTINCT a.position) AS usable
           FROM pts a JOIN pts b ON a.feed = b.feed AND a.sensor = b.sensor GROUP BY 1, 2)
SELECT c.feed, c.sensor, c.positions, CASE WHEN s.usable >= 2 THEN s.d END AS max_distance
FROM counted c LEFT JOIN spread s ON c.feed = s.feed AND c.sensor = s.sensor"""

HOURLY_STREET_FLOW = f"""
SELECT libelle, t_1h, count(DISTINCT iu_ac) AS arcs, count(*) AS readings,
       sum(q) AS flow, avg(k) AS occupancy
FROM {CURRENT_ARCS} WHERE t_1h IS NOT NULL AND libelle IS NOT NULL GROUP BY 1, 2"""

DAILY_COUNTER_TOTALS = f"""
SELECT id, {_day('date')} AS day, sum(sum_counts) AS total,
       count(DISTINCT CASE WHEN sum_counts IS NOT NULL THEN date END) AS hours,
       count(DISTINCT id_compteur) AS channels
FROM {CURRENT_COUNTERS} WHERE date IS NOT NULL GROUP BY 1, 2"""

CAMERA_MODE_SHARE_DAILY = f"""
SELECT label, day, mode, users,
       CASE WHEN sum(users) OVER (PARTITION BY label, day) <> 0
            THEN users / sum(users) OVER (PARTITION BY label, day) END AS share
FROM (SELECT label, {_day('t')} AS day, mode, coalesce(sum(nb_usagers), 0) AS users
      FROM {CURRENT_CAMERAS} WHERE t IS NOT NULL AND label IS NOT NULL GROUP BY 1, 2, 3)"""

TRAFFIC_STATE_HOURS = f"""
SELECT iu_ac, {_day('t_1h')} AS day, etat_trafic, count(DISTINCT t_1h) AS hours
FROM {CURRENT_ARCS} WHERE t_1h IS NOT NULL GROUP BY 1, 2, 3"""

ARC_COMPLETENESS = f"""
SELECT iu_ac, {_day('t_1h')} AS day, count(DISTINCT t_1h) AS hours,
       24 - count(DISTINCT t_1h) AS missing, count(*) AS rows,
       count(DISTINCT CASE WHEN q IS NOT NULL THEN t_1h END) AS with_flow
FROM arc_readings WHERE t_1h IS NOT NULL GROUP BY 1, 2"""

PEAK_HOUR_PER_ARC = f"""
SELECT iu_ac, day, peak_hour, peak_flow, day_flow FROM (
  SELECT iu_ac, {_day('t_1h')} AS day, t_1h AS peak_hour, flow AS peak_flow,
         sum(flow) OVER (PARTITION BY iu_ac, {_day('t_1h')}) AS day_flow,
         row_number() OVER (PARTITION BY iu_ac, {_day('t_1h')} ORDER BY flow DESC, t_1h) AS rn
  FROM (SELECT iu_ac, t_1h, sum(q) AS flow FROM {CURRENT_ARCS} GROUP BY 1, 2)
  WHERE flow IS NOT NULL AND t_1h IS NOT NULL)
WHERE rn = 1"""

TOP_STREETS_DAILY = f"""
SELECT day, CAST(position AS INTEGER) AS position, libelle, flow FROM (
  SELECT day, libelle, flow,
         row_number() OVER (PARTITION BY day ORDER BY flow DESC, libelle) AS position
  FROM (SELECT {_day('t_1h')} AS day, libelle, sum(q) AS flow FROM {CURRENT_ARCS}
        WHERE libelle IS NOT NULL AND t_1h IS NOT NULL GROUP BY 1, 2)
  WHERE flow IS NOT NULL)
WHERE position <= 10"""

ROLLING_24H_FLOW = f"""
SELECT a.iu_ac, a.t_1h, sum(b.q) AS flow_24h, count(b.t_1h) AS readings_24h
FROM (SELECT DISTINCT iu_ac, t_1h FROM {CURRENT_ARCS} WHERE t_1h IS NOT NULL) a
JOIN (SELECT iu_ac, t_1h, q FROM {CURRENT_ARCS} WHERE t_1h IS NOT NULL) b
  ON a.iu_ac = b.iu_ac AND b.t_1h > a.t_1h - INTERVAL 24 HOUR AND b.t_1h <= a.t_1h
GROUP BY 1, 2"""

STATE_TRANSITIONS = f"""
WITH st AS (
  SELECT iu_ac, t_1h, min(etat_trafic) AS state FROM {CURRENT_ARCS} WHERE t_1h IS NOT NULL
  GROUP BY 1, 2 HAVING count(DISTINCT etat_trafic) = 1)
SELECT p.state AS from_state, c.state AS to_state, count(*) AS transitions
FROM st c JOIN st p ON c.iu_ac = p.iu_ac AND p.t_1h = c.t_1h - INTERVAL 1 HOUR
GROUP BY 1, 2"""

CONGESTION_EPISODES = f"""
WITH st AS (
  SELECT iu_ac, t_1h, min(etat_trafic) AS state FROM {CURRENT_ARCS} WHERE t_1h IS NOT NULL
  GROUP BY 1, 2 HAVING count(DISTINCT etat_trafic) = 1 AND min(etat_trafic) IN ('Saturé', 'Bloqué')),
starts AS (SELECT st.*, NOT EXISTS (SELECT 1 FROM st p WHERE p.iu_ac = st.iu_ac AND p.t_1h = st.t_1h - INTERVAL 1 HOUR) AS opens FROM st),
runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY iu_ac ORDER BY t_1h) AS run FROM starts)
SELECT iu_ac, min(t_1h) AS first_hour, max(t_1h) AS last_hour, count(*) AS hours, count(*) FILTER (state = 'Bloqué') AS blocked_hours
FROM runs GROUP BY iu_ac, run"""

CAMERA_COUNTER_CALIBRATION = f"""
WITH pairs AS (SELECT DISTINCT label, nom_compteur FROM ({CLOSE_ALL_TRAFFIC_BIKE})),
cam AS (SELECT label, t AS hour, sum(nb_usagers) AS camera FROM {CURRENT_CAMERAS}
        WHERE mode = 'Vélos' AND t IS NOT NULL AND label IN (SELECT label FROM pairs) GROUP BY 1, 2 HAVING count(nb_usagers) > 0),
cnt AS (SELECT label, date AS hour, sum(sum_counts) AS counter FROM {CURRENT_COUNTERS} JOIN pairs USING (nom_compteur)
        WHERE date IS NOT NULL GROUP BY 1, 2 HAVING count(sum_counts) > 0)
SELECT label, CAST(date_trunc('month', timezone('UTC', hour)) AS DATE) AS month, count(counter) AS hours,
       sum(camera) FILTER (counter IS NOT NULL) AS camera_bikes, sum(counter) AS counter_bikes,
       CASE WHEN sum(counter) <> 0 THEN sum(camera) FILTER (counter IS NOT NULL) / sum(counter) END AS ratio
FROM cam LEFT JOIN cnt USING (label, hour) GROUP BY 1, 2"""

HOUR_OVER_HOUR_CHANGE = f"""
WITH c AS (SELECT id_compteur, date, sum(sum_counts) AS count FROM {CURRENT_COUNTERS}
           WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT c.id_compteur, c.date, c.count, p.count AS previous, c.count - p.count AS change
FROM c LEFT JOIN c p ON c.id_compteur = p.id_compteur AND p.date = c.date - INTERVAL 1 HOUR"""

COUNTER_WEEKDAY_PROFILE = f"""
SELECT id, CAST(isodow(timezone('UTC', date)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', date)) AS INTEGER) AS hour,
       avg(total) AS mean_count, count(*) AS hours
FROM (SELECT id, date, sum(sum_counts) AS total FROM {CURRENT_COUNTERS}
      WHERE date IS NOT NULL GROUP BY 1, 2 HAVING count(sum_counts) > 0)
GROUP BY 1, 2, 3"""

COUNTER_DIRECTION_TOTALS = """
SELECT regexp_replace(nom_compteur, '[^ ]+$', '') AS nom_compteur, date,
       sum(sum_counts) AS sum_counts, count(DISTINCT nom_compteur) AS channels
FROM counter_readings WHERE nom_compteur IS NOT NULL GROUP BY 1, 2"""

COUNTER_DIRECTION_BALANCE = f"""
SELECT site, day, direction, bikes,
       CASE WHEN sum(bikes) OVER (PARTITION BY site, day) <> 0
            THEN bikes / sum(bikes) OVER (PARTITION BY site, day) END AS share
FROM (SELECT regexp_replace(nom_compteur, '[^ ]+$', '') AS site, {_day('date')} AS day,
             regexp_extract(nom_compteur, '([^ ]*)$', 1) AS direction,
             coalesce(sum(sum_counts), 0) AS bikes
      FROM counter_readings WHERE nom_compteur IS NOT NULL AND date IS NOT NULL
      GROUP BY 1, 2, 3)"""

MERGE_LANES = """
SELECT t, label, mode, sum(nb_usagers) AS users, count(*) AS rows
FROM camera_counts GROUP BY 1, 2, 3"""

SENSOR_ACTIVITY_SPANS = """
SELECT feed, sensor, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS rows,
       count(DISTINCT ts) AS hours
FROM (SELECT 'car' AS feed, iu_ac AS sensor, t_1h AS ts FROM arc_readings
      UNION ALL SELECT 'bike', id_compteur, date FROM counter_readings
      UNION ALL SELECT 'cam', id_site, t FROM camera_counts)
WHERE sensor IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""

ARC_NAME_HISTORY = """
SELECT iu_ac, libelle, min(t_1h) AS first_seen, max(t_1h) AS last_seen, count(*) AS rows,
       count(*) OVER (PARTITION BY iu_ac) AS names
FROM arc_readings
WHERE iu_ac IS NOT NULL AND libelle IS NOT NULL AND t_1h IS NOT NULL GROUP BY 1, 2"""

LATE_READINGS = f"""
SELECT DISTINCT * EXCLUDE (age, first_age, start) FROM (
  SELECT *, min(age) OVER (PARTITION BY iu_ac, t_1h) AS first_age,
         CASE extract WHEN 'monthly_2024-02' THEN TIMESTAMPTZ '2024-02-01 00:00:00+00'
                      WHEN 'monthly_2024-03' THEN TIMESTAMPTZ '2024-03-01 00:00:00+00' END AS start
  FROM (SELECT *, {_AGE} AS age FROM arc_readings WHERE t_1h IS NOT NULL))
WHERE start IS NOT NULL AND t_1h < start AND age = first_age"""

EXTRACT_REVISIONS = f"""
WITH v AS (
  SELECT iu_ac, t_1h, extract, {_AGE} AS age,
         list_sort(list(DISTINCT (q, k, etat_trafic))) AS vals, count(*) AS n
  FROM arc_readings WHERE t_1h IS NOT NULL GROUP BY 1, 2, 3)
SELECT o.iu_ac, o.t_1h, o.extract AS older, w.extract AS newer, o.n AS older_rows, w.n AS newer_rows
FROM v o JOIN v w ON o.iu_ac = w.iu_ac AND o.t_1h = w.t_1h AND o.age < w.age
WHERE o.vals IS DISTINCT FROM w.vals"""

DUPLICATE_READINGS = """
SELECT 'arc_readings' AS table_name, extract, sum(n) AS rows, sum(n) - count(*) AS repeated
FROM (SELECT *, count(*) AS n FROM arc_readings GROUP BY ALL) GROUP BY 1, 2
UNION ALL
SELECT 'counter_readings', extract, sum(n), sum(n) - count(*)
FROM (SELECT *, count(*) AS n FROM counter_readings GROUP BY ALL) GROUP BY 1, 2
UNION ALL
SELECT 'camera_counts', extract, sum(n), sum(n) - count(*)
FROM (SELECT *, count(*) AS n FROM camera_counts GROUP BY ALL) GROUP BY 1, 2"""

COUNTER_OUTAGE_SPELLS = """
WITH rep AS (SELECT DISTINCT id_compteur, date_trunc('hour', date) AS h FROM counter_readings
             WHERE date IS NOT NULL AND sum_counts IS NOT NULL),
nx AS (SELECT id_compteur, h, lead(h) OVER (PARTITION BY id_compteur ORDER BY h) AS nh FROM rep)
SELECT id_compteur, h + INTERVAL 1 HOUR AS first_hour, nh - INTERVAL 1 HOUR AS last_hour,
       CAST(epoch(nh - h) / 3600 - 1 AS BIGINT) AS hours
FROM nx WHERE nh > h + INTERVAL 1 HOUR"""

GAP_FILL_ARC_SERIES = f"""
WITH obs AS (SELECT iu_ac, t_1h, avg(q) AS q FROM {CURRENT_ARCS}
             WHERE t_1h IS NOT NULL AND q IS NOT NULL GROUP BY 1, 2),
span AS (SELECT iu_ac, min(t_1h) AS lo, max(t_1h) AS hi FROM obs GROUP BY 1),
hours AS (SELECT iu_ac, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM span),
bounds AS (
  SELECT h.iu_ac, h.h,
         (SELECT max(o.t_1h) FROM obs o WHERE o.iu_ac = h.iu_ac AND o.t_1h <= h.h) AS t0,
         (SELECT min(o.t_1h) FROM obs o WHERE o.iu_ac = h.iu_ac AND o.t_1h >= h.h) AS t1
  FROM hours h)
SELECT b.iu_ac, b.h AS t_1h,
       CASE WHEN b.t0 = b.t1 THEN o0.q
            ELSE o0.q + (o1.q - o0.q) * (epoch(b.h - b.t0) / epoch(b.t1 - b.t0)) END AS q,
       b.t0 <> b.h AS filled
FROM bounds b JOIN obs o0 ON o0.iu_ac = b.iu_ac AND o0.t_1h = b.t0
JOIN obs o1 ON o1.iu_ac = b.iu_ac AND o1.t_1h = b.t1"""

APPROX_EXACT_DISTINCT_SENSORS_DAILY = f"""
SELECT feed, day, count(DISTINCT sensor) AS sensors FROM (
  SELECT 'car' AS feed, {_day('t_1h')} AS day, iu_ac AS sensor FROM arc_readings WHERE t_1h IS NOT NULL
  UNION ALL SELECT 'bike', {_day('date')}, id_compteur FROM counter_readings WHERE date IS NOT NULL
  UNION ALL SELECT 'cam', {_day('t')}, id_site FROM camera_counts WHERE t IS NOT NULL)
GROUP BY 1, 2"""

HEAVY_ARCS = """
SELECT iu_ac, count(*) AS rows FROM arc_readings GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM arc_readings)"""
