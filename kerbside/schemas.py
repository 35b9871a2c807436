"""Fixed schemas of the three feeds, as landed text and as lake tables.

Inference is avoided for known feeds: it reads integers as ``int`` in one
file and as text in the next, and timestamps with offsets as plain text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, L, DT = T.StringType(), T.DoubleType(), T.TimestampType(), T.LongType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Road-arc readings as landed in a CSV extract or a yearly archive member
# (header order of the open-data portal).
CAR_LANDED = _schema(
    ("iu_ac", S), ("libelle", S), ("t_1h", TS), ("q", D), ("k", D), ("etat_trafic", S),
    ("iu_nd_amont", S), ("libelle_nd_amont", S), ("iu_nd_aval", S), ("libelle_nd_aval", S),
    ("etat_barre", S), ("geo_point_2d", S),
)

# Road-arc readings in the lake table, with the arc geometry and the extract.
ARC_READINGS = _schema(
    ("iu_ac", S), ("libelle", S), ("t_1h", TS), ("q", D), ("k", D), ("etat_trafic", S),
    ("etat_barre", S), ("iu_nd_amont", S), ("libelle_nd_amont", S), ("iu_nd_aval", S),
    ("libelle_nd_aval", S), ("geo_point_2d", S), ("geo_shape", S), ("extract", S),
)

# Bicycle counter readings as landed.
BIKE_LANDED = _schema(
    ("id_compteur", S), ("nom_compteur", S), ("id", L), ("name", S), ("sum_counts", D),
    ("date", TS), ("coordinates", S),
)

COUNTER_READINGS = _schema(
    ("id_compteur", S), ("nom_compteur", S), ("id", L), ("name", S), ("sum_counts", D),
    ("date", TS), ("installation_date", DT), ("url_photos_n1", S), ("coordinates", S),
    ("counter", S), ("photos", S), ("test_lien_vers_photos_du_site_de_comptage_", S),
    ("id_photo_1", S), ("url_sites", S), ("type_dimage", S), ("extract", S),
)

# Multimodal camera counts as landed (label stays text even when digits).
CAM_LANDED = _schema(
    ("id_trajectoire", S), ("id_site", S), ("label", S), ("t", TS), ("mode", S),
    ("nb_usagers", D), ("voie", S), ("sens", S), ("trajectoire", S), ("coordonnees_geo", S),
)

CAMERA_COUNTS = _schema(
    ("id_trajectoire", S), ("id_site", S), ("label", S), ("t", TS), ("mode", S),
    ("nb_usagers", D), ("voie", S), ("sens", S), ("trajectoire", S), ("coordonnees_geo", S),
    ("extract", S),
)

# Columns that describe a sensor and rarely differ between its readings.
DESCRIPTIONS = frozenset({
    "libelle", "iu_nd_amont", "libelle_nd_amont", "iu_nd_aval", "libelle_nd_aval", "geo_point_2d", "geo_shape",
    "nom_compteur", "id", "name", "installation_date", "url_photos_n1", "coordinates", "counter", "photos",
    "test_lien_vers_photos_du_site_de_comptage_", "id_photo_1", "url_sites", "type_dimage",
    "id_site", "label", "sens", "trajectoire", "coordonnees_geo",
})


class Feed:
    """What the jobs need to know about one feed."""

    def __init__(self, name: str, landed: T.StructType, time_col: str,
                 measures: tuple[str, ...], folder: str):
        self.name = name
        self.landed = landed
        self.time_col = time_col
        self.measures = measures
        self.folder = folder

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.landed.fields]


CAR = Feed("car", CAR_LANDED, "t_1h", ("q", "k"), "car")
BIKE = Feed("bike", BIKE_LANDED, "date", ("sum_counts",), "bike")
CAM = Feed("cam", CAM_LANDED, "t", ("nb_usagers",), "all_vehicle")

FEEDS = {feed.name: feed for feed in (CAR, BIKE, CAM)}
FEEDS_BY_FOLDER = {feed.folder: feed for feed in (CAR, BIKE, CAM)}
