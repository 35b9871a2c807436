"""Column expressions: positions and distances, names, and times."""

from kerbside.functions.geo import EARTH_RADIUS_M, haversine_m, lon_lat, position_problem
from kerbside.functions.text import blank, last_word, strip_last_word
from kerbside.functions.time import extract_published, extract_rank, utc_day

__all__ = [
    "EARTH_RADIUS_M", "haversine_m", "lon_lat", "position_problem",
    "blank", "last_word", "strip_last_word",
    "extract_published", "extract_rank", "utc_day",
]
