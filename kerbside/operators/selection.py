"""Selecting the readings of matched sensors.

Key sets derived from proximity tables are small next to the readings, so
selections are written as left-semi joins: Spark never multiplies readings
by repeated keys.  The key set is checkpointed and measured first; under
``BROADCAST_BYTES`` it is broadcast, so the readings are filtered where
they are read and never shuffled, and above it the join stays a shuffle
join.  The one exception, :func:`select_by_listed_ids`, keeps the
multiplicity of the key list on purpose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.session import shared_dir

# Largest key set broadcast to every task, in bytes; larger sets are shuffle-joined.
BROADCAST_BYTES = 64 << 20
# What a row takes besides its values.
ROW_BYTES = 64


def bounded(keys: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``keys`` made distinct and checkpointed; broadcast when its size is under ``limit`` bytes.

    The checkpoint stores the small key set once in the shared folder, so
    measuring it and joining with it do not recompute the plan behind it.
    """
    shared_dir(keys.sparkSession)
    stored = keys.distinct().checkpoint()
    values = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in stored.columns), F.lit(ROW_BYTES))
    return F.broadcast(stored) if (stored.agg(F.sum(values)).first()[0] or 0) <= limit else stored


def select_readings(readings: DataFrame, keys: DataFrame, key: str | Sequence[str],
                    limit: int = BROADCAST_BYTES) -> DataFrame:
    """Readings whose key value occurs in ``keys`` (byte-exact; NULL never matches)."""
    cols = [key] if isinstance(key, str) else list(key)
    return readings.join(bounded(keys.select(*cols), limit), cols, "left_semi")


def select_by_listed_ids(readings: DataFrame, pairs: DataFrame, id_col: str,
                         listed_cols: Sequence[str]) -> DataFrame:
    """Each reading once per distinct listed pair carrying its id.

    ``pairs`` is made distinct on ``listed_cols`` and joined on ``id_col``
    alone, so an id listed under two names repeats its readings twice.
    Only the readings' own columns are returned.
    """
    listed = bounded(pairs.select(*listed_cols)).select(F.col(id_col).alias("_listed_id"))
    joined = readings.join(listed, readings[id_col] == F.col("_listed_id"), "inner")
    return joined.select(*[readings[c] for c in readings.columns])


def smallest_keys(df: DataFrame, cols: Sequence[str], n: int) -> DataFrame:
    """The ``n`` smallest distinct values of ``cols`` (byte order, then next column).

    A distributed top-n: each task keeps its own n best before they merge,
    and the result has at most ``n`` rows, so it is broadcast.
    """
    return F.broadcast(df.select(*cols).distinct().orderBy(*[F.col(c).asc() for c in cols]).limit(n))
