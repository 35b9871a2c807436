"""Current readings: one version of each reading across overlapping extracts.

Extracts overlap (a snapshot and the monthly extract of the same month
share days) and a later extract may revise a value.  The current view of a
feed keeps, for each key such as (arc, hour), only the rows of the newest
extract that holds the key, with exact repeats collapsed.

The plan is one shuffle on the key: a window maximum of the extract age,
a filter, and a distinct whose grouping columns include the key, so the
existing hash partitioning already satisfies it and no second exchange is
planned.  A NULL key value is a group like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.time import extract_rank
from kerbside.operators.selection import bounded

# Keys of one reading in each feed.
ARC_KEY = ("iu_ac", "t_1h")
COUNTER_KEY = ("id_compteur", "date")
CAMERA_KEY = ("id_trajectoire", "mode", "voie", "t")


def newest_extract_rows(readings: DataFrame, key: Sequence[str], extract_col: str = "extract",
                        order: Sequence[str] | None = None) -> DataFrame:
    """Rows of the newest extract per key, repeats collapsed (extract ignored).

    ``order`` lists extract names oldest first; by default the age is read
    from the extract name (see ``kerbside.functions.time.extract_published``).
    """
    w = Window.partitionBy(*key)
    ranked = (readings.withColumn("_age", extract_rank(extract_col, order))
              .withColumn("_newest", F.max("_age").over(w)))
    newest = ranked.where(F.col("_age") == F.col("_newest")).drop("_age", "_newest")
    others = [c for c in readings.columns if c != extract_col]
    # All surviving rows of a key share the newest extract, so dropping
    # duplicates on the other columns keeps a deterministic extract value.
    return newest.dropDuplicates(others).select(*readings.columns)


def newest_extract_rows_of_large_keys(readings: DataFrame, key: Sequence[str], extract_col: str = "extract",
                                      order: Sequence[str] | None = None) -> DataFrame:
    """The rows that :func:`newest_extract_rows` keeps, for few keys with many rows each.

    All readings of an arc that lack a time share one key.  Here the newest
    extract of each key is an aggregate that merges from task to task, and its
    short list is sent to the rows, so the rows of one key need not meet.
    """
    aged = readings.withColumn("_age", extract_rank(extract_col, order))
    names = [f"_key{i}" for i in range(len(key))]
    newest = bounded(aged.groupBy(*[F.col(k).alias(n) for k, n in zip(key, names)]).agg(F.max("_age").alias("_newest")))
    same = [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(key, names)]
    others = [c for c in readings.columns if c != extract_col]
    return aged.join(newest, [*same, F.col("_age") == F.col("_newest")], "left_semi").dropDuplicates(others).select(*readings.columns)


def current_arc_readings(arc_readings: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
    return newest_extract_rows(arc_readings, ARC_KEY, order=order)


def current_counter_readings(counter_readings: DataFrame,
                             order: Sequence[str] | None = None) -> DataFrame:
    return newest_extract_rows(counter_readings, COUNTER_KEY, order=order)


def current_camera_counts(camera_counts: DataFrame,
                          order: Sequence[str] | None = None) -> DataFrame:
    return newest_extract_rows(camera_counts, CAMERA_KEY, order=order)
