"""Approximate summaries that stay cheap at any scale.

Each is a mergeable partial aggregate: tasks build a small sketch of their
rows, only sketches are shuffled, so a hot key costs one sketch per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.time import utc_day


def distinct_per_day(readings: DataFrame, feed: str, sensor_col: str, ts_col: str,
                     rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sensors per UTC day (NULL ids ignored)."""
    return (readings.where(F.col(ts_col).isNotNull())
            .groupBy(utc_day(ts_col).alias("day"))
            .agg(F.approx_count_distinct(sensor_col, rsd).alias("sensors"))
            .select(F.lit(feed).alias("feed"), "day", F.col("sensors").cast("long").alias("sensors")))


def quantiles_per_key(readings: DataFrame, key: str, value_col: str,
                      probabilities: Sequence[float] = (0.5, 0.9, 0.99),
                      accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles (rank error at most n / accuracy) per key."""
    rows = readings.where(F.col(value_col).isNotNull())
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value_col, list(probabilities), accuracy).alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return agg.select(key, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def heavy_hitters(readings: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    Counting combines map-side (one partial count per key and task), so the
    shuffle carries at most keys x tasks rows whatever the skew; the total
    is the sum of the same partial counts, so no second scan is needed.
    """
    counts = readings.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return (counts.where(F.col("rows") >= total * F.lit(min_share))
            .select(key, F.col("rows").cast("long").alias("rows")))
