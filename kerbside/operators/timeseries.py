"""Per-sensor time-series operators: rolling sums, gaps, changes, transitions.

Readings are first reduced to one row per (sensor, hour).  After that a
sensor has at most one row per hour of history, so windows partitioned by
sensor stay small however many readings a busy arc produces, and the hot
arc no longer concentrates work in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.time import utc_day

HOUR_US = 3_600_000_000


def _micros(ts: str) -> F.Column:
    return F.unix_micros(F.col(ts))


def rolling_sum(readings: DataFrame, key: str, ts_col: str, value_col: str,
                span_hours: int = 24) -> DataFrame:
    """Per sensor and time h: sum and row count over times in (h - span, h]."""
    hourly = (readings.where(F.col(ts_col).isNotNull())
              .groupBy(key, ts_col)
              .agg(F.sum(value_col).alias("_s"), F.count(F.lit(1)).alias("_n")))
    span = span_hours * HOUR_US - 1
    w = Window.partitionBy(key).orderBy(_micros(ts_col)).rangeBetween(-span, 0)
    return hourly.select(key, ts_col, F.sum("_s").over(w).alias("flow_24h"),
                         F.sum("_n").over(w).alias("readings_24h"))


def hourly_change(values: DataFrame, key: str, ts_col: str, value_col: str) -> DataFrame:
    """Each (sensor, time) with the value one hour before and the change.

    An equi-join on (sensor, time) against the same rows shifted one hour,
    so no ordering window is needed.
    """
    prev = values.select(F.col(key).alias("_pk"),
                         (F.col(ts_col) + F.expr("INTERVAL 1 HOUR")).alias("_pt"),
                         F.col(value_col).alias("previous"))
    joined = values.join(prev, (F.col(key) == F.col("_pk")) & (F.col(ts_col) == F.col("_pt")), "left")
    return joined.select(key, ts_col, value_col, "previous",
                         (F.col(value_col) - F.col("previous")).alias("change"))


def linear_fill(observed: DataFrame, key: str, ts_col: str, value_col: str) -> DataFrame:
    """Complete hourly series between each sensor's first and last observation.

    Each observed hour generates itself and the missing hours up to the next
    observation, interpolated in time; the generation is a per-row explode,
    so no series is ever gathered in one place.
    """
    w = Window.partitionBy(key).orderBy(ts_col)
    nxt = (observed.withColumn("_t1", F.lead(ts_col).over(w))
           .withColumn("_v1", F.lead(value_col).over(w)))
    upto = F.when(F.col("_t1").isNull(), F.col(ts_col)).otherwise(
        F.greatest(F.col(ts_col), F.col("_t1") - F.expr("INTERVAL 1 MICROSECOND")))
    expanded = nxt.withColumn("_h", F.explode(F.sequence(F.col(ts_col), upto, F.expr("INTERVAL 1 HOUR"))))
    frac = ((F.unix_micros(F.col("_h")) - _micros(ts_col))
            / (F.unix_micros(F.col("_t1")) - _micros(ts_col)))
    value = F.when(F.col("_h") == F.col(ts_col), F.col(value_col)).otherwise(
        F.col(value_col) + (F.col("_v1") - F.col(value_col)) * frac)
    return expanded.select(key, F.col("_h").alias(ts_col), value.alias(value_col),
                           (F.col("_h") != F.col(ts_col)).alias("filled"))


def outage_spells(readings: DataFrame, key: str, ts_col: str, value_col: str) -> DataFrame:
    """Maximal runs of unreported hours between a sensor's first and last report.

    An hour is reported when some row of it has a non-NULL value.  Each
    reported hour is paired with the next one; a gap of more than one hour
    between them is one spell.
    """
    reported = (readings.where(F.col(ts_col).isNotNull() & F.col(value_col).isNotNull())
                .select(key, F.date_trunc("hour", F.col(ts_col)).alias("_h")).distinct())
    w = Window.partitionBy(key).orderBy("_h")
    paired = reported.withColumn("_next", F.lead("_h").over(w))
    gaps = paired.where(F.col("_next").isNotNull()
                        & (F.col("_next") > F.col("_h") + F.expr("INTERVAL 1 HOUR")))
    hours = ((F.unix_micros(F.col("_next")) - F.unix_micros(F.col("_h"))) / HOUR_US - 1).cast("long")
    return gaps.select(key, (F.col("_h") + F.expr("INTERVAL 1 HOUR")).alias("first_hour"),
                       (F.col("_next") - F.expr("INTERVAL 1 HOUR")).alias("last_hour"),
                       hours.alias("hours"))


def hourly_states(readings: DataFrame, key: str, ts_col: str, state_col: str) -> DataFrame:
    """The state of each (sensor, hour) when its non-NULL states agree."""
    return (readings.where(F.col(ts_col).isNotNull())
            .groupBy(key, ts_col)
            .agg(F.min(state_col).alias("_lo"), F.max(state_col).alias("_hi"))
            .where(F.col("_lo").isNotNull() & (F.col("_lo") == F.col("_hi")))
            .select(key, ts_col, F.col("_lo").alias("state")))


def state_transitions(readings: DataFrame, key: str, ts_col: str, state_col: str) -> DataFrame:
    """Counts of (state at h - 1 hour, state at h) over all sensors and hours."""
    states = hourly_states(readings, key, ts_col, state_col)
    prev = states.select(F.col(key).alias("_pk"),
                         (F.col(ts_col) + F.expr("INTERVAL 1 HOUR")).alias("_pt"),
                         F.col("state").alias("from_state"))
    pairs = states.join(prev, (F.col(key) == F.col("_pk")) & (F.col(ts_col) == F.col("_pt")), "inner")
    return (pairs.groupBy("from_state", F.col("state").alias("to_state"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def state_episodes(readings: DataFrame, key: str, ts_col: str, state_col: str, states: Sequence[str]) -> DataFrame:
    """Maximal runs of consecutive hours that a sensor spends in any of ``states``.

    An hour without an agreed state ends a run.  Returns the key, ``first_hour``,
    ``last_hour``, ``hours``, and ``state_hours``: the hours of the run in each state.
    """
    inside = hourly_states(readings, key, ts_col, state_col).where(F.col("state").isin(*states))
    place = F.row_number().over(Window.partitionBy(key).orderBy(ts_col))
    # Hours that follow each other keep the same distance to their place in the order.
    run = F.unix_micros(F.col(ts_col)) - place * F.lit(HOUR_US)
    counts = [F.count_if(F.col("state") == s).alias(s) for s in states]
    return (inside.withColumn("_run", run).groupBy(key, "_run")
            .agg(F.min(ts_col).alias("first_hour"), F.max(ts_col).alias("last_hour"), F.count(F.lit(1)).alias("hours"),
                 F.struct(*counts).alias("state_hours")).drop("_run"))


def daily_peak(hourly: DataFrame, key: str, ts_col: str, value_col: str) -> DataFrame:
    """Per sensor and UTC day: the hour of the largest value (earliest on ties),
    that value, and the day's total."""
    rows = hourly.where(F.col(value_col).isNotNull() & F.col(ts_col).isNotNull())
    best = F.max(F.struct(F.col(value_col), (-_micros(ts_col)).alias("_neg")))
    return (rows.groupBy(key, utc_day(ts_col).alias("day"))
            .agg(best.alias("_best"), F.sum(value_col).alias("day_flow"))
            .select(key, "day", F.timestamp_micros(-F.col("_best._neg")).alias("peak_hour"),
                    F.col(f"_best.{value_col}").alias("peak_flow"), "day_flow"))
