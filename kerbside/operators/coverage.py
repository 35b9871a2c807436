"""Greedy cover: which places to pick so that every place is covered, most useful first.

The greedy plan takes one place at a time, always the one that covers most of what
is left.  Places that cover nothing in common do not affect each other, so every
round picks all places that are the best among those they compete with.  Sorting
the picks by what they newly cover gives the plan of the one-by-one method, in a
few rounds instead of one job for each place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import shared_dir


def greedy_cover(links: DataFrame) -> DataFrame:
    """Plan over distinct links (``place``, ``covers``), both from the same set of places, each linked to itself.

    Returns ``step`` (from 1), ``place`` and ``covers`` (number of places it newly
    covers).  Of equally useful places the least comes first.
    """
    shared_dir(links.sparkSession)
    left, picks = links.checkpoint(), []
    while not left.isEmpty():
        useful = left.groupBy("place").agg(F.count(F.lit(1)).alias("count"))
        rank = F.struct((-F.col("count")).alias("least"), F.col("place"))
        ranked = left.join(useful, "place").withColumn("rank", rank)
        best = ranked.groupBy("covers").agg(F.min("rank").alias("best"))
        won = ranked.join(best, "covers").groupBy("place", "count").agg(F.bool_and(F.col("rank") == F.col("best")).alias("won")).where("won")
        won = won.select("place", F.col("count").alias("covers")).checkpoint()
        picks.append(won)
        gone = left.join(won.select("place"), "place", "left_semi").select("covers").checkpoint()
        left = (left.join(gone, "covers", "left_anti")
                .join(gone.select(F.col("covers").alias("place")), "place", "left_anti").checkpoint())
    if not picks:
        return links.select(F.lit(0).cast("long").alias("step"), "place", F.lit(0).cast("long").alias("covers")).limit(0)
    plan = reduce(DataFrame.unionByName, picks)
    # Number within ranges of equal usefulness, then add the sizes of the ranges before: no task orders the whole plan.
    sizes = plan.groupBy("covers").agg(F.count(F.lit(1)).alias("size"))
    more = sizes.select(F.col("covers").alias("more"), F.col("size").alias("others"))
    before = sizes.join(more, F.col("more") > F.col("covers"), "left").groupBy("covers").agg(F.coalesce(F.sum("others"), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("covers").orderBy("place"))
    return plan.withColumn("number", place).join(before, "covers").select((F.col("before") + F.col("number")).alias("step"), "place", "covers")
