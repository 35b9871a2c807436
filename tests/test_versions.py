"""Tables that are replaced while others read them.  All rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from kerbside.sources.lake import load_day_partitioned, read_table, store_table
from kerbside.sources.versions import publish, read_published, superseded_runs


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("partition_by", [None, ["k"]])
def test_a_failed_rebuild_leaves_the_old_rows(spark, tmp_path, partition_by):
    path = str(tmp_path / "table")
    before = store_table(spark.range(5).select("id", (F.col("id") % 2).alias("k")), path, partition_by=partition_by)
    old = rows(before)
    # The first rows are written before a later one breaks the write.
    broken = spark.range(0, 1000, 1, 4).select("id", F.when(F.col("id") > 900, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.lit(0)).alias("k"))
    with pytest.raises(Exception, match="made to fail"):
        store_table(broken, path, partition_by=partition_by)
    assert rows(read_table(spark, str(tmp_path), "table")) == rows(before) == old
    after = store_table(spark.range(2).select("id", F.lit(7).cast("long").alias("k")), path, partition_by=partition_by)
    assert rows(after) == [(0, 7), (1, 7)] == rows(read_table(spark, str(tmp_path), "table"))
    assert rows(before) == old  # read before the rebuild, and still valid
    assert superseded_runs(spark, path)[0].endswith("=000000001")


def test_a_table_without_rows_can_be_read(spark, tmp_path):
    empty = spark.createDataFrame([], "id long, t timestamp")
    load_day_partitioned(empty, "t", str(tmp_path / "table"))
    found = read_table(spark, str(tmp_path), "table")
    assert found.columns == ["id", "t", "day"] and found.count() == 0


def test_partitions_are_replaced_added_and_emptied(spark, tmp_path):
    path = str(tmp_path / "table")
    table = lambda *r: spark.createDataFrame(list(r), "v int, part string, `run` int")
    publish(table((1, "a b", 0), (2, "c/d", 0), (3, None, 0)), path, ["part"])
    publish(table((4, "a b", 0)), path, ["part"], replaces=["a b", "c/d"])
    publish(table((5, "a b", 0), (6, None, 0)), path, ["part"], replaces=[])
    assert sorted((r.v, r.part) for r in read_published(spark, path).collect()) == [(3, None), (4, "a b"), (5, "a b"), (6, None)]
    publish(table(), path, ["part"], replaces=["a b", None])
    assert read_published(spark, path).count() == 0 and read_published(spark, path).columns == ["v", "part", "run"]
