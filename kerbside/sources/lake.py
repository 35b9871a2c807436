"""The Parquet lake and the tables rebuilt from it.

- :func:`read_table` reads a table folder or file by name below a root.
- :func:`store_table` replaces a table as a whole (optionally sorted or
  partitioned) and returns it read back, so later steps start from the
  stored files instead of re-running the plan that built them.
- :func:`expose_view` names a result without storing it.
- :func:`load_day_partitioned` rebuilds a feed table partitioned by the
  UTC day of its reading time.
- :func:`write_lake` publishes a dataset under a partition column; a rerun
  replaces the periods it is told to, also those left without rows.
- :func:`readings_since` is the monthly extract: everything at or after a
  month's start, with the matching ``day`` predicate so partition pruning
  reads only the needed day folders.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.time import month_start, utc_day
from kerbside.operators.descriptions import set_aside
from kerbside.sources.versions import file_system, is_published, path_exists, publish, read_published


def table_location(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` below ``root``: ``name.parquet`` if present, else ``name``."""
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the lake by name, stored by :func:`store_table` or plain Parquet."""
    path = table_location(spark, root, name)
    return read_published(spark, path) if is_published(spark, path) else spark.read.parquet(path)


def source_state(spark: SparkSession, root: str, name: str) -> str:
    """A text that changes when the files of a table do: place, number, size and time."""
    fs, path = file_system(spark, table_location(spark, root, name))
    content = fs.getContentSummary(path)
    return f"{path} {content.getFileCount()} {content.getLength()} {fs.getFileStatus(path).getModificationTime()}"


def sort_columns(sort_by: Sequence[str | tuple[str, bool] | Column]) -> list[Column]:
    """Sort keys from names (ascending), ``(name, ascending)`` pairs or columns."""
    keys = []
    for item in sort_by:
        if isinstance(item, tuple):
            name, ascending = item
            keys.append(F.col(name).asc() if ascending else F.col(name).desc())
        elif isinstance(item, str):
            keys.append(F.col(item).asc())
        else:
            keys.append(item)
    return keys


def store_table(df: DataFrame, path: str,
                sort_by: Sequence[str | tuple[str, bool] | Column] | None = None,
                partition_by: Sequence[str] | None = None, source: str | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back.

    Until the new rows are complete, and after a failure, readers find the old
    ones (see :mod:`kerbside.sources.versions`).
    ``sort_by`` writes the rows range-partitioned and sorted, so the files
    taken in name order hold the table in that order; the returned rows are
    not sorted again.  ``partition_by``
    writes one folder per value (each task first gathers its values with a
    shuffle on them, so every folder gets few files).
    """
    out = df
    if sort_by:
        # Range partitioning cannot split rows with equal sort keys; a hash
        # of the whole row as last key lets a heavily repeated key spread
        # over several tasks while the stored order stays the one asked for.
        tiebreak = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_tiebreak")
        out = (out.select("*", tiebreak).orderBy(*sort_columns(sort_by), F.col("_tiebreak"))
               .drop("_tiebreak"))
    elif partition_by:
        # Gather each partition value in few tasks; AQE splits a value that
        # holds an outsized share of the rows and merges small ones.
        out = out.hint("rebalance", *partition_by)
    return publish(out, path, partition_by or (), source=source)


def expose_view(df: DataFrame, name: str) -> DataFrame:
    """Name a result as a temporary view, without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def with_day(df: DataFrame, ts_col: str, day_col: str = "day") -> DataFrame:
    """Add the UTC calendar day of ``ts_col`` (NULL when the time is NULL)."""
    return df.withColumn(day_col, utc_day(ts_col))


def load_day_partitioned(df: DataFrame, ts_col: str, path: str, day_col: str = "day",
                         source: str | None = None) -> DataFrame:
    """Fully replace a table with ``df`` plus its UTC day, partitioned by day.

    Rows are not dropped or merged.  The shuffle on ``day`` gathers each
    day's rows so each day folder gets few files; AQE splits a day that is
    unusually large.  Only the readings move, not the descriptions of their
    sensors.  ``source`` notes what the table was built from.
    """
    short, whole = set_aside(with_day(df, ts_col, day_col))
    return publish(whole(short.hint("rebalance", day_col)), path, [day_col], source=source)


def write_lake(df: DataFrame, path: str, partition_by: Sequence[str], periods: Iterable) -> DataFrame:
    """Publish ``df`` under ``path`` partitioned by ``partition_by`` and return the dataset.

    ``periods`` are the values of the first partition column that are replaced,
    whether ``df`` has rows for them or not; other periods stay as they are.
    The rebalance hint lets AQE spread a large period over several tasks.
    """
    return publish(df.hint("rebalance", *partition_by), path, partition_by, replaces=periods)


def readings_since(df: DataFrame, ts_col: str, month: str, day_col: str = "day") -> DataFrame:
    """Readings at or after the first instant of ``month`` (``YYYY-MM``), no upper bound.

    When ``df`` already has a ``day`` column (a day-partitioned table) the
    day predicate prunes partitions; otherwise the day is added.
    """
    start = month_start(month)
    if day_col not in df.columns:
        df = with_day(df, ts_col, day_col)
    return df.where((F.col(day_col) >= F.to_date(start)) & (F.col(ts_col) >= start))
