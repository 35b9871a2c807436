"""Tables that stay readable while they are rebuilt.

A table is a folder of runs.  A run is the Parquet output of one write; a
marker file, put in place last, makes it part of the table and says which
partitions of earlier runs it replaces.  A write that fails leaves no marker, so
readers keep the rows they had, and a DataFrame read before a rebuild stays
valid.  The marker also holds the schema: a table without rows can be read.

Runs that nothing reads any more are listed by :func:`superseded_runs`, for the
storage's own clean-up.  One writer per table is assumed.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RUN = "kerbside_run="
MARKER = "_published.json"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, in order; none if it does not exist."""
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hpath) if entry.isDirectory())


def _marker(spark: SparkSession, run: str) -> dict | None:
    fs, hpath = file_system(spark, f"{run}/{MARKER}")
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _mark(spark: SparkSession, run: str, content: dict) -> None:
    """Write the marker under another name and rename it, so that no reader sees half of it."""
    fs, draft = file_system(spark, f"{run}/{MARKER}.draft")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(content), "utf-8"))
    stream.close()
    if not fs.rename(draft, file_system(spark, f"{run}/{MARKER}")[1]):
        raise OSError(f"cannot publish {run}")


def _value(folder: str) -> str | None:
    """The partition value a folder stands for, as text."""
    text = unquote(folder.split("=", 1)[1])
    return None if text == NULL_FOLDER else text


def _runs(spark: SparkSession, path: str) -> list[tuple[str, dict]]:
    """Published runs of a table with their markers, newest first, back to the last that replaced everything."""
    found = []
    for name in reversed([n for n in _folders(spark, path) if n.startswith(RUN)]):
        marker = _marker(spark, f"{path}/{name}")
        if marker:
            found.append((name, marker))
            if marker["replaces"] is None:
                break
    return found


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a table written by :func:`publish`."""
    return bool(_runs(spark, path.rstrip("/")))


def source_of(spark: SparkSession, path: str) -> str | None:
    """What the newest run of a table was built from, if its writer said so."""
    runs = _runs(spark, path.rstrip("/"))
    return runs[0][1]["source"] if runs else None


def write_run(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` below a table without making it part of the table; returns the run's folder."""
    path = path.rstrip("/")
    taken = [int(n[len(RUN):]) for n in _folders(df.sparkSession, path) if n.startswith(RUN)]
    run = f"{path}/{RUN}{max(taken, default=0) + 1:09d}"
    writer = df.write.mode("error")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(run)
    return run


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = (), replaces: Iterable | None = None,
            source: str | None = None) -> DataFrame:
    """Write ``df`` as a new run of the table at ``path`` and return the table.

    ``replaces`` lists values of the first partition column whose old rows go,
    also where ``df`` has none for them; an empty list only adds rows, and None
    replaces the whole table.
    """
    run = write_run(df, path, partition_by)
    gone = None if replaces is None else [None if v is None else str(v) for v in replaces]
    _mark(df.sparkSession, run, {"replaces": gone, "schema": json.loads(df.schema.json()), "source": source})
    return read_published(df.sparkSession, path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table: of each partition, those of the run that replaced it last and what was added since."""
    path = path.rstrip("/")
    runs = _runs(spark, path)
    if not runs:
        raise FileNotFoundError(f"no published table at {path}")
    schema = T.StructType.fromJson(runs[0][1]["schema"])
    if len(runs) == 1:
        return spark.read.schema(schema).parquet(f"{path}/{runs[0][0]}").select(*[f"`{c}`" for c in schema.names])
    live, gone = [], set()
    for name, marker in runs:
        live += [f"{path}/{name}/{folder}" for folder in _folders(spark, f"{path}/{name}") if "=" in folder and _value(folder) not in gone]
        gone |= set(marker["replaces"] or ())
    if not live:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*live).select(*[f"`{c}`" for c in schema.names])


def superseded_runs(spark: SparkSession, path: str) -> list[str]:
    """Folders of a table that no new reader needs: runs before the last full replacement, and failed writes among them."""
    path = path.rstrip("/")
    runs = _runs(spark, path)
    oldest = runs[-1][0] if runs and runs[-1][1]["replaces"] is None else ""
    return [f"{path}/{n}" for n in _folders(spark, path) if n.startswith(RUN) and n < oldest]
