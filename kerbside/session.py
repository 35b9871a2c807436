"""Session settings shared by every job, and the shared working folder.

Every job calls :func:`configure` first: the feeds' days are UTC days, so
the session time zone is pinned to UTC, and adaptive query execution is
switched on so joins can turn into broadcasts once the real size of a side
is measured, and skewed partitions (one arc holding a large share of the
readings) are split at run time.

Results that must be stored, and checkpoints that cut long lineages, go
below the folder named by ``spark.checkpoint.dir``, which a cluster points
at shared storage.  Only when that setting is missing (a laptop or a unit
test) is a private temporary folder created for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "kerbside", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """Base folder for stored results and checkpoints.

    Read from ``spark.checkpoint.dir``; if a local session has none, a private
    temporary folder is made and registered as the checkpoint folder.  On a
    cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        base = tempfile.mkdtemp(prefix="kerbside-")
        spark.sparkContext.setCheckpointDir(base)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def warehouse_path(spark: SparkSession, name: str) -> str:
    """Stable location of a stored table, replaced on every rebuild."""
    return f"{shared_dir(spark)}/kerbside/warehouse/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/kerbside/runs/{name}-{uuid.uuid4().hex[:12]}"
