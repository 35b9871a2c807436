"""Tests of the reading tables before the dashboards are refreshed.

Every table is read once: its failing rows are stored with the names of the tests
they fail, and its rows are counted on the way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.operators.current import ARC_KEY, CAMERA_KEY, COUNTER_KEY, newest_extract_rows
from kerbside.plans.jobs import Feeds
from kerbside.session import warehouse_path
from kerbside.sources.lake import store_table

TRAFFIC_STATES = ("Fluide", "Pré-saturé", "Saturé", "Bloqué", "Inconnu")
CLOSURE_STATES = ("Ouvert", "Barré", "Invalide", "Inconnu")


@dataclass
class TableTests:
    """What must hold in one table.  Ranges are (least, greatest or None)."""

    key: tuple[str, ...]
    not_null: tuple[str, ...]
    ranges: dict[str, tuple[float, float | None]]
    accepted: dict[str, tuple[str, ...]] = field(default_factory=dict)
    one_value: dict[str, str] = field(default_factory=dict)  # column -> column that has one value for each of its values


TABLES = {
    "arc_readings": TableTests(ARC_KEY, ("t_1h", "q"), {"q": (0, None), "k": (0, 100)}, {"etat_trafic": TRAFFIC_STATES, "etat_barre": CLOSURE_STATES}),
    "counter_readings": TableTests(COUNTER_KEY, ("date", "sum_counts"), {"sum_counts": (0, None)}, one_value={"id_compteur": "id"}),
    "camera_counts": TableTests(CAMERA_KEY, ("t", "nb_usagers"), {"nb_usagers": (0, None)}),
}


def failing(rows: DataFrame, tests: TableTests) -> tuple[DataFrame, dict[tuple[str, str], Column]]:
    """The rows with what the tests need, and when a row fails each (test, column)."""
    found = {("not_null", c): F.col(c).isNull() for c in tests.not_null}
    found |= {("accepted_values", c): ~F.col(c).isin(*values) for c, values in tests.accepted.items()}
    for c, (least, greatest) in tests.ranges.items():
        outside = (F.col(c) < least) | F.isnan(c)
        found["range", c] = outside if greatest is None else outside | (F.col(c) > greatest)
    whole = F.concat(*[F.col(c).cast("string") for c in tests.key]).isNotNull()
    rows = rows.withColumn("_same_key", F.count(F.lit(1)).over(Window.partitionBy(*tests.key)))
    found["unique", ",".join(tests.key)] = whole & (F.col("_same_key") > 1)
    for c, value in tests.one_value.items():
        several = rows.groupBy(c).agg((F.min(value) < F.max(value)).alias("_several")).where("_several")
        rows = rows.join(several, c, "left")
        found["one_site", c] = F.col("_several")
    return rows, found


def source_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """Number of current readings that fail each test, also where none does.

    The failing rows are stored as ``failed_<table>`` with a column
    ``failed_tests``.
    """
    feeds = Feeds.load(spark, root)
    report = []
    for (name, tests), readings in zip(TABLES.items(), (feeds.arc, feeds.counter, feeds.camera)):
        rows, found = failing(newest_extract_rows(readings, tests.key), tests)
        counts = Observation()
        labels = [F.when(fails, F.lit(f"{test} {column}")) for (test, column), fails in found.items()]
        numbers = [F.count_if(fails).alias(f"{test} {column}") for (test, column), fails in found.items()]
        checked = rows.observe(counts, F.count(F.lit(1)).alias("tested"), *numbers).withColumn("failed_tests", F.array_compact(F.array(*labels)))
        store_table(checked.where(F.size("failed_tests") > 0).select(*readings.columns, "failed_tests"), warehouse_path(spark, f"failed_{name}"))
        seen = counts.get
        report += [(name, test, column, seen["tested"], seen[f"{test} {column}"]) for test, column in found]
    return spark.createDataFrame(report, "table_name string, test string, column_name string, tested bigint, failures bigint")
