"""Readings are moved and compared without the columns that describe their sensor.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import re
from kerbside.operators.quality import duplicate_counts
from kerbside.schemas import ARC_READINGS
from kerbside.sources import lake


def readings(spark):
    def row(iu_ac, hour, q, shape, extract="old", **others):
        values = {"iu_ac": iu_ac, "t_1h": hour and dt.datetime(2024, 2, 1, hour), "q": q, "geo_shape": shape, "extract": extract} | others
        return tuple(values.get(f.name) for f in ARC_READINGS.fields)
    rows = [row("1", 8, 5.0, "a"), row("1", 8, 5.0, "a"), row("1", 8, 5.0, "b"), row("1", 8, 5.0, None), row("1", None, None, None),
            row("2", 9, 0.0, None, libelle="x"), row("2", 9, -0.0, None, libelle="x"), row("2", 9, 0.0, None, libelle_nd_aval="x"), row(None, 9, 1.0, "a", "new")]
    return spark.createDataFrame(rows, ARC_READINGS)


def moved(df) -> list[str]:
    """Columns of each shuffle of readings, those with a flow, in the plan of ``df``."""
    mode = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    found = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", df._jdf.queryExecution().explainString(mode))
    return [columns for columns in found if re.search(r"\bq#", columns)]


def test_rebuilt_table_moves_no_descriptions(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(lake, "publish", lambda df, *others, **more: written.append(df))
    lake.load_day_partitioned(readings(spark), "t_1h", str(tmp_path))
    assert moved(written[0]) and not any("geo_shape" in columns for columns in moved(written[0]))


def test_repeats_are_counted_without_moving_rows(spark):
    counts = duplicate_counts(readings(spark), "arcs")
    assert sorted(map(tuple, counts.collect())) == [("arcs", "new", 1, 0), ("arcs", "old", 8, 2)]
    assert not moved(counts)
