"""Source targets against plain arithmetic, and the words taken against the targets."""

from __future__ import annotations

import pytest

from kerbside.llm.mixing import mix_sources, source_targets
from tests.llm.texts import SCHEMA, made_up_documents


def targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    capped = {}
    while True:
        left = sum(sizes.values()) - sum(capped.values())
        total = sum(w for s, w in weight.items() if s not in capped)
        now = {s: left * w / total for s, w in weight.items() if s not in capped}
        above = {s: 3 * sizes[s] for s, t in now.items() if t > 3 * sizes[s]}
        if not above:
            return now | capped
        capped |= above


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 2, "c": 500, "é": 7, None: 9}, {"a": 0, "b": 10}, {None: 4}, {"a": 0}])
def test_targets(spark, sizes):
    mix_sources(spark.createDataFrame([], SCHEMA)).count()  # an empty table; also names the checkpoint folder
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: pytest.approx(r.target) for r in got} == targets(sizes)


@pytest.mark.parametrize("most_broadcast", [32 << 20, 0])  # with 0, thresholds are joined by a shuffle
def test_words_taken_come_near_the_targets(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr("kerbside.llm.mixing.MOST_BROADCAST", most_broadcast)
    rows = made_up_documents(seed=9, count=400)
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_chars", "ticket")
    got = mix_sources(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    assert len(got) == len(rows) and all(0 <= r.repeats <= 3 for r in got)
    assert sorted((str(r.row.doc_id), r.size) for r in got) == sorted((str(r[0]), len((r[1] or "").encode().split())) for r in rows)
    for source in {r.row.source for r in got}:
        mine = [r for r in got if r.row.source == source]
        assert {r.source_size for r in mine} == {sum(r.size for r in mine)}
        missing = mine[0].target - sum(r.size * r.repeats for r in mine)
        whole = mine[0].target // mine[0].source_size
        assert abs(missing) <= 0.01 * mine[0].target or not any(0 < r.size < 2 * missing for r in mine if r.repeats == whole)
    assert len({r.row.source: r.target for r in got}) == 4


def test_one_long_document_does_not_spoil_the_mix(spark):
    rows = [(i, "w " * n, None, source, 1) for source in "ab" for i, n in enumerate([5000] + [20] * 900, 1000 * ord(source))]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    for source in "ab":
        mine = [r for r in got if r.row.source == source]
        assert sum(r.size * r.repeats for r in mine) == pytest.approx(mine[0].target, rel=0.01)
