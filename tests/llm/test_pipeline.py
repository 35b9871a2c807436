"""The whole preparation on made-up documents with odd rows."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.texts import SCHEMA, made_up_documents


def test_stages_take_odd_rows_and_keep_the_columns(spark, tmp_path):
    tables = str(tmp_path)
    rows = made_up_documents(seed=11, count=200)
    leaked = " ".join(f"question{i}" for i in range(30))
    rows += [(7001, "some words " + leaked + " more of them", "en", "s1", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns and 0 < kept.count() <= len(rows)
        assert stage(spark, docs.limit(0), tables).count() == 0
    result = corpus_pipeline.run(spark, tables).collect()
    ids = [r.doc_id for r in result]
    assert all(r.text and r.repeats > 0 for r in result)
    assert 50 < len(ids) == len(set(ids)) and 7001 not in ids and not {1000, 1001, 1002} & set(ids)


def test_columns_of_the_mix_do_not_clash(spark, tmp_path):
    docs = spark.createDataFrame([(i, "some words here", "s", i) for i in range(6)], "doc_id long, text string, source string, `Size` int")
    corpus_pipeline.mix(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / "mix"))
    assert spark.read.parquet(str(tmp_path / "mix")).columns == [*docs.columns, "mix_size", "target", "repeats"]
