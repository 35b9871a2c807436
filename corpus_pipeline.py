"""Prepare a corpus for training: five stages, each a filter or rewrite of what the one before kept.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; :func:`run`
applies them to the ``documents`` table and stores every result as Parquet, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.fingerprints import group_near_copies
from kerbside.llm.language import UNKNOWN, language_identifier
from kerbside.llm.leaks import leak_finder
from kerbside.llm.mixing import mix_sources
from kerbside.llm.queries import read_table
from kerbside.llm.repeated_strings import remove_repeated_strings
from kerbside.session import fresh_path

#: Text that takes as many bits as if all bytes were alike is in no learned language.
FOREIGN_BITS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that no learned language explains."""
    found = language_identifier(docs)(F.col("text"))
    return docs.where((found["lang"] != UNKNOWN) & (found["bits_per_byte"] < FOREIGN_BITS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the least id."""
    groups = group_near_copies(docs).withColumn("group", F.coalesce("component_id", "fingerprint"))
    # Rows that share the least id are told apart by their text; equal rows count as one.
    best = groups.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("best")).select("best.id", "best.text_hash")
    key = [docs["doc_id"].eqNullSafe(best["id"]), F.xxhash64(docs["text"]) == best["text_hash"]]
    return docs.join(best, key, "left_semi").dropDuplicates(["doc_id", "text"])


def remove_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings that an earlier document holds; documents with nothing left go."""
    # A cut can leave part of a character at its edge; such parts go too.
    kept = F.col("kept").cast("string")
    text = F.when(F.size("spans") == 0, kept).otherwise(F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit("")))
    found = remove_repeated_strings(docs).withColumn("text", text).where((F.size("spans") == 0) | (F.trim("text") != ""))
    return found.select(*[F.col("text") if c == "text" else F.col(f"row.{c}") for c in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return docs.where(F.size(leak_finder(read_table(spark, tables_dir, "benchmark"))(F.col("text"))) == 0)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose how often each document enters the final mix; those that do not enter go.

    Adds ``size``, ``target`` and ``repeats``, each after ``mix_`` where the
    documents have such a column already.
    """
    held = {c.lower() for c in docs.columns}
    added = [F.col(c).alias(f"mix_{c}" if c in held else c) for c in ("size", "target", "repeats")]
    return mix_sources(docs, with_text=True).where("repeats > 0").select("row.*", *added)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_copies),
    ("suffix-array dedup", remove_repeats),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-").lower())
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
