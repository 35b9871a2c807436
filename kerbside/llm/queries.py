"""Apply the operators to the stored tables; each job takes (spark, tables_dir).

``tables_dir`` holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``pages`` as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.collocations import find_collocations, top_collocations
from kerbside.llm.fingerprints import group_near_copies
from kerbside.llm.language import language_identifier
from kerbside.llm.leaks import leak_finder
from kerbside.llm.mixing import mix_sources
from kerbside.llm.quality import quality_scorer
from kerbside.llm.repeated_lines import remove_repeated_lines
from kerbside.llm.repeated_strings import remove_repeated_strings
from kerbside.llm.repeated_words import remove_repeated_words
from kerbside.llm.token_counts import token_counter
from kerbside.llm.vectors import link_vectors
from kerbside.llm.web_archives import read_archives, write_archives
from kerbside.session import configure, fresh_path

#: Texts with more tokens than this are over the limit.
TOKEN_LIMIT = 512
#: Phrases reported for each language.
TOP_PHRASES = 2000
#: Least score of a text predicted to be good.
GOOD = 0.3


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    # Texts differ much in length; small batches keep a task's memory low.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(doc_id: str, folds: int):
    """A fixed share of the documents, by the checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def removed(spans: str):
    """Total length of the removed spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality, learning from labels outside the held-out fifth."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    score = quality_scorer(docs.where(~held_out), labels)
    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def repeated_word_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 13 and more words that an earlier document holds."""
    return remove_repeated_words(read_table(spark, tables_dir, "documents")).select(
        "row.doc_id", "n_words", removed("spans").alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide how many words of each document enter a mix of the sources by weight."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every document."""
    tokens = token_counter(spark)
    return read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens("text").alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, learning from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    identify = language_identifier(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_byte")


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings of one label that are nearly the same."""
    return link_vectors(read_table(spark, tables_dir, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove strings of 50 and more bytes that an earlier document holds."""
    return remove_repeated_strings(read_table(spark, tables_dir, "documents")).select(
        "row.doc_id", "n_bytes", removed("spans").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines of ten and more characters that an earlier document holds."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose fingerprints differ in at most three bits."""
    return group_near_copies(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the documents that hold a benchmark item, with the item and where it stands."""
    find = leak_finder(read_table(spark, tables_dir, "benchmark"))
    return read_table(spark, tables_dir, "documents").select("doc_id", F.explode(find(F.col("text"))).alias("match")).select("doc_id", "match.*")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and report what they hold."""
    path = fresh_path(spark, "web-archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    found = read_archives(spark, path).select(
        number("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to")).checkpoint()
    # A revisit holds no content: its size and digest are those of the page it refers to.
    revisits, full = found.where("record_type = 'revisit'"), found.where("record_type = 'response'")
    originals = full.join(revisits.select(F.col("refers_to").alias("page_id")).distinct(), "page_id").groupBy("page_id", "payload_digest").agg(
        F.first("payload_bytes").alias("payload_bytes")).withColumnRenamed("page_id", "refers_to")
    revisits = revisits.select("page_id", "record_type", "refers_to").join(originals, "refers_to")
    return full.unionByName(revisits)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the phrases of each language whose words belong together most."""
    return top_collocations(find_collocations(read_table(spark, tables_dir, "documents")), TOP_PHRASES)
