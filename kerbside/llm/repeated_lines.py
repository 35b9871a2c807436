"""Drop lines that an earlier document already holds, with DataFrame functions only.

A line's key is the line without outer white space, its ASCII capitals
lowered.  Keys are range-partitioned by a 128-bit hash and sorted by document
and position, so the first document of each key streams past before the others.
Only hashes, ids and positions move; the result of each document is a bitmap of
the lines to keep, packed as runs of whole words, and texts are cut where they
lie.

A line in a large share of all documents would fill one range.  A sketch finds
such lines first; the number it tracks is fixed, so they are broadcast and
decided without moving a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import fresh_path

#: White space around a line that does not count: space, tab, line feed, vertical tab, form feed, carriage return.
OUTER = " \t\n\x0b\f\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A line that makes up more than this share of all lines is decided without moving its rows.
FREQUENT = 1e-4
#: Lines tracked by the sketch, enough to miss none above that share.
TRACKED = 50_000
#: Documents without an id come after all others.
NO_ID = 2**63 - 1
#: Lines per word of a bitmap.
WORD = 64


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def lower_ascii(text: Column) -> Column:
    """Lower the letters A to Z alone; the faster general function does for text without other letters."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))


def unpack(keep: Column) -> Column:
    """One boolean per line from a bitmap; lines after its end are kept."""
    words = F.flatten(F.transform(keep, lambda w: F.concat(F.array_repeat(F.lit(-1).cast("long"), w["skip"]), F.array(w["bits"]))))
    bits = F.sequence(F.lit(0), F.lit(WORD - 1))
    return F.flatten(F.transform(words, lambda w: F.transform(bits, lambda b: F.call_function("getbit", w, b) == 1)))


def kept_text(text: Column, keep: Column) -> Column:
    """The lines that a bitmap keeps, joined by line feeds."""
    stays = F.zip_with(lines_of(text), unpack(keep), lambda line, stay: F.when(F.coalesce(stay, F.lit(True)), line))
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(stays, "\n"))


def _first_documents(lines: DataFrame, frequent: float) -> DataFrame:
    """Each line with ``first``, the least id that holds its key; keys of one document may be left out."""
    sketch = lines.agg(F.call_function("approx_top_k", F.col("high"), F.lit(TRACKED), F.lit(TRACKED)).alias("top"), F.count(F.lit(1)).alias("all"))
    often = sketch.select(F.explode("top").alias("top"), "all").where(F.col("top.count") > F.col("all") * frequent).select(F.col("top.item").alias("high"))
    # At most TRACKED hashes, so both broadcasts have a fixed bound.
    known = lines.join(F.broadcast(often), "high", "left_semi").groupBy("high", "low").agg(F.min("id").alias("first"))
    decided = lines.join(F.broadcast(known), ["high", "low"])
    by_key = Window.partitionBy("high", "low").orderBy("id", "position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = lines.join(F.broadcast(often), "high", "left_anti").repartitionByRange("high", "low")
    return decided.unionByName(rest.withColumn("first", F.first("id").over(by_key)))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 10, frequent: float = FREQUENT) -> DataFrame:
    """Bitmaps of the lines to keep, for each document that loses some.

    A line goes when its key has ``least`` or more characters and a document
    with a smaller id holds the key too; repeats inside the first document stay.
    Returns ``id`` (null ids as the largest number), ``text_hash``, ``dropped``
    (number of lines) and ``keep``: 64 lines to a word, each word after the
    number of words before it that keep everything.  Rows equal in id and text
    get one bitmap; rows that share only the id count as one document.
    """
    text = F.col(f"`{text_col}`").cast("string")
    lines = (docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("text_hash"),
                         F.posexplode(lines_of(text)).alias("position", "line"))
             .select("id", "text_hash", "position", F.btrim("line", F.lit(OUTER)).alias("line")).where(F.length("line") >= least)
             .select("id", "text_hash", "position", lower_ascii(F.col("line")).alias("key"))
             .select("id", "text_hash", "position", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low")))
    # Several steps read the hashes; texts are split once.
    path = fresh_path(docs.sparkSession, "line-hashes")
    lines.write.parquet(path)
    lines = docs.sparkSession.read.parquet(path)
    gone = _first_documents(lines, frequent).where("id > first")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position") % WORD)
    words = gone.groupBy("id", "text_hash", F.floor(F.col("position") / WORD).cast("int").alias("word")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    before = F.coalesce(F.lag("word").over(Window.partitionBy("id", "text_hash").orderBy("word")), F.lit(-1))
    packed = words.withColumn("skip", F.col("word") - before - 1).groupBy("id", "text_hash").agg(
        F.sum(WORD - F.bit_count("bits")).alias("dropped"), F.array_sort(F.collect_list(F.struct("word", "skip", "bits"))).alias("keep"))
    return packed.withColumn("keep", F.transform("keep", lambda w: F.struct(w["skip"].alias("skip"), w["bits"].alias("bits"))))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 10, frequent: float = FREQUENT) -> DataFrame:
    """Apply :func:`repeated_lines`: one row per document, with ``row`` (its other columns), ``n_lines``, ``n_dropped``, ``keep`` and ``kept``.

    ``keep`` is null where every line stays; a null text gives an empty one.
    """
    text = F.col(f"`{text_col}`").cast("string")
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    whole = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("text_hash"),
                        text.alias("text"), F.struct(*rest).alias("row"))
    return whole.join(repeated_lines(docs, id_col, text_col, least, frequent), ["id", "text_hash"], "left").select(
        "row", F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"), F.coalesce("dropped", F.lit(0)).cast("long").alias("n_dropped"),
        "keep", kept_text(F.col("text"), F.col("keep")).alias("kept"))


#: The registered query over ``documents`` in DuckDB's dialect.
LINE_REMOVAL_SQL = """
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line, generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS gone FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT gone), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""
