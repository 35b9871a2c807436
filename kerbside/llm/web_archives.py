"""Write web pages to WARC archives, and read archives back by verified record boundaries.

An archive is a chain: each record names the length of its block, so its end,
where the next record begins, is known.  To read one archive in many tasks, the
text is cut wherever the format's opening words occur.  Every cut is a candidate
record and has the offset of its successor.  Most successors are the next
candidate; runs of these are one step.  From the first record on, pointers are
followed, doubling the distance each round, and only the candidates on the way
are records: opening words inside a page never are.  Pages that hold such words
are put together again from their pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.session import fresh_path, shared_dir

END = "\r\n\r\n"
#: The opening words of versions 1.0 and 1.1.
MAGIC = "WARC/1."
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Shorter pages are stored each time.
SHORTEST_REVISIT = 100


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks in a value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   compression: str = "gzip") -> None:
    """Write one record per page below ``path``, one archive per task.

    Of pages with equal content of at least 100 bytes, the one with the least id
    is stored as a response; the others are revisits that refer to it and hold no
    content of their own.  Null content is an empty page, a null URL is left out.
    With ``compression`` "none", archives can be split between tasks when read.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    long_enough = F.octet_length("html") >= SHORTEST_REVISIT
    copies = fresh_path(pages.sparkSession, "copied-pages")
    # Written first, so that its true size decides whether it is broadcast.
    (rows.where(long_enough).groupBy("digest").agg(F.min("id").alias("original"), F.count("*").alias("count")).where("count > 1")
     .select("digest", "original").write.parquet(copies))
    copied = pages.sparkSession.read.schema(f"digest string, original {pages.schema[id_col].dataType.simpleString()}").parquet(copies)
    rows = rows.join(copied, "digest", "left")
    again = F.coalesce(long_enough & (F.col("id") != F.col("original")), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(END))
    size = F.octet_length(http) + F.when(again, 0).otherwise(F.octet_length("html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(again, "revisit").otherwise("response")), _line("WARC-Record-ID", _record_id(F.col("id"))),
        _line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(again, F.concat(_line("WARC-Refers-To", _record_id(F.col("original"))), _line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), _line("Content-Length", size), F.lit("\r\n"), http,
        F.when(again, "").otherwise(F.col("html")))
    # The text writer ends every record with the two empty lines that the format asks for.
    rows.select(record.alias("value")).write.option("lineSep", END).option("zlib.compress.level", "BEST_SPEED").text(path, compression=compression)


def _field(header: Column, name: str) -> Column:
    found = F.regexp_extract(header, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _chain(candidates: DataFrame) -> DataFrame:
    """Keep what can be reached from the start of each file.

    ``candidates``: ``file``, ``block``, ``nth`` (their order), ``size`` (bytes up
    to the next candidate) and ``length`` (bytes the record claims, null if it is
    none).  Adds ``offset``, ``owner`` (offset of the record that holds the
    candidate; its own if it is one; null beyond a broken chain) and ``whole``
    (the record ends where the next candidate begins).
    """
    order = Window.partitionBy("file").orderBy("block", "nth")
    # The first piece of a file is what stands before its first record: nothing, in a sound archive.
    first = F.row_number().over(order) == 1
    placed = (candidates.withColumn("length", F.when(~first, F.col("length"))).withColumn("size", F.when(first, F.col("size") - len(MAGIC)).otherwise(F.col("size")))
              .withColumn("offset", F.sum("size").over(order) - F.col("size")))
    placed = placed.withColumn("successor", F.col("offset") + F.col("length")).withColumn("whole", F.coalesce(F.col("length") == F.col("size"), F.lit(False)))
    # A run ends with a record that does not lead to the next candidate.
    placed = placed.withColumn("run", F.coalesce(F.sum(F.when(F.col("whole"), 0).otherwise(1)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).checkpoint()
    ends = placed.where("not whole and successor is not null").select("file", F.col("run").alias("from"), F.col("successor").alias("entry"))
    jumps = ends.join(placed.select("file", F.col("offset").alias("entry"), F.col("run").alias("to")), ["file", "entry"]).checkpoint()
    reached = placed.select("file", F.lit(1).cast("long").alias("run")).distinct()
    step = jumps.select("file", "from", "to")
    while step.limit(1).count():
        known = reached.join(step.withColumnRenamed("from", "run"), ["file", "run"]).select("file", F.col("to").alias("run"))
        reached = reached.union(known).distinct().checkpoint()
        further = step.select("file", F.col("from").alias("to"), F.col("to").alias("end"))
        step = step.join(further, ["file", "to"]).select("file", "from", F.col("end").alias("to")).checkpoint()
    entries = reached.join(jumps.withColumnRenamed("from", "run"), ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
    entries = entries.union(placed.select("file", F.lit(1).cast("long"), F.lit(0).cast("long")).distinct())
    found = placed.join(entries, ["file", "run"], "left").withColumn("record", F.coalesce((F.col("offset") >= F.col("entry")) & F.col("length").isNotNull(), F.lit(False)))
    last = F.last(F.when(F.col("record"), F.struct("offset", "successor")), ignorenulls=True).over(order)
    return found.withColumn("last", last).withColumn("owner", F.when(F.col("offset") < F.col("last.successor"), F.col("last.offset"))).select(
        "file", "block", "nth", "offset", "owner", (F.col("whole") & F.col("record")).alias("whole"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all archives below ``path``.

    Returns ``header`` (the record's header lines), ``type``, ``record_id``,
    ``refers_to``, ``url``, ``digest`` as written, and ``payload`` (binary: the
    content behind the HTTP header of a response; the whole block of other
    records).  What lies beyond a broken chain is left out.
    """
    shared_dir(spark)
    stored = fresh_path(spark, "archive-pieces")
    text = spark.read.option("lineSep", MAGIC).text(path)
    pieces = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("nth"), "value")
    opening = F.substring_index("value", END, 1)
    claimed = _field(opening, "Content-Length").try_cast("long")
    pieces = pieces.withColumn("opening", F.octet_length(opening))
    size = F.octet_length("value") + len(MAGIC)
    pieces.withColumn("size", size).withColumn("length", F.col("opening") + len(MAGIC) + 2 * len(END) + claimed).write.parquet(stored)
    schema = "file string, block long, nth long, value string, opening int, size int, length long"
    pieces = spark.read.schema(schema).parquet(stored)
    chain = _chain(pieces.select("file", "block", "nth", "size", "length"))
    # The start of each file and, seldom, pieces that are not a record by themselves.  Written first, so that its true size decides how it is joined.
    odd = fresh_path(spark, "archive-odd-pieces")
    chain.where("not whole").select("file", "block", "nth", "offset", "owner").write.parquet(odd)
    others = spark.read.schema("file string, block long, nth long, offset long, owner long").parquet(odd)
    key = ["file", "block", "nth"]
    simple = pieces.join(others.select(*key), key, "left_anti").select("value", "opening")
    parts = F.sort_array(F.collect_list(F.struct("offset", "value", "opening")))
    joined = pieces.join(others.where("owner is not null"), key).groupBy("file", "owner").agg(parts.alias("parts"))
    joined = joined.select(F.array_join(F.col("parts.value"), MAGIC).alias("value"), F.col("parts")[0]["opening"].alias("opening"))
    records = simple.unionByName(joined).withColumn("header", F.substring_index("value", END, 1))
    http = F.octet_length(F.substring_index(F.substring_index("value", END, 2), END, -1)) + len(END)
    is_http = F.coalesce(_field(F.col("header"), "Content-Type").startswith("application/http"), F.lit(False))
    start = F.col("opening") + len(END) + F.when(is_http, http).otherwise(0)
    payload = F.col("value").cast("binary").substr(start + 1, F.octet_length("value") - start - len(END))
    return records.select("header", _field(F.col("header"), "WARC-Type").alias("type"), _field(F.col("header"), "WARC-Record-ID").alias("record_id"),
                          _field(F.col("header"), "WARC-Refers-To").alias("refers_to"), _field(F.col("header"), "WARC-Target-URI").alias("url"),
                          _field(F.col("header"), "WARC-Payload-Digest").alias("digest"), payload.alias("payload"))
