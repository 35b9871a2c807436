"""Mix sources to target weights without sorting the documents.

Every document has a fixed 64-bit hash of its id.  A source that should give a
part of its words takes the documents whose hash lies below a threshold; one
that should give more than it has takes each document once or twice and the
rest below the threshold once more.  The threshold is found by histograms: sum
the words by source and hash bucket, find the bucket that crosses the budget,
and refine only that bucket, until it holds a single hash.  Only sums per source
and bucket are shuffled, and thresholds for smaller budgets nest inside those for
larger ones.

Where a long document stands at the threshold, it is passed over, and what is
missing is filled in the same way from later documents that are short enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import shared_dir

#: Bits of the hash that one histogram resolves; the bits of all levels add up to the hash.
LEVEL_BITS = (12, 12, 13, 13, 13)
#: A document is taken this many times at most.
MOST_REPEATS = 3
#: Part of its target that a source may lack while shorter documents could fill it.
TOLERANCE = 0.01
#: Bytes of thresholds that are sent to every task, names of the sources included; more are joined by a shuffle.
MOST_BROADCAST = 32 << 20
#: What a source takes besides its name.
SOURCE_BYTES = 128
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_REPEATS) -> DataFrame:
    """Share the total size among sources by weight, none above ``most`` times its own size.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code-point order,
    null last, weigh ``weights`` in turn.  What a capped source cannot give is
    shared again among the others by weight, until none is above its cap.  Adds
    ``target``.
    """
    # One row per source; the window only numbers these.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    table = sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("cap")).checkpoint()
    total = float(table.agg(F.sum("source_size")).first()[0] or 0)
    rate, capped = 0.0, -1
    while True:  # a source that reaches its cap stays there, so this ends
        over = F.col("weight") * rate > F.col("cap")
        count, given, open_weight = table.agg(F.count_if(over), F.sum(F.when(over, F.col("cap"))), F.sum(F.when(~over, F.col("weight")))).first()
        if count == capped or not open_weight:
            break
        capped, rate = count, (total - float(given or 0)) / open_weight
    return table.select("source", "source_size", F.least(F.col("weight") * rate, F.col("cap").cast("double")).alias("target"))


def _small(table: DataFrame, source_col: str = "source") -> DataFrame:
    """Broadcast a stored table of one row per source, if its measured size allows."""
    name = F.coalesce(F.octet_length(F.col(source_col).cast("string")), F.lit(0))
    return F.broadcast(table) if (table.agg(F.sum(name + SOURCE_BYTES)).first()[0] or 0) <= MOST_BROADCAST else table


def _fill(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """How far to take documents in order of their hash, for each source.

    ``wanted`` has ``source``, ``budget`` (words to take) and the documents that
    count: those of up to ``most`` words whose hash is ``low`` or more.  Returns
    ``source``, ``high`` (the first hash not taken) and ``missing`` (words of the
    budget that are left); sources without such documents are left out.
    """
    # prefix: the bucket that crosses the budget so far; budget: what is left to take from it
    state = wanted.withColumn("prefix", F.lit(0).cast("long")).checkpoint()
    left = sum(LEVEL_BITS)
    for bits in LEVEL_BITS:
        inside = rows.where("size > 0").join(_small(state), rows.source.eqNullSafe(state.source) & (F.shiftright(rows.ticket, left) == state.prefix)
                                             & (rows.ticket >= state.low) & (rows["size"] <= state.most))
        left -= bits
        sums = inside.groupBy(rows.source, F.shiftright(rows.ticket, left).alias("bucket"), "budget", "most", "low").agg(F.sum("size").alias("size"))
        before = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
        crossing = (sums.withColumn("before", before).where(F.col("before") <= F.col("budget"))
                    .groupBy("source").agg(F.max_by(F.struct("bucket", "before", "size", "budget", "most", "low"), "bucket").alias("at")))
        state = crossing.select("source", (F.col("at.budget") - F.col("at.before")).alias("budget"), "at.most", "at.low",
                                F.col("at.bucket").alias("prefix"), F.col("at.size").alias("last")).checkpoint()
    fits = F.col("last") <= F.col("budget")  # the last bucket is a single hash
    return state.select("source", (F.col("prefix") + fits.cast("int")).alias("high"), (F.col("budget") - F.when(fits, F.col("last")).otherwise(0)).alias("missing"))


def _rules(rows: DataFrame, goals: DataFrame) -> DataFrame:
    """Add ``rules`` to each source: documents of up to ``most`` words whose hash is in ``low`` to ``high`` enter once more."""
    rule = lambda most, low, high: F.struct(most.cast("long").alias("most"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    plan = goals.withColumn("missing", F.col("budget")).withColumn("rules", F.array().cast("array<struct<most:bigint,low:bigint,high:bigint>>"))
    longest = F.lit(2**63 - 1)
    wanted = goals.select("source", "budget", longest.alias("most"), F.lit(0).cast("long").alias("low"))

    def add(plan: DataFrame, found: DataFrame) -> DataFrame:
        """``found`` has ``_source``, ``rule`` and ``left``, what is missing afterwards."""
        return (plan.join(found, F.col("source").eqNullSafe(F.col("_source")), "left")
                .withColumn("rules", F.when(F.col("rule").isNull(), F.col("rules")).otherwise(F.array_append("rules", F.col("rule"))))
                .withColumn("missing", F.coalesce("left", "missing")).drop("_source", "rule", "left").checkpoint())

    while not wanted.isEmpty():  # each time, what is missing shrinks or no document is short enough
        asked = wanted.select(F.col("source").alias("_source"), "most", "low")
        found = _fill(rows, wanted).join(asked, F.col("source").eqNullSafe(F.col("_source"))).checkpoint()
        plan = add(plan, found.select("_source", rule(F.col("most"), F.col("low"), F.col("high")).alias("rule"), F.col("missing").alias("left")))
        still = found.select("_source", "high").join(plan, F.col("_source").eqNullSafe(F.col("source"))).where(F.col("missing") > F.col("target") * TOLERANCE)
        wanted = still.select("source", F.col("missing").alias("budget"), F.floor("missing").alias("most"), F.col("high").alias("low")).checkpoint()
    # Every document left is longer than what is missing; one that is less than twice as long still brings the source closer.
    far = plan.where(F.col("missing") > F.col("target") * TOLERANCE).select(F.col("source").alias("_source"), "missing", "rules").checkpoint()
    if far.isEmpty():
        return plan
    size = F.sum("size")
    single = (rows.where("size > 0").join(_small(far, "_source"), F.col("source").eqNullSafe(F.col("_source"))).where(~_enters())
              .groupBy("_source", "ticket", "missing").agg(size.alias("size")).where(F.col("size") < 2 * F.col("missing"))
              .groupBy("_source", "missing").agg(F.min_by(F.struct("ticket", "size"), F.struct("size", "ticket")).alias("best")))
    return add(plan, single.select("_source", rule(longest, F.col("best.ticket"), F.col("best.ticket") + 1).alias("rule"), (F.col("missing") - F.col("best.size")).alias("left")))


def _enters() -> Column:
    """Whether a document enters once more than the others of its source."""
    return F.exists("rules", lambda r: (F.col("size") <= r["most"]) & (F.col("ticket") >= r["low"]) & (F.col("ticket") < r["high"]))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), with_text: bool = False) -> DataFrame:
    """Decide how often each document enters a mix of all sources by weight.

    Returns one row per document: ``row`` (its other columns, and the
    text too if ``with_text``), ``size`` in words, ``source_size``, ``target`` (words its source should give) and
    ``repeats`` (0 to 3).  Documents without words never enter; a null source is
    a source of its own; rows that share an id share their fate.  The words taken
    from a source miss its target by at most one percent, or no other document
    would bring them closer.
    """
    spark = docs.sparkSession
    shared_dir(spark)

    def measured(columns: list[str]) -> DataFrame:
        ticket = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 1)  # 63 bits, never negative
        return docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(source_col).alias("source"),
                           count_words(F.col(text_col)).alias("size"), ticket.alias("ticket"))

    # All decisions are made on these narrow rows.
    rows = measured([c for c in docs.columns if c != text_col]).checkpoint()
    goals = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    goals = goals.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    goals = goals.withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = _rules(rows, goals.checkpoint()).select(F.col("source").alias("_source"), "source_size", "target", "whole", "rules").checkpoint()
    extra = _enters().cast("int")
    repeats = F.when(F.col("size") > 0, F.least(F.col("whole") + extra, F.lit(MOST_REPEATS))).otherwise(0)
    if with_text:
        rows = measured(docs.columns)
    return rows.join(_small(plan, "_source"), rows.source.eqNullSafe(plan._source)).select("row", "size", "source_size", "target", repeats.cast("int").alias("repeats"))
