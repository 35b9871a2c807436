"""Phrases whose words stand together more often than they would by chance.

Phrases of two and three words are counted in quotient filters.  A word's id is
the 64-bit hash of its language and text.  The ids of a phrase, packed side by
side, are permuted by an invertible step that spreads frequent first words; the
top bits of the result are the quotient, and the rest is kept in full, so a
filter counts exactly.  Each share of the texts makes its own sorted filters, one
for each range of quotients, and the filters of a range are merged in one group.
A phrase costs one entry for each share, however often it occurs.

A phrase is no more frequent than its parts.  So words are counted first, then
pairs of frequent words, then triples of frequent pairs.  A bitmap of the frequent
parts, at most 64 MB at any size of the corpus, goes to all tasks; it never lacks
one, and the more it holds, the more needless phrases are counted.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.arrays import find_words, mix, text_bytes
from kerbside.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes between words, and those that a phrase cannot cross.
BLANKS, BREAKS = b" \t", b".,;:!?\n\v\f\r"
#: Language of texts without one.
NO_LANG = "und"
#: Shares in which the phrases of a language are ranked before all are.
RANKED_SHARES = 64
#: Bytes of text counted together, and those behind one range of quotients.
SHARE, RANGE = 8 << 20, 8 << 20
#: Bits of the bitmap for each frequent part, the most it has (as a power of two), and where a part's hash gives its bits.
BITS_EACH, MOST_BITS, SLICES = 16, 29, (0, 17, 35)
#: Counts from this on are stored apart, in full.
LARGE = 255


def _permute(ids: np.ndarray) -> np.ndarray:
    """Mix the other ids of each phrase into the first; doing it again undoes it."""
    out = ids.copy()
    seed = np.zeros(len(ids), np.uint64)
    for k in range(1, ids.shape[1]):
        seed = mix(seed + ids[:, k])
    out[:, 0] ^= seed
    return out


def pack_filter(keys: np.ndarray, counts: np.ndarray, known: int) -> bytes:
    """Quotient filter of sorted permuted phrases that agree on the first ``known`` bits.

    The quotient takes as many bits as there are slots worth having; the number
    of phrases in each slot is written as ones that a zero ends.
    """
    quotient = max(b for b in range((64 - known) % 8, 64 - known, 8) if b < 8 or 1 << b <= 8 * len(keys))
    rest = 64 - known - quotient
    slots = (keys[:, 0] >> np.uint64(rest)) & np.uint64((1 << quotient) - 1)
    taken = np.zeros(len(keys) + (1 << quotient), bool)
    taken[slots.astype(np.int64) + np.arange(len(keys))] = True
    remainders = np.ascontiguousarray(keys[:, 0]).view(np.uint8).reshape(-1, 8)[:, :rest // 8]
    return b"".join([struct.pack("<IBB", len(keys), quotient, keys.shape[1]), np.packbits(taken).tobytes(), remainders.tobytes(),
                     np.ascontiguousarray(keys[:, 1:]).tobytes(), np.minimum(counts, LARGE).astype(np.uint8).tobytes(), counts[counts >= LARGE].astype(np.int64).tobytes()])


def unpack_filter(data: bytes, known: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Permuted phrases and counts of a filter; ``prefix`` holds the bits they agree on."""
    size, quotient, width = struct.unpack_from("<IBB", data)
    at, rest = struct.calcsize("<IBB"), 64 - known - quotient

    def take(count: int, kind) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(data, kind, count, at)
        at += values.nbytes
        return values

    slots = np.flatnonzero(np.unpackbits(take((size + (1 << quotient) + 7) // 8, np.uint8))) - np.arange(size)
    firsts = np.zeros((size, 8), np.uint8)
    firsts[:, :rest // 8] = take(size * (rest // 8), np.uint8).reshape(size, -1)
    keys = np.empty((size, width), np.uint64)
    keys[:, 0] = firsts.view(np.uint64)[:, 0] | (slots.astype(np.uint64) << np.uint64(rest))
    if known:
        keys[:, 0] |= np.uint64(prefix << (64 - known))
    keys[:, 1:] = take(size * (width - 1), np.uint64).reshape(size, -1)
    counts = take(size, np.uint8).astype(np.int64)
    counts[counts >= LARGE] = take(int((counts >= LARGE).sum()), np.int64)
    return keys, counts


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SHARE:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _words(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and ids of all words of a share, and whether the next word goes on with the phrase."""
    data, offsets = text_bytes(table.column("text"))
    starts, ends, hashes = find_words(data, offsets, lower=True, separators=BLANKS + BREAKS)
    rows = np.searchsorted(offsets, starts, "right") - 1
    ids = mix(hashes + table.column("lang_hash").to_numpy().astype(np.uint64)[rows])
    barrier = np.zeros(256, bool)
    barrier[list(BREAKS)] = True
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum(barrier[data], out=before[1:])
    goes_on = np.zeros(len(ids), bool)
    goes_on[:-1] = (rows[1:] == rows[:-1]) & (before[starts[1:]] == before[ends[:-1]])
    return starts, ends, ids, goes_on


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _shares(batches):
        starts, ends, ids, _ = _words(table)
        if not len(ids):
            continue
        found, first, counts = np.unique(ids, return_index=True, return_counts=True)
        data, offsets = text_bytes(table.column("text"))
        raw = data.tobytes()
        words = [raw[a:b].lower() for a, b in zip(starts[first].tolist(), ends[first].tolist())]  # bytes: only A to Z change
        langs = table.column("lang").take(pa.array(np.searchsorted(offsets, starts[first], "right") - 1)).combine_chunks()
        yield from pa.table({"lang": langs, "id": found.view(np.int64), "word": pa.array(words, pa.binary()).cast(pa.string()), "count": counts}).to_batches()


class Parts:
    """Bitmap of frequent words or pairs by their permuted first id; it may also accept others."""

    def __init__(self, found: DataFrame):
        bits = min(max((found.count() * BITS_EACH).bit_length(), 16), MOST_BITS)
        places = F.explode(F.array(*[F.call_function("shiftrightunsigned", F.col("hash"), F.lit(s)).bitwiseAND(F.lit((1 << bits) - 1)) + 1 for s in SLICES]))
        pieces = found.select(places.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("piece")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        self.mask, self.bytes = np.uint64((1 << bits) - 1), np.zeros((1 << bits) // 8, np.uint8)
        for piece, data in pieces.collect():  # 4 KB each
            self.bytes[(piece - 1) * len(data):piece * len(data)] = np.frombuffer(data, np.uint8)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        out = np.ones(len(hashes), bool)
        for s in SLICES:
            place = (hashes >> np.uint64(s)) & self.mask
            out &= (self.bytes[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return out


def _phrase_filters(width: int, known: int, parts: Parts):
    """Count the phrases of each share and cut their filter into ranges of the first ``known`` bits."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _shares(batches):
            _, _, ids, goes_on = _words(table)
            key = lambda at, words: _permute(np.stack([ids[at + k] for k in range(words)], axis=1))
            at = np.flatnonzero(goes_on)
            for k in range(1, width - 1):
                at = at[goes_on[at + k]]
            for shift in (0, 1):  # both parts that are one word shorter must be frequent
                at = at[parts.may_hold(key(at + shift, width - 1)[:, 0])]
            words, place = np.unique(ids, return_inverse=True)
            codes = place[at]
            for k in range(1, width):
                codes = np.unique(codes * len(words) + place[at + k], return_inverse=True)[1]
            _, first, counts = np.unique(codes, return_index=True, return_counts=True)
            keys = key(at[first], width)
            order = np.argsort(keys[:, 0])
            keys, counts = keys[order], counts[order]
            ranges = (keys[:, 0] >> np.uint64(64 - known)).astype(np.int64) if known else np.zeros(len(keys), np.int64)
            opens = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1])) if len(ranges) else np.zeros(0, np.int64)
            packed = [pack_filter(keys[a:b], counts[a:b], known) for a, b in zip(opens.tolist(), np.append(opens[1:], len(keys)).tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(ranges[opens], pa.int64()), pa.array(packed, pa.binary())], ["part", "filter"])
    return work


def _merge(known: int, least: int):
    """Add up the filters of one range and keep the phrases found ``least`` times or more."""
    def work(table: pa.Table) -> pa.Table:
        prefix = table.column("part")[0].as_py() if len(table) else 0
        filters = [unpack_filter(data, known, prefix) for data in table.column("filter").to_pylist()]
        keys, counts = np.concatenate([k for k, _ in filters]), np.concatenate([c for _, c in filters])
        order = np.lexsort(keys.T[::-1])
        keys, counts = keys[order], counts[order]
        opens = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        totals = np.add.reduceat(counts, opens)
        often = totals >= least
        ids = _permute(keys[opens[often]]).view(np.int64)
        return pa.table({**{f"w{k + 1}": ids[:, k] for k in range(ids.shape[1])}, "a": totals[often], "hash": keys[opens[often], 0].view(np.int64)})
    return work


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of every word: ``lang``, ``id``, ``word``, ``count``.  Two words with one id are an error."""
    counted = texts.mapInArrow(_distinct_words, "lang string, id long, word string, count long").groupBy("lang", "id").agg(
        F.min("word").alias("word"), F.max("word").alias("other"), F.sum("count").alias("count"))
    word = F.when(F.col("word") == F.col("other"), F.col("word")).otherwise(F.raise_error(F.concat(F.lit("one id for two words: "), "word", F.lit(", "), "other")))
    return counted.select("lang", "id", word.alias("word"), "count")


def count_phrases(texts: DataFrame, width: int, least: int, parts: Parts) -> DataFrame:
    """Phrases of ``width`` words found ``least`` times or more: word ids ``w1``, ``w2`` and so on, ``a`` and ``hash``.

    ``parts`` are the frequent phrases that are one word shorter.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known = int(size // RANGE).bit_length()
    filters = texts.mapInArrow(_phrase_filters(width, known, parts), "part long, filter binary")
    ids = "".join(f"w{k + 1} long, " for k in range(width))
    return filters.groupBy("part").applyInArrow(_merge(known, least), f"{ids}a long, hash long")


def _score(a: str, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))`` in exact decimals."""
    whole = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", (whole(F.col(a)) * whole(F.col(a))).cast("decimal(32,0)") * F.lit(1_000_000).cast("decimal(7,0)"), whole(left) * whole(right))


def find_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10, covered: int = 50) -> DataFrame:
    """Score all phrases of two and three words that occur ``least`` times or more in a language.

    A phrase is cut in two where its parts explain it best: ``score`` is the
    lowest ``floor(1000000 * a * a / (l * r))`` over its cuts, with ``a`` its own
    occurrences and ``l`` and ``r`` those of the parts; of equal cuts the first
    counts.  A pair goes when a longer phrase that holds it has ``covered`` percent
    or more of its occurrences.  ``n`` is the number of words of the language.
    Null texts are empty, and a null language is ``und``.
    """
    shared_dir(docs.sparkSession)
    lang = F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit(NO_LANG))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    words = count_words(texts).checkpoint()
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    words = words.where(F.col("count") >= least)
    pair_counts = count_phrases(texts, 2, least, Parts(words.select(F.col("id").alias("hash")))).checkpoint()
    triple_counts = count_phrases(texts, 3, least, Parts(pair_counts)).checkpoint()

    def named(rows: DataFrame, width: int) -> DataFrame:
        for k in range(1, width + 1):
            columns = [F.col("id").alias(f"w{k}"), F.col("word").alias(f"word{k}"), F.col("count").alias(f"f{k}"), *([F.col("lang")] if k == 1 else [])]
            rows = rows.join(words.select(*columns), f"w{k}")
        return rows

    pairs, triples = named(pair_counts, 2), named(triple_counts, 3)
    held = triple_counts.select("w1", "w2", "a").union(triple_counts.select("w2", "w3", "a")).groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    cut = lambda k, left, right: F.struct(_score("a", F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
    open_pairs = pairs.join(held, ["w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    counts = pair_counts.select("w1", "w2", "a")
    longer = (triples.join(counts.withColumnRenamed("a", "f12"), ["w1", "w2"])
              .join(counts.toDF("w2", "w3", "f23"), ["w2", "w3"]))
    found = (open_pairs.select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", cut(1, "f1", "f2").alias("cut"))
             .unionByName(longer.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", F.least(cut(1, "f1", "f23"), cut(2, "f12", "f3")).alias("cut"))))
    return found.join(sizes, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` phrases of each language by score, occurrences and text, with their ``rank``.

    Each language is ranked in shares first, so that its last ranking meets at
    most ``count`` phrases of each share however many there are.
    """
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    first = lambda rows, *keys: rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= count)
    ranked = first(first(found.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_SHARES))), "lang", "share"), "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
