"""Remove passages of words that an earlier document already holds.

Works level by level.  Short windows are tested first; only where they occur
in several documents are they extended to (up to) twice their length and
tested again, until the wanted length is reached or nothing is left.  At the
shortest level one window out of each longer one is enough, chosen by its
hash: if that one is unique, so is every longer window around it.

Documents are compared by id.  Of equal windows those in the document with
the least id stay, also when that document repeats them; rows that share an
id never remove each other's words.  Null and empty texts have no words, and
documents with a null id come last.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kerbside.llm import exchange as X
from kerbside.llm.arrays import find_words, mix, sliding_min, text_bytes, word_windows

#: The shortest level is at most this many words long.
SHORTEST = 8
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def level_widths(length: int) -> list[int]:
    """Window lengths from the shortest level to ``length``, each at most twice the one before."""
    widths = [length]
    while widths[0] > SHORTEST:
        widths.insert(0, (widths[0] + 1) // 2)
    return widths


class _Block:
    """The words of a block's documents and the windows that are still candidates."""

    def __init__(self, table: pa.Table, widths: list[int]):
        self.data, self.offsets = text_bytes(table.column("text"))
        starts, _, self.hashes = find_words(self.data, self.offsets)
        self.edges = np.searchsorted(starts, self.offsets)  # first word of each document
        counts = np.diff(self.edges)
        self.ids = np.repeat(table.column("id").to_numpy(), counts)
        self.room = np.repeat(self.edges[1:], counts) - np.arange(len(self.hashes))
        self.widths = widths

    def sampled(self) -> tuple[np.ndarray, np.ndarray]:
        """Windows of the second level, and the hash of the short window that stands for each."""
        short, wide = self.widths[:2]
        windows = np.flatnonzero(self.room >= wide)
        least = sliding_min(word_windows(self.hashes, short), wide - short + 1)[windows]
        return windows, mix(least)  # least values crowd at the low end: spread them

    def candidates(self, level: int, replied: pa.Table | None, parts: int) -> tuple[np.ndarray, np.ndarray, X.Distinct]:
        """Windows to test at ``level``, their hashes and the distinct ones."""
        if len(self.widths) == 1:
            windows = np.flatnonzero(self.room >= self.widths[0])
            keys = word_windows(self.hashes, self.widths[0])[windows]
            return windows, keys, X.Distinct(keys, self.ids[windows])
        windows, keys = self.sampled()
        distinct = X.Distinct(keys, self.ids[windows])
        for done in range(level):
            repeated = X.received(replied, done, distinct.keys, parts) | (distinct.first != distinct.last)
            windows = windows[repeated[distinct.place]]
            width = self.widths[done + 1]
            if done:  # both halves of the longer window must be repeated
                shift = width - self.widths[done]
                known = np.zeros(len(self.hashes) + width, bool)
                known[windows] = True
                windows = windows[(self.room[windows] >= width) & known[windows + shift]]
            keys = word_windows(self.hashes, width)[windows]
            distinct = X.Distinct(keys, self.ids[windows])
        return windows, keys, distinct

    def removed(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Whether each word is covered by one of ``windows``."""
        change = np.zeros(len(self.hashes) + 1, np.int64)
        change[windows] += 1
        change[windows + width] -= 1
        return np.cumsum(change[:-1]) > 0


def _seen_earlier(table: pa.Table) -> pa.Table:
    """Answer for each window whether a block sent it from a document with a smaller id."""
    keys, counts = X.column(table, "keys", np.uint64)
    checks, _ = X.column(table, "body", np.uint64)
    firsts, _ = X.column(table, "firsts", np.int64)
    order = np.lexsort((firsts, checks, keys))
    keys, checks, ranked = keys[order], checks[order], firsts[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])
    out = np.zeros(len(keys), bool)
    out[order] = ranked > ranked[np.flatnonzero(new)][np.cumsum(new) - 1]
    return X.answers(table, counts, out)


def runs(flags: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of set flags that stay within a row: starts, ends, and the runs before each row."""
    opens, closes = flags.copy(), flags.copy()
    inner = edges[(edges > 0) & (edges < len(flags))]
    opens[1:] &= ~flags[:-1]
    closes[:-1] &= ~flags[1:]
    opens[inner] |= flags[inner]
    closes[inner - 1] |= flags[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, edges)


def span_lists(flags: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The runs of each row as (start, end) counted from the row's start."""
    starts, ends, places = runs(flags, edges)
    base = np.repeat(edges[:-1], np.diff(places))
    pairs = pa.StructArray.from_arrays([pa.array(starts - base, pa.int64()), pa.array(ends - base, pa.int64())], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(places, pa.int32()), pairs)


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13) -> DataFrame:
    """Remove each word covered by a ``length``-word window that also starts in a document with a smaller id.

    Returns one row per document: ``row`` (its other columns), ``n_words``,
    ``spans`` (removed runs of words, as start and end) and ``kept`` (the
    words left, joined by one space).
    """
    blocks, parts = X.in_blocks(docs, id_col, text_col)
    widths = level_widths(length)
    final = max(len(widths) - 1, 0)

    def ask(level: int):
        def work(table: pa.Table, replied: pa.Table | None) -> pa.Table:
            block = _Block(table, widths)
            windows, _, distinct = block.candidates(level, replied, parts)
            number = table.column("block")[0].as_py() if len(table) else 0
            if level < final:
                return X.questions(number, level, parts, distinct.keys)
            at = windows[distinct.index]
            checks = word_windows(block.hashes, length, seed=2)[at]  # with the key, 128 bits tell windows apart
            return X.questions(number, level, parts, distinct.keys, distinct.first, lambda a, b: checks[a:b].tobytes())
        return work

    def cut(table: pa.Table, replied: pa.Table) -> pa.Table:
        block = _Block(table, widths)
        windows, _, distinct = block.candidates(final, replied, parts)
        earlier = X.received(replied, final, distinct.keys, parts)[distinct.place]
        earlier |= block.ids[windows] > distinct.first[distinct.place]
        gone = block.removed(windows[earlier], length)
        stays, kept, raw = ~gone, [], block.data.tobytes()
        for i, (a, b) in enumerate(zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())):
            words = raw[a:b].split()
            kept.append(b" ".join(compress(words, stays[block.edges[i]:block.edges[i + 1]].tolist())))
        return pa.table({"row": table.column("row"), "n_words": pa.array(np.diff(block.edges), pa.int64()),
                         "spans": span_lists(gone, block.edges), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    replies = None
    for level in range(final + 1):
        asked = X.of_blocks(blocks, replies, ask(level), X.QUESTIONS)
        answered = asked.groupBy("part").applyInArrow(_seen_earlier if level == final else X.seen_elsewhere, X.ANSWERS)
        replies = answered if replies is None else replies.unionByName(answered)
    schema = T.StructType([blocks.schema["row"], T.StructField("n_words", T.LongType()), T.StructField("spans", SPANS),
                           T.StructField("kept", T.StringType())])
    return X.of_blocks(blocks, replies, cut, schema)
