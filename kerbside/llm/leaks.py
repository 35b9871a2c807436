"""Find passages of benchmark items inside documents.

An item leaks if some window of a document, as many words long as the item,
has a weighted similarity of at least 0.8 with it: over shingles of five words,
the sum of the smaller counts over the sum of the larger ones.  A document that is
shorter than the item is a window as a whole.

Windows as long as an item get a SimHash fingerprint.  Fingerprints are cut into
blocks, and the index of each block lists the items within a few bits of every
block value, so that every item within the full radius is found in at least one
block.  The items found are then verified by their exact similarity.

A window that leaks holds many shingles of its item, in whatever order, so those
that hold too few get no fingerprint.  Fingerprints of neighbouring windows come
from running sums, so long items need no more memory than short ones.

Words are split at ASCII white space and compared with A-Z lowered.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import find_words, text_bytes, word_windows

SHINGLE = 5
SIMILARITY = 0.8
#: Fingerprints of windows at the least similarity differ in about 9 bits, with a deviation of 3.
BLOCKS = 7
BLOCK_RADIUS = 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Items that one pass over the documents looks for, and bytes of their texts.
ITEMS = 5000
ITEM_BYTES = 16 << 20
#: Shingles beyond one window whose bits are summed at a time.
SPAN = 1 << 14
#: Pairs of a window and an item looked up at a time.
PAIRS = 1 << 24
MATCHES = "array<struct<item_id: long, similarity: double, start: long, end: long>>"


def window_prints(shingles: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """SimHash fingerprints of the windows of ``count`` shingles at rising ``starts``."""
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        # Windows that begin close together share their sums.
        b = int(np.searchsorted(starts, starts[a] + max(count, SPAN)))
        apart = np.flatnonzero(np.diff(starts[a:b]) > count)
        b = a + int(apart[0]) + 1 if len(apart) else b
        span = np.ascontiguousarray(shingles[starts[a]:starts[b - 1] + count])
        bits = np.unpackbits(span.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        sums = np.zeros((len(span) + 1, 64), np.int32)
        np.cumsum(bits, axis=0, dtype=np.int32, out=sums[1:])
        at = starts[a:b] - starts[a]
        out[a:b] = np.packbits((sums[at + count] - sums[at]) * 2 > count, axis=1, bitorder="little").view(np.uint64).ravel()
        a = b
    return out


class ItemIndex:
    """Shingles and fingerprints of a bounded number of items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.sizes, self.counts, hashes, owners, prints = [], [], [], [], [], []
        for item_id, text in items:
            data, offsets = text_bytes(pa.array([text]))
            words = find_words(data, offsets, lower=True)[2]
            if not len(words):
                continue
            shingles = word_windows(words, min(SHINGLE, len(words)))
            hashes.append(np.unique(shingles))
            owners.append(np.full(len(hashes[-1]), len(self.ids)))
            prints.append(window_prints(shingles, np.zeros(1, np.int64), len(shingles))[0])
            self.ids.append(item_id)
            self.sizes.append(len(words))
            self.counts.append(Counter(shingles.tolist()))
        self.sizes = np.array(self.sizes, np.int64)
        self.prints = np.array(prints, np.uint64)
        hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owners = np.concatenate(owners)[order] if len(hashes) else np.zeros(0, np.int64)
        self.maybe = np.zeros(1 << 22, bool)  # by the top bits of a shingle's hash
        self.maybe[self.hashes >> np.uint64(42)] = True
        self.edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
        self.near = []  # by block: block value x item, true within BLOCK_RADIUS bits
        for a, b in zip(self.edges, self.edges[1:]):
            values = np.arange(1 << b - a, dtype=np.uint64)
            self.near.append(np.bitwise_count(values[:, None] ^ self._block(self.prints, a, b)) <= BLOCK_RADIUS)

    @staticmethod
    def _block(prints: np.ndarray, a: int, b: int) -> np.ndarray:
        return prints >> np.uint64(a) & np.uint64((1 << b - a) - 1)

    def lookup(self, prints: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a fingerprint and one of ``items`` within the radius, by their places."""
        if len(prints) * len(items) > PAIRS and len(prints) > 1:
            half = len(prints) // 2
            (a, b), (c, d) = self.lookup(prints[:half], items), self.lookup(prints[half:], items)
            return np.append(a, c + half), np.append(b, d)
        found = np.zeros((len(prints), len(items)), bool)
        for near, a, b in zip(self.near, self.edges, self.edges[1:]):
            found |= near[self._block(prints, a, b)[:, None], items]
        at, item = np.nonzero(found)
        close = np.bitwise_count(prints[at] ^ self.prints[items[item]]) <= RADIUS
        return at[close], items[item[close]]

    def windows(self, hashes: np.ndarray, edges: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows with enough shingles of ``width`` words that an item has too: first word, number of words and item."""
        shingles = word_windows(hashes, width)
        at = np.flatnonzero(self.maybe[shingles >> np.uint64(42)])
        at = at[at + width <= edges[np.searchsorted(edges, at, "right")]]
        low, high = (np.searchsorted(self.hashes, shingles[at], side) for side in ("left", "right"))
        counts = high - low
        items = self.owners[np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)]
        at = np.repeat(at, counts)
        known = np.minimum(self.sizes[items], SHINGLE) == width
        items, at = items[known], at[known]
        order = np.lexsort((at, items))
        items, at = items[order], at[order]
        text = np.searchsorted(edges, at, "right")
        begin, end = edges[text - 1], edges[text]
        sizes = np.minimum(self.sizes[items], end - begin)
        here, there = sizes - width + 1, self.sizes[items] - width + 1
        # shared / (here + there - shared) reaches 4/5 when shared is 4/9 of both.
        needed = -(-4 * (here + there) // 9)
        last = np.arange(len(at)) + needed - 1
        whole = last < len(at)
        last = np.where(whole, last, 0)
        whole &= (items[last] == items) & (text[last] == text)
        # Windows that begin at or before a shared shingle and reach the last one needed; those before an earlier one are its own.
        first, final = np.maximum(at[last] - here + 1, begin), np.minimum(at, end - sizes)
        first[1:] = np.where(items[1:] == items[:-1], np.maximum(first[1:], at[:-1] + 1), first[1:])
        counts = np.where(whole, np.maximum(final - first + 1, 0), 0)
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(first, counts) + nth, np.repeat(sizes, counts), np.repeat(items, counts)

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> list[dict[int, tuple[float, int, int]]]:
        """Per text: by item, the best similarity and the first word and the end of the window that has it."""
        found: list[dict[int, tuple[float, int, int]]] = [{} for _ in offsets[1:]]
        first, _, hashes = find_words(data, offsets, lower=True)
        edges = np.searchsorted(first, offsets)
        for width in np.unique(np.minimum(self.sizes, SHINGLE)).tolist():
            shingles = word_windows(hashes, width)
            starts, sizes, items = self.windows(hashes, edges, width)
            for size in np.unique(sizes).tolist():
                same = sizes == size
                begins, wanted = np.unique(starts[same]), np.unique(items[same])
                text = np.searchsorted(edges, begins, "right") - 1
                at, item = self.lookup(window_prints(shingles, begins, size - width + 1), wanted)
                # A window is as long as its item, or it is a whole text that is shorter.
                fits = (self.sizes[item] == size) | ((self.sizes[item] > size) & (edges[text[at] + 1] - edges[text[at]] == size))
                for i, row, begin in zip(item[fits].tolist(), text[at[fits]].tolist(), begins[at[fits]].tolist()):
                    here, there = Counter(shingles[begin:begin + size - width + 1].tolist()), self.counts[i]
                    shared = (here & there).total()
                    similarity = shared / (here.total() + there.total() - shared)
                    if similarity >= SIMILARITY and similarity > found[row].get(i, (0.0,))[0]:
                        found[row][i] = similarity, begin - int(edges[row]), begin - int(edges[row]) + size
        return found


def leak_finder(items: DataFrame, id_col: str = "item_id", text_col: str = "text"):
    """A function from a text column to the items that leak into it.

    Each match holds the item's id, the similarity, and the first word and the
    end of the most similar window.  Null and empty items and texts match nothing; an item
    of fewer than five words must occur whole.  Items are read in blocks of a
    bounded number and size, and the documents are searched once for each block.
    """
    spark, finders, block = items.sparkSession, [], []

    def finder(block: list[tuple[int, str]]):
        index = spark.sparkContext.broadcast(ItemIndex(block))

        def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = index.value
            for batch in batches:
                found = known.matches(*text_bytes(batch)) if known.ids else [{}] * len(batch)
                yield pa.array([[{"item_id": known.ids[i], "similarity": s, "start": a, "end": b}
                                 for i, (s, a, b) in sorted(row.items())] for row in found],
                               pa.list_(pa.struct({"item_id": pa.int64(), "similarity": pa.float64(), "start": pa.int64(), "end": pa.int64()})))
        return F.arrow_udf(search, MATCHES)

    held = 0
    for row in items.select(F.col(id_col).cast("long"), F.col(text_col)).where(F.col(text_col).isNotNull()).toLocalIterator():
        block.append(tuple(row))
        held += len(row[1])
        if len(block) == ITEMS or held >= ITEM_BYTES:
            finders.append(finder(block))
            block, held = [], 0
    if block or not finders:
        finders.append(finder(block))

    def find(text: Column) -> Column:
        return F.concat(*[search(text) for search in finders])
    return find
