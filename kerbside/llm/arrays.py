"""NumPy views of Arrow text columns: bytes, words, rolling hashes, window minima.

Texts of a batch lie one after another in a single byte array, so a few
array operations replace a Python loop over documents.  All hashes are
functions of the content alone: every task and every rerun computes the
same values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\v\f\r"
#: Odd multiplier of the rolling hashes, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: Bytes hashed at a time; longer texts are cut between words.
PIECE = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values() -> np.ndarray:
    """One fixed random 64-bit value per byte value."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(base: int, count: int) -> np.ndarray:
    """``base**0 .. base**(count-1)`` modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    return np.frombuffer(data, np.uint8)[first:last], offsets.astype(np.int64) - first


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` neighbouring values."""
    count, span, out = len(values) - width + 1, 1, values
    if count <= 0:
        return values[:0]
    while 2 * span <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    return np.minimum(out[:count], out[width - span:width - span + count]) if span < width else out[:count]


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, separators: bytes = SEPARATORS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word, in order; no word crosses two rows.

    ``lower`` hashes ASCII capitals as small letters.
    """
    separator = np.zeros(256, bool)
    separator[list(separators)] = True
    values = byte_values()
    if lower:
        values[65:91] = values[97:123]
    firsts = np.zeros(len(data) + 1, bool)
    firsts[offsets] = True
    longest = PIECE
    power, inverse = powers(BASE, longest + 1), powers(INVERSE, longest + 1)
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        stop = min(at + PIECE, len(data))
        if stop < len(data):  # end the piece between two words
            gap = np.flatnonzero(separator[data[at:stop]])
            if len(gap):
                stop = at + int(gap[-1]) + 1
            else:
                row = int(offsets[np.searchsorted(offsets, at, "right")])
                later = np.flatnonzero(separator[data[stop:row]])
                stop = stop + int(later[0]) if len(later) else row
        piece = data[at:stop]
        if len(piece) > longest:
            longest = len(piece)
            power, inverse = powers(BASE, longest + 1), powers(INVERSE, longest + 1)
        inside = ~separator[piece]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | firsts[at + 1:stop]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | firsts[at + 1:stop]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * power[:len(piece)], dtype=np.uint64, out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64)))
        starts.append(first + at)
        ends.append(last + at)
        at = stop
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def word_windows(hashes: np.ndarray, width: int, seed: int = 1) -> np.ndarray:
    """One 64-bit hash per run of ``width`` neighbouring words."""
    count = max(0, len(hashes) - width + 1)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out += hashes[k:k + count] * factors[k]
    return mix(out)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups of equal keys from a stream that is sorted by them: rows and the edges of the groups.

    Only the group that a batch breaks off in is held back.
    """
    held = None
    for batch in chain(batches, [None]):  # None ends the last group
        if batch is not None:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
        if held is None or not len(held):
            continue
        values = np.stack([held.column(k).to_numpy() for k in keys])
        new = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        edges = np.concatenate([[0], new, [len(held)] if batch is None else []]).astype(np.int64)
        if len(edges) > 1:
            yield held.slice(0, edges[-1]), edges
            held = held.slice(edges[-1])
