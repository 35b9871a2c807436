"""Count the tokens of a byte-level byte-pair encoding without making them.

Each piece that the split pattern cuts from a text starts as a linked list of
its bytes.  A heap yields the adjacent pair with the lowest merge rank, the
pair becomes one symbol, and its new neighbours enter the heap.  Every merge
takes one symbol away, so the count is the number of bytes less the number of
merges.

Words recur, so a worker remembers the counts of words it has met.  The memory
travels with the merge table as a broadcast value and lasts for all tasks of a
worker; it only saves time, never changes a count, and starts afresh when full.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Split pattern of the byte-level pre-tokenizer; white space is the Unicode property.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: A piece always begins at a space between words, unless white space stands on both sides of it.
TANGLED = r"\s \s|\s \Z"
#: More than a vocabulary has symbols.
SYMBOLS = 1 << 20
#: Words remembered at a time by a worker.
REMEMBERED = 1_000_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class TokenCounts:
    """Counts tokens under the merges and special strings of a ``tokenizer.json``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        numbers = {letter: b for b, letter in enumerate(byte_letters())}
        self.ranks: dict[int, int] = {}  # by pair of symbols, packed into one number
        self.symbols: list[int] = []  # made by the merge of each rank
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[numbers[left] * SYMBOLS + numbers[right]] = rank
            self.symbols.append(numbers.setdefault(left + right, len(numbers)))
        self.words: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def count_piece(self, piece: str) -> int:
        """Symbols left of one piece after all merges."""
        symbols = [*piece.encode()]
        count = len(symbols)
        if count == 1:
            return 1
        rank_of, made = self.ranks.get, self.symbols
        # An entry of the heap is rank * width + place of the left symbol.
        width = count
        heap = [rank * width + i for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
                if (rank := rank_of(a * SYMBOLS + b)) is not None]
        heapify(heap)
        following, previous = [*range(1, count), 0], [*range(-1, count - 1)]
        while heap:
            rank, i = divmod(heappop(heap), width)
            j = following[i]
            if not j or rank_of(symbols[i] * SYMBOLS + symbols[j]) != rank:
                continue  # one of the two has merged since
            symbol = symbols[i] = made[rank]
            after = following[i] = following[j]
            following[j] = 0
            count -= 1
            if after:
                previous[after] = i
                if (rank := rank_of(symbol * SYMBOLS + symbols[after])) is not None:
                    heappush(heap, rank * width + i)
            before = previous[i]
            if before >= 0 and (rank := rank_of(symbols[before] * SYMBOLS + symbol)) is not None:
                heappush(heap, rank * width + before)
        return count

    def count_pieces(self, text: str, split) -> int:
        """Tokens of a text cut by the split pattern."""
        total = 0
        for piece in split(text):
            count = self.pieces.get(piece)
            if count is None:
                count = self.count_piece(piece)
                if len(piece) < 50:
                    if len(self.pieces) >= REMEMBERED:
                        self.pieces.clear()
                    self.pieces[piece] = count
            total += count
        return total

    def count_text(self, text: str, split, tangled) -> int:
        """Tokens of a text without special strings, word by word where its spaces allow."""
        if tangled(text):
            return self.count_pieces(text, split)
        first, *rest = text.split(" ")
        total, words = self.count_pieces(first, split), self.words
        try:
            return total + sum(map(words.__getitem__, rest))
        except KeyError:
            pass
        for word in rest:
            count = words.get(word)
            if count is None:
                count = self.count_pieces(" " + word, split)
                if len(word) < 50:
                    if len(words) >= REMEMBERED:
                        words.clear()
                    words[word] = count
            total += count
        return total


def token_counter(spark: SparkSession, path: str | None = None):
    """A function from a text column to its number of tokens (long).

    ``path`` names a byte-level ``tokenizer.json``; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.  The file is
    read once and its merges, whose number the vocabulary fixes, are broadcast.
    Special strings inside a text count as one token each; null and empty texts
    have none.
    """
    table = spark.sparkContext.broadcast(TokenCounts(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = table.value
        split, tangled = regex.compile(PIECES).findall, re.compile(TANGLED).search
        cut = re.compile("|".join(map(re.escape, sorted(counts.special, key=len, reverse=True)))).split
        for batch in batches:
            out = np.zeros(len(batch), np.int64)
            for i, value in enumerate(batch):
                text = value.as_py()
                if not text:
                    continue
                parts = cut(text) if any(s in text for s in counts.special) else [text]
                out[i] = len(parts) - 1 + sum(counts.count_text(part, split, tangled) for part in parts)
            yield pa.array(out)

    return F.arrow_udf(count, "long")
