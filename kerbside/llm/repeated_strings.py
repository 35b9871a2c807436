"""Remove byte strings that an earlier document already holds, by prefix-free parsing.

Every string of ``length`` bytes is led by one of the short grams inside it:
the one with the least rolling hash, its trigger.  Neighbouring strings with
the same trigger form a phrase, and phrases overlap by ``length - 1`` bytes, so
each string lies whole in one phrase of the parse.  Equal strings have equal
triggers, whatever surrounds them.

1. Triggers that only one document holds are dropped: no string they lead repeats.
2. The phrases of the others are gathered by trigger as a dictionary that
   holds each phrase once, with the first document of the parse it occurs in.
   A phrase that occurs again in a later document is removed there whole.
3. The suffixes of the dictionary's phrases are sorted to a depth of
   ``length`` bytes.  Neighbours in this order that agree to that depth are one
   string in several phrases; carried back through the parse, all but its
   first document lose it.
4. A short line that many documents hold, each with other text around it, leads
   a new phrase in each.  The strings of such a trigger are not gathered but
   compared by their hashes, which spread them evenly.

Work on copied text so grows with the distinct phrases, not with the copies.
Null and empty texts, and texts shorter than ``length``, keep every byte.  Of
equal strings those in the document with the least id stay; rows that share an
id never remove each other's bytes, and documents with a null id come last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kerbside.llm import exchange as X
from kerbside.llm.arrays import BASE, byte_values, mix, sliding_min, text_bytes
from kerbside.llm.repeated_words import SPANS, span_lists

#: Strings of one phrase fit the bits of an integer.
PHRASE = 64
#: String starts handled at a time.
PIECE = 1 << 16
#: Strings of one trigger that are compared in one place; those of a trigger with more are spread.
TOGETHER = 1 << 20
#: What is known of a trigger: one block holds it, several do, or its strings are spread.
SEVERAL, SPREAD = 1, 2
#: Multiplier of the second hash of spread strings, which tells apart those that share the first.
CHECK = 0xD6E8FEB86659FD93
ALL = np.uint64(2**64 - 1)


def gram_hashes(data: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """Hash of every ``width``-byte string, built by joining strings of 1, 2, 4, ... bytes."""
    joined, span, out, done = byte_values()[data], 1, None, 0
    while True:
        factor = np.uint64(pow(base, span, 2**64))
        if width & span:
            out = joined if out is None else out[:len(joined) - done] * factor + joined[done:]
            done += span
        if 2 * span > width:
            return mix(out)
        joined = joined[:-span] * factor + joined[span:]
        span *= 2


def parse(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of all texts in order: position of the first string, number of strings, trigger."""
    sizes = np.diff(offsets)
    held = sizes >= length
    breaks = np.concatenate([offsets[:-1][held], offsets[1:][held] - length + 1, offsets[:-1][~held]])
    breaks = np.unique(breaks)
    found = []
    for at in range(0, len(data) - length + 1, PIECE):
        trigger = sliding_min(gram_hashes(data[at:at + PIECE + length - 1], gram), length - gram + 1)
        new = np.ones(len(trigger), bool)
        new[1:] = trigger[1:] != trigger[:-1]
        new[breaks[np.searchsorted(breaks, at):np.searchsorted(breaks, at + len(trigger))] - at] = True
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(trigger)))
        if counts.max() > PHRASE:  # a short period repeats its trigger for ever
            times = -(-counts // PHRASE)
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            starts, counts = np.repeat(starts, times) + nth * PHRASE, np.minimum(np.repeat(counts, times) - nth * PHRASE, PHRASE)
        found.append((starts + at, counts, mix(trigger[starts])))  # least values crowd at the low end: spread them
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts, counts, triggers = (np.concatenate(x) for x in zip(*found))
    inside = starts + length <= offsets[np.searchsorted(offsets, starts, "right")]
    return starts[inside], counts[inside], triggers[inside]


def hashes_at(data: np.ndarray, at: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
    """Hashes of the strings that start at the rising positions ``at``."""
    out = [np.zeros(0, np.uint64)]
    for begin in range(0, len(data) - length + 1, PIECE):
        here = at[np.searchsorted(at, begin):np.searchsorted(at, begin + PIECE)]
        if len(here):
            out.append(gram_hashes(data[begin:begin + PIECE + length - 1], length, base)[here - begin])
    return np.concatenate(out)


class _Block:
    """The parse of a block's documents."""

    def __init__(self, table: pa.Table, length: int, gram: int):
        self.length = length
        self.data, self.offsets = text_bytes(table.column("text"))
        self.starts, self.counts, triggers = parse(self.data, self.offsets, length, gram)
        self.ids = table.column("id").to_numpy()[np.searchsorted(self.offsets, self.starts, "right") - 1]
        self.triggers = X.Distinct(triggers, self.ids)

    def ask_triggers(self, block: int, parts: int) -> pa.Table:
        """Ask who else holds each trigger, and tell how many strings it leads here, as a power of two."""
        strings = np.bincount(self.triggers.place, self.counts, len(self.triggers.keys))
        sizes = np.ceil(np.log2(strings)).astype(np.uint8)
        return X.questions(block, 0, parts, self.triggers.keys, body=lambda a, b: sizes[a:b].tobytes())

    def keep_repeated(self, replied: pa.Table, parts: int) -> None:
        """Go on with the phrases whose trigger several documents hold, and list the distinct ones and the spread strings."""
        known = X.received(replied, 0, self.triggers.keys, parts, np.uint8)
        self._list_spread(np.flatnonzero((known == SPREAD)[self.triggers.place]))
        repeated = (known == SEVERAL) | (known != SPREAD) & (self.triggers.first != self.triggers.last)
        chosen = np.flatnonzero(repeated[self.triggers.place])
        self.starts, self.counts, self.ids = self.starts[chosen], self.counts[chosen], self.ids[chosen]
        raw, numbers = self.data.tobytes(), {}
        ends = self.starts + self.counts + self.length - 1
        self.place = np.fromiter((numbers.setdefault(raw[a:b], len(numbers)) for a, b in zip(self.starts.tolist(), ends.tolist())),
                                 np.int64, len(chosen))
        index = np.zeros(len(numbers), np.int64)
        index[self.place[::-1]] = np.arange(len(chosen))[::-1]  # the first place of each
        triggers = self.triggers.keys[self.triggers.place[chosen[index]]]
        order = np.argsort(triggers, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        phrases = list(numbers)
        self.place, self.phrases = rank[self.place], [phrases[i] for i in order.tolist()]
        self.keys, self.firsts = triggers[order], self.ids[index[order]]

    def _list_spread(self, phrases: np.ndarray) -> None:
        """List each string of these phrases once, by its hash."""
        counts = self.counts[phrases]
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        self.spread_at, self.spread_ids = np.repeat(self.starts[phrases], counts) + nth, np.repeat(self.ids[phrases], counts)
        self.spread = X.Distinct(hashes_at(self.data, self.spread_at, self.length), self.spread_ids)

    def ask_strings(self, block: int, parts: int) -> pa.Table:
        """Send each distinct phrase by its trigger, and each spread string by its hash."""
        checks = hashes_at(self.data, self.spread_at, self.length, CHECK)[self.spread.index]
        return pa.concat_tables([
            X.questions(block, 1, parts, self.keys, self.firsts, lambda a, b: _pack(self.phrases[a:b])),
            X.questions(block, 2, parts, self.spread.keys, self.spread.first, lambda a, b: checks[a:b].tobytes())])


def weigh_triggers(table: pa.Table, together: int) -> pa.Table:
    """Answer for each trigger whether several blocks hold it, and whether its strings are to be spread."""
    keys, counts = X.column(table, "keys", np.uint64)
    sizes, _ = X.column(table, "body", np.uint8)
    triggers, place, blocks = np.unique(keys, return_inverse=True, return_counts=True)
    strings = np.bincount(place, np.exp2(sizes.astype(np.float64)), len(triggers))
    known = np.where(strings > together, SPREAD, np.where(blocks > 1, SEVERAL, 0)).astype(np.uint8)
    return X.answers(table, counts, known[place])


def compare_spread(table: pa.Table) -> pa.Table:
    """Answer for each spread string whether another block holds it in an earlier document."""
    keys, counts = X.column(table, "keys", np.uint64)
    firsts, _ = X.column(table, "firsts", np.int64)
    checks, _ = X.column(table, "body", np.uint64)
    order = np.lexsort((checks, keys))
    new = np.ones(len(order), bool)
    new[1:] = (keys[order[1:]] != keys[order[:-1]]) | (checks[order[1:]] != checks[order[:-1]])
    again = np.zeros(len(order), bool)
    if len(order):
        again[order] = firsts[order] > np.minimum.reduceat(firsts[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return X.answers(table, counts, again)


def _pack(phrases: list[bytes]) -> bytes:
    return np.array([len(x) for x in phrases], np.int32).tobytes() + b"".join(phrases)


def _unpack(body: bytes, count: int) -> list[bytes]:
    ends = (np.cumsum(np.frombuffer(body, np.int32, count), dtype=np.int64) + 4 * count).tolist()
    return [body[a:b] for a, b in zip([4 * count, *ends], ends)]


def repeated_suffixes(phrases: list[bytes], firsts: np.ndarray, length: int) -> np.ndarray:
    """For each phrase the bits of those strings that also occur in a phrase with a smaller first document."""
    counts = np.array([len(x) for x in phrases], np.int64) - length + 1
    owner = np.repeat(np.arange(len(phrases)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    text = np.frombuffer(b"".join(phrases), np.uint8)
    begins = owner * (length - 1) + np.arange(len(owner))  # each phrase is length - 1 bytes longer than its strings are many
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, length)[begins]).view(f"S{length}").ravel()
    order = np.argsort(suffixes)
    ranked = suffixes[order]
    new = np.ones(len(order), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    documents = firsts[owner[order]]
    least = np.minimum.reduceat(documents, np.flatnonzero(new))[np.cumsum(new) - 1]
    again = np.zeros(len(order), np.uint64)
    again[order] = documents > least
    return np.bitwise_or.reduceat(again << nth.astype(np.uint64), np.cumsum(counts) - counts)


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                            together: int = TOGETHER) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Returns one row per document: ``row`` (its other columns), ``n_bytes``,
    ``spans`` (removed runs of bytes, as start and end) and ``kept`` (the bytes
left, as binary: a removed string may begin or end inside a character).
    ``together`` bounds the strings that are compared in one place because they
    share a trigger; it does not change the result.
    """
    if length < 4:
        raise ValueError("length must be at least 4 bytes")
    gram = max(length // 3, length - PHRASE + 1)
    blocks, parts = X.in_blocks(docs, id_col, text_col)

    def triggers(table: pa.Table, _: pa.Table | None) -> pa.Table:
        return _Block(table, length, gram).ask_triggers(table.column("block")[0].as_py(), parts)

    def dictionary(table: pa.Table, replied: pa.Table) -> pa.Table:
        block = _Block(table, length, gram)
        block.keep_repeated(replied, parts)
        return block.ask_strings(table.column("block")[0].as_py(), parts)

    def compare(table: pa.Table) -> pa.Table:
        of_level = lambda level: table.filter(pc.equal(table.column("level"), level))
        return pa.concat_tables([compare_phrases(of_level(1)), compare_spread(of_level(2))])

    def compare_phrases(table: pa.Table) -> pa.Table:
        keys, counts = X.column(table, "keys", np.uint64)
        firsts, _ = X.column(table, "firsts", np.int64)
        numbers: dict[bytes, int] = {}
        bodies = zip(table.column("body").to_pylist(), counts.tolist())
        place = np.fromiter((numbers.setdefault(x, len(numbers)) for body, n in bodies for x in _unpack(body, n)), np.int64, len(keys))
        least = np.full(len(numbers), X.NO_ID, np.int64)
        np.minimum.at(least, place, firsts)
        lead = np.zeros(len(numbers), np.uint64)
        lead[place] = keys
        _, group, sizes = np.unique(lead, return_inverse=True, return_counts=True)
        several = np.flatnonzero(sizes[group] > 1)  # phrases that share their trigger with another phrase
        masks = np.zeros(len(numbers), np.uint64)
        if len(several):
            phrases = list(numbers)
            masks[several] = repeated_suffixes([phrases[i] for i in several.tolist()], least[several], length)
        return X.answers(table, counts, np.where(firsts > least[place], ALL, masks[place]))

    def cut(table: pa.Table, replied: pa.Table) -> pa.Table:
        block = _Block(table, length, gram)
        block.keep_repeated(replied, parts)
        masks = X.received(replied, 1, block.keys, parts, np.uint64)[block.place]
        masks = np.where(block.ids > block.firsts[block.place], ALL, masks)
        change = np.zeros(len(block.data) + 1, np.int32)
        for nth in range(PHRASE):
            at = block.starts[(masks >> np.uint64(nth) & np.uint64(1)).astype(bool) & (block.counts > nth)]
            change[at + nth] += 1
            change[at + nth + length] -= 1
        spread = block.spread
        again = X.received(replied, 2, spread.keys, parts)[spread.place] | (block.spread_ids > spread.first[spread.place])
        change[block.spread_at[again]] += 1
        change[block.spread_at[again] + length] -= 1
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        stays, kept = ~gone, []
        for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
            kept.append(block.data[a:b][stays[a:b]].tobytes())
        return pa.table({"row": table.column("row"), "n_bytes": pa.array(np.diff(block.offsets), pa.int64()),
                         "spans": span_lists(gone, block.offsets), "kept": pa.array(kept, pa.binary())})

    seen = X.of_blocks(blocks, None, triggers, X.QUESTIONS).groupBy("part").applyInArrow(
        lambda table: weigh_triggers(table, together), X.ANSWERS)
    known = X.of_blocks(blocks, seen, dictionary, X.QUESTIONS).groupBy("part").applyInArrow(compare, X.ANSWERS)
    schema = T.StructType([blocks.schema["row"], T.StructField("n_bytes", T.LongType()), T.StructField("spans", SPANS),
                           T.StructField("kept", T.BinaryType())])
    return X.of_blocks(blocks, seen.unionByName(known), cut, schema)
