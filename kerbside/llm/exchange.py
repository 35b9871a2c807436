"""Ask the whole corpus which keys occur elsewhere, in compact form.

Documents are dealt into blocks by their id.  A block sends each of its keys
once, sorted and packed into a binary value per key range ("part"), however
often it holds the key; a part compares the keys of all blocks and answers
with one bit for each key it was sent.  A key that a third of all documents
hold therefore costs one entry per block, and no group grows with the copies
of a passage.

The exchange of the texts by block is the same in every step of a plan, so
Spark runs it once and reuses its files.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Mean bytes of text in a block.
BLOCK_BYTES = 2 << 20
#: Blocks for each key range.  Every block sends a row to most ranges, so fewer ranges mean fewer and longer rows.
BLOCKS_PER_PART = 4
#: Documents without an id come after all others.
NO_ID = 2**63 - 1
#: Rows between blocks and parts; ``level`` tells the steps of an operator apart.
QUESTIONS = "part int, block int, level int, keys binary, firsts binary, body binary"
ANSWERS = "block int, part int, level int, answer binary"


def in_blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Columns ``block``, ``id``, ``text`` and ``row`` (the document without its text); number of key ranges."""
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = max(size // BLOCK_BYTES + 1, partitions)
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    return docs.select(F.pmod(F.xxhash64(key), F.lit(count)).cast("int").alias("block"), key.alias("id"),
                       F.col(text_col).cast("string").alias("text"), F.struct(*rest).alias("row")), max(count // BLOCKS_PER_PART, partitions)


def in_order(table: pa.Table) -> pa.Table:
    """The documents of a block by id, then text, so that every step sees them alike."""
    return table.take(pc.sort_indices(table.select(["id", "text"]), sort_keys=[("id", "ascending"), ("text", "ascending")]))


class Distinct:
    """The distinct values of ``keys`` in order, with the least and greatest id of each.

    ``ids`` must rise along the positions.
    """

    def __init__(self, keys: np.ndarray, ids: np.ndarray):
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        opens = np.flatnonzero(new)
        self.keys, self.index = ranked[opens], order[opens]
        self.first = ids[self.index]
        self.last = ids[order[np.append(opens[1:], len(keys)) - 1]] if len(keys) else ids[:0]
        self.place = np.empty(len(keys), np.int64)  # of each given key among the distinct ones
        self.place[order] = np.cumsum(new) - 1


def part_edges(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts that sorted keys fall in, and where each begins."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    opens = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
    return part[opens].astype(np.int32), np.append(opens, len(keys))


def questions(block: int, level: int, parts: int, keys: np.ndarray, firsts: np.ndarray | None = None,
              body: Callable[[int, int], bytes] | None = None) -> pa.Table:
    """One row for each part that some of the sorted keys fall in."""
    names, edges = part_edges(keys, parts)
    spans = list(zip(edges[:-1].tolist(), edges[1:].tolist()))
    return pa.table({
        "part": pa.array(names, pa.int32()), "block": pa.array([block] * len(spans), pa.int32()),
        "level": pa.array([level] * len(spans), pa.int32()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
        "firsts": pa.array([None if firsts is None else firsts[a:b].tobytes() for a, b in spans], pa.binary()),
        "body": pa.array([None if body is None else body(a, b) for a, b in spans], pa.binary())})


def column(table: pa.Table, name: str, kind) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column and the number in each row."""
    rows = table.column(name).to_pylist()
    return np.frombuffer(b"".join(rows), kind), np.array([len(x) for x in rows], np.int64) // np.dtype(kind).itemsize


def answers(table: pa.Table, counts: np.ndarray, values: np.ndarray) -> pa.Table:
    """Send each block the values for the keys it asked about; booleans are packed to bits."""
    edges = np.append(0, np.cumsum(counts))
    pack = (lambda x: np.packbits(x).tobytes()) if values.dtype == bool else np.ndarray.tobytes
    return pa.table({"block": table.column("block"), "part": table.column("part"), "level": table.column("level"),
                     "answer": pa.array([pack(values[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.binary())})


def seen_elsewhere(table: pa.Table) -> pa.Table:
    """Answer for each key whether another block sent it too."""
    keys, counts = column(table, "keys", np.uint64)
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order] = np.append(same, False) | np.append(False, same) if len(keys) else False
    return answers(table, counts, out)


def received(table: pa.Table, level: int, keys: np.ndarray, parts: int, kind=bool) -> np.ndarray:
    """The answers of one level, in the order of the block's sorted keys."""
    mine = table.filter(pc.equal(table.column("level"), level)).sort_by("part")
    _, edges = part_edges(keys, parts)
    rows = mine.column("answer").to_pylist()
    if len(rows) != len(edges) - 1:
        raise ValueError(f"{len(rows)} answers to {len(edges) - 1} questions")
    if kind is not bool:
        return np.frombuffer(b"".join(rows), kind)
    bits = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(rows, np.diff(edges).tolist())]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)


def of_blocks(docs: DataFrame, replies: DataFrame | None, work: Callable, schema) -> DataFrame:
    """Apply ``work(documents, answers)`` to each block with the answers it received so far."""
    if replies is None:
        return docs.groupBy("block").applyInArrow(lambda table: work(in_order(table), None), schema)
    return docs.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        lambda table, replied: work(in_order(table), replied), schema)
