"""Group near copies by SimHash fingerprints, searched with BK-trees.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
a text's word shingles, so similar texts differ in few bits.  Fingerprints
within ``radius`` bits of each other link, and chains of links form groups.

Only distinct fingerprints are compared.  Two of them that differ in at most
``radius`` bits agree on all but ``radius`` of any number of bit blocks, so they
meet in at least one shard keyed by the blocks they agree on.  Each shard is a
BK-tree: a node's children are keyed by their distance to it, and a search
follows only keys within the radius.  A shard returns one link per member, never
all pairs, and the links are joined into groups by connected components.  The
members of a crowded shard, such as the variants of one template, are dealt anew
by more bits, so that they spread over many shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import sorted_groups, text_bytes
from kerbside.operators.components import connected_components
from kerbside.session import shared_dir

BITS = 64
#: Fingerprints that may share a shard on average before shards are keyed by more bits.
SHARD = 64
#: Fingerprints above which a shard is dealt anew, and how often that is done.
CROWDED = 4096
MOST_DEALS = 4
#: Shingles whose bits are unpacked at a time.
PIECE = 1 << 15


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of one text: capitals A-Z lowered, words split at ASCII white space, repeats counted.

    A text with fewer words than a shingle is one shingle; one without words is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    starts = [0, *(ends[:len(words) - width] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[width - 1:].tolist())], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), PIECE):
        bits = np.unpackbits(hashes[at:at + PIECE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(shingle: int = 3):
    """A function from a text column to its fingerprint, as a signed long; null is a text without words."""
    def work(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            data, offsets = text_bytes(batch)
            values = [fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.array(np.array(values, np.uint64).view(np.int64))
    return F.arrow_udf(work, "long")


class BKTree:
    """Numbers in a metric tree: the children of a node are keyed by their bit distance to it."""

    def __init__(self, root: int):
        self.values, self.children = [root], [{}]

    def add(self, value: int) -> None:
        node = 0
        while True:
            distance = (self.values[node] ^ value).bit_count()
            child = self.children[node].get(distance)
            if child is None:
                self.children[node][distance] = len(self.values)
                self.values.append(value)
                self.children.append({})
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Positions, in order of insertion, of the values at most ``radius`` bits away."""
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                yield node
            for edge, child in self.children[node].items():
                if -radius <= edge - distance <= radius:
                    open_nodes.append(child)


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect the members of a shard as all links within the radius would, one per member at most."""
    leader = list(range(len(values)))

    def top(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    tree = BKTree(values[0])
    for i, value in enumerate(values[1:], 1):
        for other in tree.within(value, radius):
            a, b = top(i), top(other)
            leader[max(a, b)] = min(a, b)
        tree.add(value)
    yield from ((value, values[top(i)]) for i, value in enumerate(values) if top(i) != i)


def shard_masks(count: int, radius: int, deal: int = 0) -> list[int]:
    """Bit masks such that any two of ``count`` fingerprints within the radius agree under one of them.

    With every ``deal`` the fingerprints of a shard have more bits in common.
    """
    blocks = radius + 1 + 2 * deal
    while blocks < BITS // 4 and count > SHARD << BITS * (blocks - radius) // blocks:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def link_fingerprints(prints: DataFrame, radius: int, deal: int = 0) -> DataFrame:
    """Links (``src``, ``dst``) that connect the distinct values of the long column ``fingerprint``."""
    masks = [m - (1 << BITS) if m >> BITS - 1 else m for m in shard_masks(prints.count(), radius, deal)]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    dealt = prints.select("fingerprint", F.explode(keys).alias("key")).select("key.mask", "key.bits", "fingerprint")
    deeper = None
    if deal < MOST_DEALS:
        crowded = dealt.groupBy("mask", "bits").count().where(F.col("count") > CROWDED).select("mask", "bits").checkpoint()
        if not crowded.isEmpty():
            members = dealt.join(crowded, ["mask", "bits"], "left_semi").select("fingerprint").distinct().checkpoint()
            dealt = dealt.join(crowded, ["mask", "bits"], "left_anti")
            deeper = link_fingerprints(members, radius, deal + 1)
    shards = dealt.repartition("mask", "bits").sortWithinPartitions("mask", "bits", "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in sorted_groups(batches, ["mask", "bits"]):
            values = table.column("fingerprint").to_numpy().view(np.uint64)
            links = [link for a, b in zip(edges[:-1], edges[1:]) if b - a > 1 for link in shard_links(values[a:b].tolist(), radius)]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    links = shards.mapInArrow(search, "src long, dst long")
    return links if deeper is None else links.unionByName(deeper)


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint every document and find its group.

    Returns one row per document: ``id``, ``text_hash`` (tells rows with one id
    apart), ``fingerprint`` (long) and ``component_id``, the least id of all
    documents reachable by links, itself included.  Documents without words have
    fingerprint 0 and link like any other.  A null id is never the least; a group
    of null ids only has a null ``component_id``.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"),
                         fingerprints(shingle)(F.col(text_col)).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    links = link_fingerprints(distinct.select("fingerprint"), radius).distinct().checkpoint()
    linked = links.select(F.explode(F.array("src", "dst")).alias("id"))
    groups = connected_components(linked, links).select(F.col("id").alias("fingerprint"), "component")
    placed = distinct.join(groups, "fingerprint", "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    placed = placed.join(least, "component").select("fingerprint", "component_id").checkpoint()
    return prints.join(placed, "fingerprint").select("id", "text_hash", "fingerprint", "component_id")
