"""Link near-identical embeddings, found by p-stable hashing and checked by exact cosine.

Vectors are scaled to length one and projected on random directions; each
projection is cut into steps of a fixed width.  Close vectors mostly fall on the
same steps.  A table joins several projections into one bucket, and with enough
tables two vectors at the least similarity share a bucket almost surely.

Equal vectors are compared once.  Only a vector's number and the 64 signs of
further projections go through the buckets.  Those whose signs come close to
another's form families, and only their vectors are fetched, once for each
family, to work out the cosine of all its pairs in double precision.  A family
returns one number of links and one connection for each vector, not the pairs,
and a bucket larger than a tile is compared tile by tile in separate tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import mix, sorted_groups
from kerbside.operators.components import connected_components
from kerbside.operators.selection import bounded
from kerbside.session import shared_dir

#: Width of a projection's steps.
WIDTH = 1.6
#: Chance to miss a pair that has exactly the least similarity.
MISSED = 1e-4
#: Unrelated vectors that may share a bucket with a vector on average.
STRANGERS = 256
#: Vectors of a bucket compared in one go.
TILE = 2048
#: One vector in so many is counted to find crowded buckets, which only decides how their work is divided.
COUNTED = 16
#: A bucket's number ends in that of its table.
MOST_TABLES = 1 << 16
#: Most crowded buckets that are sent to every task; more are joined by a shuffle.
MOST_BROADCAST = 1 << 20


def same_step(distance: float) -> float:
    """Chance that two vectors this far apart fall on the same step of a projection."""
    t = WIDTH / distance
    return math.erf(t / math.sqrt(2)) - math.sqrt(2 / math.pi) / t * (1 - math.exp(-t * t / 2))


def table_plan(count: int, similarity: float) -> tuple[int, int]:
    """Number of tables, and of projections in each, for ``count`` vectors."""
    near, far = same_step(math.sqrt(2 - 2 * similarity)), same_step(math.sqrt(2))
    joined = max(1, math.ceil(math.log(max(count / STRANGERS, 1)) / -math.log(far)))
    return math.ceil(math.log(MISSED) / math.log(1 - near**joined)), joined


def unit_rows(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of one length, in double precision and scaled to length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


@lru_cache(maxsize=8)
def _directions(size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(size)
    return random.standard_normal((size, count)), random.uniform(0, WIDTH, count)


def bucket_signatures(rows: np.ndarray, tables: int, joined: int) -> np.ndarray:
    """The bucket of each vector in each table, as 32-bit values."""
    directions, shift = _directions(rows.shape[1], tables * joined)
    steps = np.floor((rows @ directions + shift) / WIDTH).astype(np.int64).view(np.uint64).reshape(len(rows), tables, joined)
    factors = mix(np.arange(1, joined + 1, dtype=np.uint64)) | np.uint64(1)
    return (mix((steps * factors).sum(axis=2, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def sign_bits(rows: np.ndarray) -> np.ndarray:
    """On which side of 64 random planes each vector lies."""
    planes = np.random.default_rng(rows.shape[1] + 1).standard_normal((rows.shape[1], 64))
    return np.packbits(rows @ planes > 0, axis=1).view(np.uint64)[:, 0]


def signs_apart(similarity: float) -> int:
    """Most planes that may part two vectors at the least similarity, but for a chance of ``MISSED``."""
    part, left, most = math.acos(similarity) / math.pi, 1.0, -1
    while left > MISSED:
        most += 1
        left -= math.comb(64, most) * part**most * (1 - part)**(64 - most)
    return most


def _components(near: np.ndarray) -> np.ndarray:
    """The least member that each row of a symmetric matrix of links reaches."""
    labels = np.arange(len(near))
    while True:
        least = np.where(near, labels, len(near)).min(axis=1)
        spread = np.minimum(labels, least)
        spread = spread[spread]
        if (spread == labels).all():
            return labels
        labels = spread


def _families(most_apart: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Group the vectors of each bucket that reach each other over at most ``most_apart`` differing signs.

    Vectors alone in a bucket, or among strangers, are left out.  A family that
    meets in several tables has the same number in each.  ``tile`` is -1 unless
    only vectors of different tiles are to be compared.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in sorted_groups(batches, ["bucket", "low", "high"]):
            buckets, nodes, tiles, low, high = (table.column(c).to_numpy() for c in ("bucket", "node", "tile", "low", "high"))
            signs, found = table.column("signs").to_numpy().view(np.uint64), [np.zeros((4, 0), np.int64)]
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                near = np.bitwise_count(signs[a:b, None] ^ signs[None, a:b]) <= most_apart
                np.fill_diagonal(near, False)
                apart = low[a] != high[a]
                if apart:
                    near &= tiles[a:b, None] != tiles[None, a:b]
                if not near.any():
                    continue
                label = _components(near)
                order = np.argsort(label, kind="stable")
                order = order[near.any(axis=1)[order]]
                opens = np.flatnonzero(np.append(True, np.diff(label[order]) != 0))
                members = nodes[a:b][order]
                family = np.add.reduceat(mix(members.view(np.uint64)), opens)
                if apart:  # pairs within a tile are compared elsewhere
                    family += mix(buckets[a:a + 1].view(np.uint64) + np.uint64(low[a]) * np.uint64(1 << 32) + np.uint64(high[a]))
                family = np.repeat(mix(family), np.diff(np.append(opens, len(order)))).view(np.int64)
                found.append(np.stack([family, np.full(len(order), buckets[a] & (MOST_TABLES - 1)), members, tiles[a:b][order] if apart else np.full(len(order), -1)]))
            family, nth, node, tile = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(family), pa.array(nth.astype(np.int32)), pa.array(node), pa.array(tile.astype(np.int32))], ["family", "nth", "node", "tile"])
    return work


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 similarity: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``similarity``.

    Returns one row per vector: ``id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (least id reachable by links, itself included).
    Vectors that are null, empty, zero, or hold null or non-finite numbers, and
    vectors without a label, link with nothing.  Vectors of different lengths
    never link.  Rows that share an id are vectors of their own.
    """
    shared_dir(vectors.sparkSession)
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0) & F.col(label_col).isNotNull(), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, F.struct(
        F.col(label_col).alias("label"), F.size(vector).alias("size"), F.xxhash64(vector).alias("one"), F.xxhash64(F.lit(1), vector).alias("two"))).alias("same"),
        vector.alias("vector"))
    distinct = (rows.where("same is not null").groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
                .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    tables, joined = table_plan(distinct.count(), similarity)
    if tables > MOST_TABLES:
        raise ValueError(f"{tables} hash tables are needed for a similarity of {similarity}")

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                rows = unit_rows(part.column("vector"), size)
                marks, signs, kind = bucket_signatures(rows, tables, joined), sign_bits(rows), part.column("kind").to_numpy().view(np.uint64)
                for table in range(tables):
                    key = mix((kind ^ np.uint64(table)) * np.uint64(2654435761) + marks[:, table])
                    key = key & ~np.uint64(MOST_TABLES - 1) | np.uint64(table)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), part.column("node"), pa.array(signs.view(np.int64))], ["bucket", "node", "signs"])

    vectors = distinct.select("node", "copies", "same.size", F.xxhash64("same.label", "same.size").alias("kind"), "vector")
    signed = lambda rows: rows.select("node", "size", "kind", "vector").mapInArrow(bucket, "bucket long, node long, signs long")
    counted = signed(vectors.where(F.pmod(F.xxhash64("node"), F.lit(COUNTED)) == 0)).groupBy("bucket").count()
    crowded = (counted.where(F.col("count") * COUNTED > TILE)
               .select("bucket", F.ceil(F.col("count") * COUNTED / TILE).cast("int").alias("tiles")).checkpoint())
    if crowded.count() <= MOST_BROADCAST:
        crowded = F.broadcast(crowded)  # the rows then move once
    tile = F.when(F.col("tiles") > 1, F.pmod(F.xxhash64(F.lit(1), "node"), F.col("tiles")).cast("int")).otherwise(0)
    dealt = (signed(vectors).join(crowded, "bucket", "left").withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("tiles"), F.lit(1)) - 1)))
             .select("bucket", "node", "signs", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")))
    dealt = dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "node")
    # The same vectors mostly meet again in other tables; they are compared once, as of the first of these.
    families = (dealt.mapInArrow(_families(signs_apart(similarity)), "family long, nth int, node long, tile int")
                .groupBy("family", "node").agg(F.min("nth").alias("nth"), F.first("tile").alias("tile")))
    # A short list of members goes to the vectors, so that only these move.
    gathered = vectors.join(bounded(families), "node").repartition("family").sortWithinPartitions("family", "kind", "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in sorted_groups(batches, ["family", "kind"]):
            nodes, copies, tiles = (table.column(c).to_numpy() for c in ("node", "copies", "tile"))
            found = []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                unit = unit_rows(table.column("vector").slice(a, b - a), table.column("size")[a].as_py())
                near = unit @ unit.T >= similarity
                np.fill_diagonal(near, False)
                if tiles[a] >= 0:
                    near &= tiles[a:b, None] != tiles[None, a:b]
                if not near.any():
                    continue
                reached = _components(near)
                # Count a pair only in the first table that brings it together.
                nth = table.column("nth")[a].as_py()
                marks = bucket_signatures(unit, tables, joined)
                near &= marks[:, None, nth] == marks[None, :, nth]
                for earlier in range(nth):
                    near &= marks[:, None, earlier] != marks[None, :, earlier]
                found.append(np.stack([nodes[a:b], near @ copies[a:b], nodes[a:b][reached]]))
            out = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
            out = out[:, (out[1] > 0) | (out[0] != out[2])]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["node", "links", "other"])

    linked = gathered.mapInArrow(compare, "node long, links long, other long").checkpoint()
    groups = connected_components(linked.select(F.col("node").alias("id")).union(linked.select("other")),
                                  linked.where("node != other").select(F.col("node").alias("src"), F.col("other").alias("dst")))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    placed = (distinct.select("same", "node", "first", "copies").join(counts, "node", "left")
              .join(groups.select(F.col("id").alias("node"), "component"), "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    placed = placed.join(least, "component").select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.select("id", "same").join(placed, "same", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("same").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
