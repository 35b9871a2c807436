"""Near copies, vectors and leaks against comparisons of every pair."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from kerbside.llm.fingerprints import group_near_copies, shard_links, shard_masks
from kerbside.llm.arrays import text_bytes
from kerbside.llm.leaks import ItemIndex, leak_finder
from kerbside.llm.vectors import link_vectors, table_plan
from tests.llm.texts import SCHEMA, made_up_documents


def least_reachable(count, linked, ids):
    """Least id reachable from each of ``count`` items over pairs for which ``linked`` holds."""
    group = list(range(count))
    for i in range(count):
        for j in range(i):
            if linked(i, j):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min((x for x, g in zip(ids, group) if g == mine and x is not None), default=None) for mine in group]


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_documents(seed=7, count=150)
    rng = random.Random(8)
    base = " ".join("w%d" % rng.randint(0, 999) for _ in range(400)).split()
    for i in range(30):  # one large group of near copies
        base[rng.randrange(400)] = f"v{i}"
        rows.append((5000 - i, " ".join(base), "en", "s", 1))
    prints = [simhash(r[1]) for r in rows]
    want = least_reachable(len(rows), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3, [r[0] for r in rows])
    got = group_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    key = lambda i, p, c: (str(i), p, str(c))
    assert sorted(key(r.id, r.fingerprint % 2**64, r.component_id) for r in got) == sorted(key(r[0], p, c) for r, p, c in zip(rows, prints, want))
    assert group_near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shards_bring_together_all_within_the_radius():
    rng = random.Random(1)
    for count in (10, 10**7, 10**12):
        masks = shard_masks(count, 3)
        for _ in range(200):
            a, flips = rng.getrandbits(64), sum(1 << b for b in rng.sample(range(64), 3))
            assert any(a & m == (a ^ flips) & m for m in masks)
    values = sorted({rng.getrandbits(9) for _ in range(200)})
    links = list(shard_links(values, 1))
    assert len(links) < len(values)
    groups = least_reachable(len(values), lambda i, j: (values[i] ^ values[j]).bit_count() <= 1, values)
    joined = least_reachable(len(values), lambda i, j: (values[i], values[j]) in links or (values[j], values[i]) in links, values)
    assert groups == joined


def test_vectors_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("kerbside.llm.vectors.TILE", 40)  # so that crowded buckets are split
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((25, 16))
    rows = [(i, (centres[i % 25] + rng.standard_normal(16) * rng.choice([0, 0.03, 0.05, 0.2])).tolist(), i % 3) for i in range(600)]
    rows += [(700 + i, rows[0][1], 0) for i in range(50)] + [(800 + i, (np.array(rows[3][1]) * (i + 1)).tolist(), 0) for i in range(50)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [math.nan] + [1.0] * 15, 1), (903, [math.inf] * 16, 1), (904, rows[0][1], None), (905, [], 1),
             (906, [None] + [1.0] * 15, 1), (907, [1.0, 2.0], 0), (908, [2.0, 4.0], 0), (1, rows[2][1], 2), (None, rows[2][1], 2), (909, [1e300] * 16, 0)]
    usable = lambda v: bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)
    units = [np.array(v) / max(map(abs, v)) if usable(v) else None for _, v, _ in rows]
    units = [u / np.linalg.norm(u) if u is not None else None for u in units]

    def linked(i, j):
        a, b = units[i], units[j]
        return a is not None and b is not None and rows[i][2] is not None and rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b >= 0.98
    counts = [sum(linked(i, j) for j in range(len(rows)) if j != i) for i in range(len(rows))]
    want = zip(rows, counts, least_reachable(len(rows), linked, [r[0] for r in rows]))
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((str(r.id), r.n_links, str(r.component_id)) for r in got) == sorted((str(r[0]), n, str(c)) for r, n, c in want)
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert table_plan(10**9, 0.98)[1] > table_plan(10**4, 0.98)[1]


def test_leaks_equal_a_comparison_with_every_window(spark):
    rng = random.Random(4)
    words = ["w%d" % i for i in range(400)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([3, 6, 14, 30, 55])))) for i in range(40)] + [(90, None), (91, " ")]
    docs = []
    for i in range(200):
        body = [rng.choice(words) for _ in range(rng.randint(0, 200))]
        passage = (rng.choice(items)[1] or "").split()
        for _ in range(rng.randint(0, 3)):  # changed, missing and added words
            if passage:
                at = rng.randrange(len(passage))
                passage[at:at + 1] = rng.choice([["new"], [], [passage[at], "more"]])
        at = rng.randint(0, len(body))
        docs.append((i, " ".join(body[:at] + [w.upper() if i % 2 else w for w in passage] + body[at:])))
    docs += [(500, None), (501, ""), (502, "w1 " * 30000)]

    def best(text, item):
        text, item = (text or "").lower().split(), (item or "").split()
        width = min(5, len(item))
        count = lambda w: Counter(tuple(w[i:i + width]) for i in range(len(w) - width + 1))
        wanted = count(item)
        scores = [(here & wanted).total() / (here | wanted).total() for s in range(max(0, len(text) - len(item)) + 1) if (here := count(text[s:s + len(item)]))] if item else []
        return max(scores, default=0)
    want = {(d, i): s for d, text in docs[:-1] for i, item in items if (s := best(text, item)) >= 0.8}
    find = leak_finder(spark.createDataFrame(items, "item_id long, text string"))
    got = spark.createDataFrame(docs, "doc_id long, text string").select("doc_id", F.explode(find(F.col("text"))).alias("m")).collect()
    found = {(r.doc_id, r.m.item_id): r.m.similarity for r in got}
    assert len(want) > 50 and found == want, sorted(found.items() ^ want.items())
    none = leak_finder(spark.createDataFrame([], "item_id long, text string"))
    assert spark.createDataFrame([("a b",)], "text string").select(F.size(none(F.col("text")))).first()[0] == 0


def test_leaks_with_moved_parts_are_found():
    items = [[f"w{i}-{k}" for k in range(60)] for i in range(50)]
    swapped = [" ".join(["before"] * 7 + item[30:] + item[:30] + ["after"] * 90) for item in items]
    found = ItemIndex([(i, " ".join(item)) for i, item in enumerate(items)]).matches(*text_bytes(pa.array(swapped)))
    assert found == [{i: (52 / 60, 7, 67)} for i in range(50)]


def test_documents_shorter_than_the_item_are_compared_whole():
    item = [f"w{k}" for k in range(60)]
    texts = [item[:-1], item[3:], item[:49], item[:48], item[:4], []]
    found = ItemIndex([(5, " ".join(item))]).matches(*text_bytes(pa.array([" ".join(t) for t in texts])))
    assert found == [{0: (55 / 56, 0, 59)}, {0: (53 / 56, 0, 57)}, {0: (45 / 56, 0, 49)}, {}, {}, {}]


def test_a_very_long_item_is_found_in_bounded_memory():
    item = [f"w{k % 7919}-{k % 31}" for k in range(20000)]
    text = ["before"] * 5000 + item[:9000] + ["changed"] * 20 + item[9020:] + ["after"] * 5000
    index = ItemIndex([(5, " ".join(item)), (6, "another item of some words")])
    data, offsets = text_bytes(pa.array([" ".join(text)]))
    tracemalloc.start()
    found = index.matches(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(i, a, b) for i, (_, a, b) in found[0].items()] == [(0, 5000, 25000)] and peak < 500 << 20


def test_crowded_shards_are_dealt_anew_and_give_the_same_groups(spark, monkeypatch):
    from kerbside.llm import fingerprints
    from kerbside.operators.components import connected_components
    rng = random.Random(9)
    values = {rng.getrandbits(48) << 16 | 0xABCD for _ in range(3000)}  # all in one shard of the first deal
    chains = [v for v in sorted(values)[:200]]
    values |= {v ^ (0b111 << 16 + k) for v in chains for k in (0, 9)} | {v ^ 0b101 for v in chains}
    prints = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")

    def groups():
        links = fingerprints.link_fingerprints(prints, 3).distinct().checkpoint()
        return {tuple(r) for r in connected_components(prints.toDF("id"), links).collect()}
    whole = groups()
    monkeypatch.setattr(fingerprints, "CROWDED", 200)
    assert groups() == whole and len({c for _, c in whole}) == len(whole) - 600
