"""Collocations against a plain count of every phrase, and filters against their contents."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kerbside.llm import collocations as C
from kerbside.llm.queries import phrase_collocations
from tests.llm.texts import SCHEMA, made_up_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least=10, top=2000):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for width in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + width]) for i in range(len(words) - width + 1))
    out = set()
    for lang, f in counts.items():
        found, held = [], Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= least:
                for part in (phrase[:2], phrase[1:]):
                    held[part] = max(held[part], a)
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and not (len(phrase) == 2 and 100 * held[phrase] >= 50 * a):
                score, _, l, r = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return out


@pytest.mark.parametrize("known", [0, 3, 11])
@pytest.mark.parametrize("width", [2, 3])
def test_filters_give_back_what_they_hold(known, width):
    rng = np.random.default_rng(3)
    ids = rng.integers(0, 2**64, (5000, width), np.uint64)
    assert (C._permute(C._permute(ids)) == ids).all()
    prefix = 5 if known else 0
    for size in (1, 7, 5000):
        keys = ids[:size].copy()
        if known:
            keys[:, 0] = (keys[:, 0] >> np.uint64(known)) | np.uint64(prefix << (64 - known))
        keys = keys[np.argsort(keys[:, 0])]
        counts = rng.choice([1, 2, 254, 255, 256, 2**40], size)
        found, totals = C.unpack_filter(C.pack_filter(keys, counts, known), known, prefix)
        assert (found == keys).all() and (totals == counts).all()


def test_phrases_match_a_plain_count(spark, monkeypatch):
    rows = made_up_documents(count=150)
    rows += [(i, "The. Same phrase, again and AGAIN; the same\tphrase again and again Éa éa Éa", lang, "s", 1) for i, lang in enumerate(["en", None, "und"] * 9)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = plain([(r[1], r[2]) for r in rows])
    assert len(want) > 50
    assert {tuple(r) for r in C.top_collocations(C.find_collocations(docs), 2000).collect()} == want
    monkeypatch.setattr(C, "RANGE", 1 << 10)  # many ranges
    assert {tuple(r) for r in C.top_collocations(C.find_collocations(docs), 2000).collect()} == want


def test_empty_table_and_clashing_names(spark):
    assert C.find_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    docs = spark.createDataFrame([("a b", "x", 1, 2)] * 10 + [(None, None, 1, 2), ("", "x", 3, 4)], "text string, lang string, id int, `count` int")
    assert [tuple(r) for r in C.find_collocations(docs).collect()] == [("x", "a b", 10, 10, 10, 20, 1_000_000)]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_query_matches_a_plain_count(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang").collect()]
    assert {tuple(r) for r in phrase_collocations(spark, folder).collect()} == plain(rows)
