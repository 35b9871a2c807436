"""The registered jobs, value by value, on a small copy of the tables with nulls and repeated rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from kerbside.llm import queries as Q
from tests.llm.test_groups import least_reachable, simhash
from tests.llm.test_repeats import brute_force, spans_of


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source").collect()


def found(df):
    return Counter(tuple(r) for r in df.collect())


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_words(spark, tables, docs):
    rows = [(d.doc_id, d.text) for d in docs]
    want = Counter((r[0], len(words), sum(gone), sha(b" ".join(w for w, g in zip(words, gone) if not g)))
                   for r, (words, gone) in zip(rows, brute_force(rows, lambda t: (t or "").encode().split(), 13)))
    assert found(Q.repeated_word_removal(spark, tables)) == want


def test_repeated_strings(spark, tables, docs):
    rows = [(d.doc_id, d.text) for d in docs]
    want = Counter((r[0], len(data), sum(gone), len(spans_of(gone)), sha(bytes(b for b, g in zip(data, gone) if not g)))
                   for r, (data, gone) in zip(rows, brute_force(rows, lambda t: list((t or "").encode()), 50)))
    assert found(Q.repeated_string_removal(spark, tables)) == want


def test_near_copies(spark, tables, docs):
    prints = [simhash(d.text) for d in docs]
    values = np.array(prints, np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    group = np.arange(len(docs))
    for i, j in zip(*np.nonzero(np.triu(near, 1))):
        group[group == group[j]] = group[i]
    least = {g: min(d.doc_id for d, h in zip(docs, group) if h == g) for g in set(group.tolist())}
    assert found(Q.near_copy_groups(spark, tables)) == Counter((d.doc_id, f"{p:016x}", least[g]) for d, p, g in zip(docs, prints, group.tolist()))


def test_vectors(spark, tables):
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    usable = [bool(r.embedding) and r.label is not None and all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding) for r in rows]
    unit = {i: np.array(r.embedding, float) / np.linalg.norm(np.array(r.embedding, float)) for i, r in enumerate(rows) if usable[i]}
    linked = [[j != i and usable[i] and usable[j] and rows[i].label == rows[j].label and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98
               for j in range(len(rows))] for i in range(len(rows))]
    least = least_reachable(len(rows), lambda i, j: linked[i][j], [r.vec_id for r in rows])
    assert found(Q.embedding_links(spark, tables)) == Counter((r.vec_id, sum(links), c, r.vec_id == c) for r, links, c in zip(rows, linked, least))


def test_source_mix(spark, tables, docs):
    rows = Q.source_mix(spark, tables).collect()
    sizes = {d.doc_id: len((d.text or "").encode().split()) for d in docs}
    source = {d.doc_id: d.source for d in docs}
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter(sizes.items())
    for name in set(source.values()):
        mine = [r for r in rows if source[r.doc_id] == name]
        assert {r.source_size for r in mine} == {sum(r["size"] for r in mine)} and all(r.taken in [k * r["size"] for k in range(4)] for r in mine)
        missing = mine[0].target - sum(r.taken for r in mine)
        whole = mine[0].target // mine[0].source_size
        left = [r["size"] for r in mine if r["size"] and r.taken == whole * r["size"]]
        assert abs(missing) <= 0.02 * mine[0].target or min(left) >= 2 * missing > 0, (name, missing, sorted(left)[:5])


def test_scores_and_languages(spark, tables, docs):
    checksum = lambda i: zlib.crc32(str(i).encode())
    scored = Q.quality_scores(spark, tables).collect()
    assert {(r.doc_id, r.held_out) for r in scored} == {(d.doc_id, checksum(d.doc_id) % 5 == 0) for d in docs}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)
    languages = Q.document_languages(spark, tables).collect()
    assert {(r.doc_id, r.held_out) for r in languages} == {(d.doc_id, checksum(d.doc_id) % 3 == 1) for d in docs}
    lettered = {d.doc_id: re.search(r"[^\W\d_]", d.text or "") is not None for d in docs}
    assert all((r.lang_pred != "und") == lettered[r.doc_id] and 0 <= r.score <= 1 for r in languages)


def test_token_totals(spark, tables, docs):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = {d.doc_id: len(library.encode(d.text or "", add_special_tokens=False).ids) for d in docs}
    assert found(Q.token_totals(spark, tables)) == Counter((d.doc_id, len((d.text or "").encode()), counts[d.doc_id], counts[d.doc_id] > 512) for d in docs)


def test_archived_pages(spark, tables):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "html").collect()}
    first: dict[bytes, int] = {}
    for page, html in sorted(pages.items()):
        first.setdefault(html, page)
    again = {p: len(h) >= 100 and first[h] != p for p, h in pages.items()}
    want = {(p, len(h), sha(h), "revisit" if again[p] else "response", first[h] if again[p] else None) for p, h in pages.items()}
    rows = Q.archived_pages(spark, tables).collect()
    assert len(rows) == len(want) and {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == want
