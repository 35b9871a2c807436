"""Repeated words and strings against a brute-force count of every window."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from kerbside.llm.repeated_strings import _Block, remove_repeated_strings, weigh_triggers
from kerbside.llm.repeated_words import level_widths, remove_repeated_words
from tests.llm.texts import SCHEMA, made_up_documents

LAST = 2**63 - 1


def brute_force(rows, items_of, length):
    """Per row: the items and whether each is covered by a window that starts in a smaller id."""
    first = {}
    split = [(LAST if r[0] is None else r[0], items_of(r[1])) for r in rows]
    for key, items in split:
        for i in range(len(items) - length + 1):
            window = tuple(items[i:i + length])
            first[window] = min(first.get(window, LAST), key)
    out = []
    for key, items in split:
        gone = [False] * len(items)
        for i in range(len(items) - length + 1):
            if first[tuple(items[i:i + length])] < key:
                gone[i:i + length] = [True] * length
        out.append((items, gone))
    return out


def spans_of(gone):
    edges = [i for i, (a, b) in enumerate(zip([False, *gone], [*gone, False])) if a != b]
    return list(zip(edges[::2], edges[1::2]))


@pytest.mark.parametrize("length", [5, 13, 30])
def test_words_covered_by_earlier_windows_go(spark, length):
    rows = made_up_documents()
    want = sorted((str(r[0]), len(items), b" ".join(w for w, g in zip(items, gone) if not g).decode(), str(spans_of(gone)))
                  for r, (items, gone) in zip(rows, brute_force(rows, lambda t: (t or "").encode().split(), length)))
    got = remove_repeated_words(spark.createDataFrame(rows, SCHEMA), length=length).collect()
    assert sorted((str(r.row.doc_id), r.n_words, r.kept, str([tuple(s) for s in r.spans])) for r in got) == want
    assert any(r.spans for r in got) and sum(not r.spans for r in got) > 5


@pytest.mark.parametrize("length, together", [(8, 1 << 20), (50, 1 << 20), (90, 1 << 20), (8, 100), (50, 100), (50, 0)])
def test_bytes_covered_by_earlier_strings_go(spark, length, together):
    rows = made_up_documents(seed=2)
    want = sorted((str(r[0]), len(items), bytes(w for w, g in zip(items, gone) if not g), str(spans_of(gone)))
                  for r, (items, gone) in zip(rows, brute_force(rows, lambda t: (t or "").encode(), length)))
    got = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA), length=length, together=together).collect()
    assert sorted((str(r.row.doc_id), r.n_bytes, bytes(r.kept), str([tuple(s) for s in r.spans])) for r in got) == want


def test_a_short_line_in_many_documents_does_not_gather_their_text():
    rng, parts = random.Random(4), 16
    text = lambda: "".join(rng.choice("abcdefgh ") for _ in range(200))  # made up
    blocks = [_Block(pa.table({"id": range(b * 50, b * 50 + 50), "text": [f"{text()}\nAll rights reserved by the publisher.\n{text()}" for _ in range(50)]}),
                     50, 16) for b in range(20)]
    asked = pa.concat_tables([block.ask_triggers(b, parts) for b, block in enumerate(blocks)])
    known = weigh_triggers(asked, 2000)
    strings = Counter()
    for b, block in enumerate(blocks):
        block.keep_repeated(known.filter(pa.array([x == b for x in known.column("block").to_pylist()])), parts)
        for row in block.ask_strings(b, parts).to_pylist():
            strings[row["part"]] += len(row["keys"]) // 8 if row["level"] == 2 else len(row["body"]) - 53 * len(row["keys"]) // 8
    assert sum(strings.values()) > 15000 and max(strings.values()) < 4000


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_strings])
def test_empty_tables_and_clashing_columns(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).count() == 0
    clash = spark.createDataFrame([(1, "a b", 5, "x", 2.0), (2, None, None, None, None)], "doc_id long, text string, block int, kept string, id double")
    got = remove(clash).orderBy("row.doc_id").collect()
    assert [(r.row.block, r.row.kept, r.row.id) for r in got] == [(5, "x", 2.0), (None, None, None)]


def test_levels_at_most_double():
    for length in (1, 8, 9, 13, 50, 333):
        widths = level_widths(length)
        assert widths[-1] == length and all(a < b <= 2 * a for a, b in zip(widths, widths[1:]))
