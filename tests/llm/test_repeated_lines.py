"""Line removal against a plain Python version and the expected-result SQL."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import duckdb
import pytest

from kerbside.llm.queries import repeated_line_removal
from kerbside.llm.repeated_lines import CAPITALS, LINE_REMOVAL_SQL, NO_ID, OUTER, SMALL, remove_repeated_lines
from tests.llm.texts import SCHEMA, made_up_documents

CAPS = str.maketrans(CAPITALS, SMALL)


def key(line: str) -> str:
    return line.strip(OUTER).translate(CAPS)


def plain(rows) -> Counter:
    """(id, lines, dropped, text) of every document, one line after the other."""
    first: dict[str, int] = {}
    ids = [NO_ID if r[0] is None else r[0] for r in rows]
    for i, row in zip(ids, rows):
        for line in (row[1] or "").split("\n"):
            first[key(line)] = min(first.get(key(line), i), i)
    out = Counter()
    for i, row in zip(ids, rows):
        lines = (row[1] or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == i]
        out[row[0], len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return out


def odd_lines() -> list[tuple]:
    """Lines made up for the test: padded, of other case, exactly ten characters, repeated, and a very long text."""
    common = "A line that MANY documents hold"
    rows = [(i, f"own line number {i}\n{common}\n{'x' * 9}\n \t{common.lower()}\r\n{'é' * 10}\n", "en", "s", None) for i in range(40, 0, -1)]
    rows += [(100, "\n".join(f"row {k % 700:08d}" for k in range(3000)), "en", "s", 1), (101, "\n".join(f"ROW {k:08d} " for k in range(300, 1000)), "en", "s", 1),
             (101, "another text under the same id\n" + common, None, None, None), (0, "", None, None, None), (102, None, None, None, None),
             (103, "\n\n", None, None, None), (104, "É" * 10, None, None, None)]
    return rows + rows[:3]


@pytest.mark.parametrize("frequent", [1e-4, 1e-2, 1.0])
def test_lines_match_a_plain_version(spark, frequent):
    for rows in (made_up_documents(), odd_lines()):
        docs = spark.createDataFrame(rows, SCHEMA)
        found = remove_repeated_lines(docs, frequent=frequent).select("row.doc_id", "n_lines", "n_dropped", "kept").collect()
        assert Counter(tuple(r) for r in found) == plain(rows)


def test_empty_table_and_columns_with_clashing_names(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
    docs = spark.createDataFrame([(2, "the same long line", 1, 2, 3), (1, "the same long line", 4, 5, 6)], "doc_id int, text string, id int, keep int, `first.high` int")
    found = {r.row.doc_id: (r.row["first.high"], r.n_dropped, r.kept) for r in remove_repeated_lines(docs).collect()}
    assert found == {1: (6, 0, "the same long line"), 2: (3, 1, "")}


def test_no_python_in_the_plan(spark, sf0001):
    plan = repeated_line_removal(spark, sf0001)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "InPandas" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_query_matches_sql(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    want = Counter(con.execute(LINE_REMOVAL_SQL).fetchall())
    assert Counter(tuple(r) for r in repeated_line_removal(spark, folder).collect()) == want
    assert any(hashlib.sha256(b"").hexdigest() != r[3] for r in want)
