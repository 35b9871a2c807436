"""Conversation repair against an exhaustive search and a plain replay of the edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from kerbside.llm.conversations import cheapest_edits, digest_conversations, repair_conversations

LEGAL = re.compile(r"(s?(ua)+)?")


def every_repair(codes: str) -> tuple[int, str]:
    """Cheapest edits by trying all of them in order of cost and audit."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, i, roles = heapq.heappop(heap)
        if i == len(codes) and LEGAL.fullmatch(roles):
            return cost, audit
        steps = [("I", 2, 0, r) for r in "ua"]
        if i < len(codes):
            code = codes[i]
            steps.append(("D", 3, 1, ""))
            if code != "d":
                extra = int(code.isupper())
                steps += [("R", 2 + extra, 1, r) for r in "ua"] + [("K", extra, 1, code.lower())]
        for edit, price, used, role in steps:
            if any(LEGAL.fullmatch(roles + role + rest) for rest in ("", "a", "ua")):
                heapq.heappush(heap, (cost + price, audit + edit, i + used, roles + role))
    raise AssertionError("no repair")


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(5)
    cases = ["", "s", "S", "d", "a", "u", "ss", "sa", "us", "suaua", "auau", "xxx", "UAUA", "ddd"]
    cases += ["".join(rng.choice("dsuaxSUAX") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    for codes in cases:
        assert cheapest_edits(codes) == every_repair(codes), codes


def test_a_very_long_conversation_is_repaired():
    rng = random.Random(6)
    codes = "".join(rng.choice("uauauauauadsxUA") for _ in range(100_000))
    cost, audit = cheapest_edits(codes)
    assert len(audit) - audit.count("I") == len(codes) and 0 < cost < 3 * len(codes)


def made_up_turns() -> list[tuple]:
    """Chat turns made up for the test, with nulls, repeats, odd roles and one long conversation."""
    rng = random.Random(7)
    texts = ["Hello there.", "How so?", "no end mark", " \t\n", "", None, "Well!", "Ünïcode. ", "a;\n\"b\"."]
    rows = [(c, rng.choice([*range(6), None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts))
            for c in range(60) for _ in range(rng.randint(1, 9))]
    rows += [(1000, t, "user" if t % 2 else "assistant", f"Turn {t}.") for t in range(3000)]
    return rows + [(None, 1, "user", "No id."), (2000, 5, "user", "Twice."), (2000, 5, "user", "Twice.")]


def plain(rows) -> dict:
    grouped = defaultdict(list)
    for conv, turn, role, text in rows:
        grouped[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in grouped.items():
        turns.sort(key=lambda t: (*t[:2], t[2].encode(), t[3].encode()))
        faults, seen, codes = [], set(), ""
        for _, _, role, text in turns:
            content = text.strip(" \t\n\x0b\f\r")
            fault = "blank" if not content else "duplicate" if (role, text) in seen else "truncated" if content[-1] not in ".!?" else None
            seen.add((role, text))
            faults.append(fault)
            code = role[:1] if role[:1] in ("s", "u", "a") and role else "x"
            codes += "d" if fault in ("blank", "duplicate") else code.upper() if fault else code
        numbers = {t[1] for t in turns if t[0]}
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(turns, turns[1:])]
        cost, audit = cheapest_edits(codes)
        kept, left = [], iter(turns)
        for edit in audit:
            fit = "assistant" if kept and kept[-1][0][0] == "u" else "user"
            if edit == "I":
                kept.append((fit, ""))
                continue
            _, _, role, text = next(left)
            if edit != "D":
                kept.append((fit if edit == "R" else role, text))
        assert LEGAL.fullmatch("".join(r[0] for r, _ in kept))
        out[conv] = ((max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0), *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
                     sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, kept)
    return out


def test_repaired_turns_match_a_plain_replay(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        repaired, plans = repair_conversations(turns)
        kept = defaultdict(list)
        for r in sorted(repaired.collect(), key=lambda r: r.place):
            kept[r.id].append((r.role, r.text))
        want = plain(rows)
        assert {tuple(r) + (tuple(kept[r.id]),) for r in plans.collect()} == {(c, *v[:-1], tuple(v[-1])) for c, v in want.items()}
        digests = {r.id: r.sha256 for r in digest_conversations(repaired).collect()}
        assert digests == {c: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in v[-1]).encode()).hexdigest() for c, v in want.items() if v[-1]}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table_and_other_column_names(spark):
    schema = "`a.id` string, turn int, role string, text string, position int, fault string"
    repaired, plans = repair_conversations(spark.createDataFrame([], schema), id_col="a.id")
    assert repaired.collect() == [] and plans.collect() == [] and digest_conversations(repaired).collect() == []
    repaired, plans = repair_conversations(spark.createDataFrame([("c", 1, "user", "Hi.", 9, "x")], schema), id_col="a.id")
    assert [tuple(r) for r in repaired.collect()] == [("c", 1, "K", "user", "Hi."), ("c", 2, "I", "assistant", "")]
    assert plans.first().audit == "KI"
