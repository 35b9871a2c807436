"""Repair the turns of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Each turn is kept (``K``), given the role that
fits (``R``) or deleted (``D``), and turns without text may be inserted
(``I``); blank and repeated turns must go.  The edits in order are the
conversation's audit; among the cheapest ones the least in ASCII order counts.

:func:`inspect_turns` orders the turns and names their faults,
:func:`plan_repairs` finds the edits, and :func:`apply_repairs` returns the
repaired turns.  The search sees one letter for each turn, and texts stream past
the edits in order, so no conversation is ever held whole.
"""

from __future__ import annotations

import hashlib
import sys
from array import array
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACES = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: What stands before a turn: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What an inserted or changed turn becomes after each of these.
NEXT = (USER, USER, ASSISTANT, USER)
ENDS = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns whose letters are joined at a time.
STRETCH = 1 << 16


def _moves(code: str) -> tuple:
    """For each state, the edits of a turn as (letter, cost, next state), in ASCII order.

    ``code`` is the turn's role initial, ``x`` for another role, a capital for a
    truncated turn; ``d`` is a turn that must go.
    """
    extra = TRUNCATED if code.isupper() else 0
    role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(code.lower())
    out = []
    for state in range(4):
        edits = [("D", DELETE, state)]
        if role == NEXT[state] or (role == SYSTEM and state == START):
            edits.append(("K", extra, role))
        if code != "d":
            edits.append(("R", REROLE + extra, NEXT[state]))
        out.append(tuple(edits))
    return tuple(out)


MOVES = {code: _moves(code) for code in "dsuaxSUAX"}


def _least_costs(codes: str) -> array:
    """Lower bound of the cost from each turn and state on: the cost if a conversation might end after any turn."""
    bound = array("q", bytes(32 * (len(codes) + 1)))
    for i in range(len(codes) - 1, -1, -1):
        after = bound[4 * i + 4:4 * i + 8]
        alone = [min([cost + after[state] for _, cost, state in edits]) for edits in MOVES[codes[i]]]
        bound[4 * i:4 * i + 4] = array("q", [min(alone[s], INSERT + alone[NEXT[s]]) for s in range(4)])
    return bound


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and audit of the best repair of a conversation, by depth-first branch and bound.

    Edits are tried in ASCII order, so of two ways to one turn and state that
    cost the same, the first is the lesser audit and the second is dropped.
    """
    count, bound = len(codes), _least_costs(codes)

    def branches(i: int, state: int) -> list[tuple[str, int, int, int]]:
        insert = ("I", INSERT, i, NEXT[state])
        if i == count:
            return [insert]
        delete, *others = [(letter, cost, i + 1, after) for letter, cost, after in MOVES[codes[i]][state]]
        return [delete, insert, *others]

    i = state = limit = 0
    while i < count or state not in ENDS:  # a first repair, always the branch that promises most
        _, cost, i, state = min(branches(i, state), key=lambda b: b[1] + bound[4 * b[2] + b[3]])
        limit += cost
    limit += 1
    seen = array("q", [limit]) * (4 * count + 4)  # least cost at which each turn and state was entered
    audit, path, stack = "", [], [(0, "", 0, START, 0)]
    while stack:
        depth, letter, i, state, spent = stack.pop()
        node = 4 * i + state
        if spent + bound[node] >= limit or spent >= seen[node]:
            continue
        seen[node] = spent
        path[depth:] = [letter]
        if i == count and state in ENDS:
            limit, audit = spent, "".join(path)
        else:
            stack.extend((depth + 1, edit, at, after, spent + cost) for edit, cost, at, after in reversed(branches(i, state)))
    return limit, audit


#: Order of a conversation's turns; a null turn comes first.
ORDER = ("turn", "role", "text")


def named_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The columns that a repair reads: ``id``, ``turn``, ``role`` and ``text``.  A null role or text counts as an empty one."""
    return turns.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{turn_col}`").cast("long").alias("turn"),
                        F.coalesce(F.col(f"`{role_col}`"), F.lit("")).alias("role"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))


def inspect_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name the first fault of each.

    Turns are ordered by ``turn`` (null first), then role and text.  Adds
    ``position`` (from 1), ``fault`` (``blank``, ``duplicate`` for the role and
    text of an earlier turn, ``truncated`` for one without an end mark, or null),
    ``before`` and ``turn_before`` (role and number of the turn before).
    """
    order = Window.partitionBy("id").orderBy(*ORDER)
    rows = turns.select("*", F.row_number().over(order).alias("position"), F.lag("role").over(order).alias("before"), F.lag("turn").over(order).alias("turn_before"))
    copies = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("position"))
    content = F.btrim("text", F.lit(SPACES))
    return rows.withColumn("fault", F.when(content == "", "blank").when(copies > 1, "duplicate").when(~F.substring(content, -1, 1).isin(*".!?"), "truncated"))


def plan_repairs(inspected: DataFrame) -> DataFrame:
    """The edits of each conversation and what was wrong with it.

    Columns: ``id``, ``gaps`` (turn numbers missing between the first and last),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours that cannot
    follow each other), ``cost`` and ``audit``.
    """
    @F.pandas_udf("cost long, audit string")
    def edits(codes: pd.Series) -> pd.DataFrame:
        found = {c: cheapest_edits(c) for c in codes.unique()}  # most conversations look alike
        return pd.DataFrame([found[c] for c in codes], columns=["cost", "audit"])

    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))
    joined = lambda order, letters: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, letters))), lambda x: x[letters]), "")
    follows = F.concat(F.substring("before", 1, 1), initial).isin("su", "ua", "au")
    stretches = inspected.withColumn("code", code).groupBy("id", F.floor(F.col("position") / STRETCH).alias("stretch")).agg(
        joined("position", "code").alias("codes"), F.min("turn").alias("first"), F.max("turn").alias("last"),
        F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("turns"),
        F.count_if(~follows).alias("illegal"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    whole = stretches.groupBy("id").agg(joined("stretch", "codes").alias("codes"), F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
                                        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")])
    return whole.withColumn("edits", edits("codes")).select("id", "gaps", "blank", "duplicate", "truncated", "illegal", "edits.cost", "edits.audit")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which come before its turns."""
    key, letters, state, place, schema, rows = None, iter(""), START, 0, None, []

    def put(edit: str, role: str, text: str) -> None:
        nonlocal place
        place += 1
        rows.append((key, place, edit, role, text))

    def inserted() -> str | None:
        """Put the turns inserted here; the next edit of a turn, or None at the end."""
        nonlocal state
        for letter in letters:
            if letter != "I":
                return letter
            state = NEXT[state]
            put("I", ROLES[state], "")
        return None

    def flush() -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [()] * 5
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, schema.types)], schema=schema)

    for batch in batches:
        schema = schema or pa.schema([("id", batch.schema.field("id").type), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
        for new, opens, role, text in zip(*[batch.column(c).to_pylist() for c in ("id", "edits", "role", "text")]):
            if opens:
                inserted()  # those at the end of the conversation before
                key, letters, state, place = new, iter(text), START, 0
                continue
            edit = inserted()
            if edit == "D":
                continue
            state = NEXT[state] if edit == "R" or role[:1] != "s" else SYSTEM
            put(edit, ROLES[state] if edit == "R" else role, text)
        yield flush()
    if schema:
        inserted()
        yield flush()


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``id``, ``place`` (from 1), ``edit``, ``role``, ``text``.

    The turns of a conversation lie together and in order.  One that is repaired
    to nothing has no rows.
    """
    first = plans.select("id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(True).alias("edits"))
    rows = first.unionByName(turns.withColumn("edits", F.lit(False)))
    schema = T.StructType([turns.schema["id"], *T._parse_datatype_string("place long, edit string, role string, text string").fields])
    return rows.repartition("id").sortWithinPartitions("id", F.desc("edits"), *ORDER).mapInArrow(_edited, schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest = None, None
    for batch in batches:
        done = []
        for new, place, role, text in zip(*[batch.column(c).to_pylist() for c in ("id", "place", "role", "text")]):
            if place == 1:
                done.append((key, digest))
                key, digest = new, hashlib.sha256()
            digest.update(f"{role}:{text}".encode() if place == 1 else f"\n{role}:{text}".encode())
        yield _named(done, batch.schema.field("id").type)
        kind = batch.schema.field("id").type
    if digest:
        yield _named([(key, digest)], kind)


def _named(done: list, kind: pa.DataType) -> pa.RecordBatch:
    done = [(key, digest.hexdigest()) for key, digest in done if digest]
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["id", "sha256"])


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation that :func:`apply_repairs` returned, its turns as ``role:text`` lines."""
    return repaired.mapInArrow(_digests, T.StructType([repaired.schema["id"], T.StructField("sha256", T.StringType())]))


def repair_conversations(turns: DataFrame, **columns: str) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations and the plans they follow."""
    shared_dir(turns.sparkSession)
    rows = named_turns(turns, **columns)
    plans = plan_repairs(inspect_turns(rows)).checkpoint()  # used twice, and small
    return apply_repairs(rows, plans), plans
