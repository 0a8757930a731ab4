"""Repair of the order of speakers in conversations, at the least cost.

A repaired conversation is empty, or has an optional system turn followed by
pairs of a user and an assistant turn.  Every turn is kept, given another role,
or deleted, and turns without text may be inserted; ``edit_plans`` finds the
cheapest edits and ``repaired_turns`` applies them.

Rows are repartitioned by conversation and sorted by turn, and a dynamic
program walks along them.  It carries only its few states from one Arrow batch
to the next.  Which way led to each state takes one character for every turn;
the pointers of a giant conversation leave the task as rows of ``PIECE`` turns,
so a task's memory doesn't grow with the conversation.  Only the list of edits,
one letter for each turn, is in one value in the end, since it is a result.

Turns of one conversation are taken by ``turn`` (nulls first), ties by role and
text.  A null role or text counts as one space; a null ``conv_id`` is a
conversation of its own.  Columns other than these four are left out.  A table
without rows gives one without rows.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestack.llm.common import stored

PIECE = 1 << 20
BLANKS = "\t\n\x0b\x0c\r "
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# What is wrong with a turn.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# Where a repaired conversation stands: nothing yet, or after a turn of the system, the user or the assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
# Turns to insert at the end so that the conversation is complete.
ENDING = {EMPTY: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}

STATE = tuple[int, int] | None  # cost above the cheapest, and place among the edits in alphabetical order
START: tuple[STATE, ...] = ((0, 0), None, None, None)


@functools.cache
def step(states: tuple[STATE, ...], kind: int) -> tuple[tuple[STATE, ...], int, str]:
    """The states after one more turn, the cost that all of them share, and the way into each.

    ``kind`` is four times what is wrong with the turn, plus its initial's place.
    Costs are relative, so few combinations of states occur and each is worked out once.
    """
    fault, initial = divmod(kind, 4)
    best = [None] * 4

    def offer(to: int, cost: int, rank: int, letters: str, way: int) -> None:
        # Edits of equal cost never begin with one another, so the first difference tells their order.
        if best[to] is None or (cost, rank, letters) < best[to][:3]:
            best[to] = (cost, rank, letters, way)

    for state, known in enumerate(states):
        if known is None:
            continue
        cost, rank = known
        offer(state, cost + DELETE, rank, "D", 4)
        if fault in (BLANK, DUPLICATE):
            continue
        cost += CUT_OFF * (fault == TRUNCATED)
        if state == EMPTY and initial == 0:
            offer(SYSTEM, cost, rank, "K", state)
        for to in (USER, ASSISTANT):
            inserted = (state == USER) == (to == USER)
            keeps = initial == to - 1
            offer(to, cost + INSERT * inserted + RELABEL * (not keeps), rank, "I" * inserted + "RK"[keeps], state)
    base = min(b[0] for b in best if b)
    order = sorted(b[1:3] for b in best if b)
    after = tuple(b and (b[0] - base, order.index(b[1:3])) for b in best)
    ways = [b[3] if b else 0 for b in best]
    same = initial if initial in (1, 2) else 0
    return after, base, chr(((ways[SYSTEM] // 4 * 5 + ways[USER]) * 5 + ways[ASSISTANT]) * 3 + same)


def trace(pointers: str, state: int) -> tuple[str, str]:
    """The edits that lead to ``state``: one letter for every turn, and their initials in order.

    K keeps the turn, U and A make it the user's or the assistant's, D deletes it;
    a small letter means that the missing turn before it is inserted.
    """
    end, edits = state, []
    for pointer in reversed(pointers):
        rest, same = divmod(ord(pointer), 3)
        way = (0, rest // 25 * 4, rest // 5 % 5, rest % 5)[state]
        if way == 4 or state == EMPTY:
            edits.append("D")
            continue
        letter = "K" if state == SYSTEM or same == state - 1 else "_UA"[state - 1]
        inserted = state != SYSTEM and (way == USER) == (state == USER)
        edits.append(letter.lower() if inserted else letter)
        state = way
    plan = "".join(reversed(edits))
    letters = plan.replace("U", "R").replace("A", "R").replace("k", "IK").replace("u", "IR").replace("a", "IR")
    return plan, letters + "I" * len(ENDING[end])


def _turns(rows: DataFrame) -> DataFrame:
    return rows.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def _in_order() -> Window:
    return Window.partitionBy("conv_id").orderBy("turn", "role", "text")


def _kind() -> Column:
    """What is wrong with a turn first, and its role's initial, as ``step`` takes them."""
    written = F.rtrim("text", F.lit(BLANKS))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(written == "", BLANK).when(again, DUPLICATE)
             .when(~F.substring(written, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    initial = F.substring("role", 1, 1)
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return (fault * 4 + place).cast("int")


def edit_plans(rows: DataFrame, piece: int = PIECE) -> DataFrame:
    """One row for each conversation with what is wrong in it and the cheapest edits.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns with that as their first fault, ``illegal`` the
    neighbours that may not follow one another.  ``cost`` is that of the edits,
    ``audit`` their initials (keep, rerole, delete, insert), the first in the
    alphabet among equally cheap ones.  ``edits`` and ``ending`` tell
    ``repaired_turns`` what to do.  The plans are written to a table.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation = states = last = None
        part, pointers, total, out = 0, [], dict.fromkeys(counts, 0), []

        def spill(state: int | None) -> None:
            done = [0] * len(counts) if state is None else [total[c] for c in counts]
            out.append((conversation, part, "".join(pointers), state, *done))

        def finish() -> None:
            if states:
                cost, _, _, state = min((s[0] + INSERT * len(ENDING[k]), s[1], ENDING[k], k) for k, s in enumerate(states) if s)
                total["cost"] += cost
                spill(state)

        for batch in batches:
            for first, key, kind, gap in zip(batch["first"], batch["key"], batch["kind"].tolist(), batch["gap"].tolist()):
                if first:
                    finish()
                    conversation, states, last = key, START, None
                    part, pointers, total = 0, [], dict.fromkeys(counts, 0)
                elif len(pointers) >= piece:
                    spill(None)
                    part, pointers = part + 1, []
                states, cost, pointer = step(states, kind)
                pointers.append(pointer)
                fault, initial = divmod(kind, 4)
                total["cost"] += cost
                total["gaps"] += gap
                if fault:
                    total[counts[fault]] += 1
                if last is not None and (last, initial) not in ((0, 1), (1, 2), (2, 1)):
                    total["illegal"] += 1
                last = initial
            yield pd.DataFrame(out, columns=columns).astype({"state": "Int32"})
            out.clear()
        finish()
        yield pd.DataFrame(out, columns=columns).astype({"state": "Int32"})

    columns = ["key", "part", "pointers", "state", *counts]
    gap = F.greatest(F.col("turn") - F.lag("turn").over(_in_order()) - 1, F.lit(0))
    sorted_turns = (_turns(rows).repartition("conv_id").withColumn("kind", _kind())
                    .withColumn("first", F.row_number().over(_in_order()) == 1).withColumn("gap", F.coalesce(gap, F.lit(0)).cast("long"))
                    .sortWithinPartitions("conv_id", "turn", "role", "text")
                    .select("first", F.col("conv_id").cast("string").alias("key"), "kind", "gap"))
    pieces = sorted_turns.mapInPandas(walk, "key string, part int, pointers string, state int, " + ", ".join(f"{c} long" for c in counts))

    @F.pandas_udf("edits string, audit string")
    def traced(pointers: pd.Series, state: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([trace(p, s) for p, s in zip(pointers, state)], columns=["edits", "audit"])

    whole = pieces.groupBy("key").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "pointers"))), lambda p: p["pointers"]), "").alias("pointers"),
        F.max("state").alias("state"), *[F.sum(c).alias(c) for c in counts])
    ending = functools.reduce(lambda c, k: c.when(F.col("state") == k, ENDING[k]), ENDING, F.when(F.lit(False), ""))
    return stored(whole.withColumn("plan", traced("pointers", "state")).select(
        F.col("key").cast(rows.schema["conv_id"].dataType).alias("conv_id"), *counts, "plan.audit",
        F.col("plan.edits").cast("binary").alias("edits"), ending.alias("ending")), "edit-plans")


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits: ``conv_id``, ``place``, ``role``, ``text``.

    ``plans`` are the ``edit_plans`` of the same rows.  ``place`` grows along a
    conversation; it has gaps.  Inserted turns have an empty text.
    """
    def turn(role: Column | str, text: Column) -> Column:
        return F.struct((F.lit(role) if isinstance(role, str) else role).alias("role"), text.alias("text"))

    none = F.array().cast("array<struct<role:string,text:string>>")
    user, assistant = turn("user", F.lit("")), turn("assistant", F.lit(""))
    edit, n = F.col("edit"), F.col("n")
    role = F.when(F.lower(edit) == "u", "user").when(F.lower(edit) == "a", "assistant").otherwise(F.col("role"))
    before = F.when(edit.isin("k", "u", "a"), F.when(role.startswith("u"), F.array(assistant)).otherwise(F.array(user))).otherwise(none)
    itself = F.when(edit == "D", none).otherwise(F.array(turn(role, F.col("text"))))
    after = F.when(F.col("ending") == "ua", F.array(user, assistant)).when(F.col("ending") == "a", F.array(assistant)).otherwise(none)
    numbered = _turns(rows).repartition("conv_id").withColumn("n", F.row_number().over(_in_order()))
    plan = plans.select(F.col("conv_id").alias("planned"), "edits", "ending")
    # Only the turn's own letter goes on from the join, never the whole plan.
    edited = numbered.join(plan, F.col("conv_id").eqNullSafe(F.col("planned"))).select(
        "conv_id", "n", "role", "text", F.substring("edits", n, F.lit(1)).cast("string").alias("edit"),
        F.when(n == F.length("edits"), F.col("ending")).alias("ending"))
    return edited.select("conv_id", "n", F.posexplode(F.concat(before, itself, after)).alias("k", "t")).select(
        "conv_id", (n.cast("long") * 4 + F.col("k")).alias("place"), "t.role", "t.text")


def digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text``, joined by newlines in order of ``place``.

    It is worked out turn by turn, so no conversation is ever held whole.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = None
        for batch in batches:
            out = []
            for key, line, first, last in zip(batch["key"], batch["line"], batch["first"], batch["last"]):
                if first:
                    digest = hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
                if last:
                    out.append((key, digest.hexdigest()))
            yield pd.DataFrame(out, columns=["key", "sha256"])

    along = Window.partitionBy("conv_id").orderBy("place")
    lines = (turns.withColumn("first", F.lag("place").over(along).isNull()).withColumn("last", F.lead("place").over(along).isNull())
             .sortWithinPartitions("conv_id", "place")
             .select(F.col("conv_id").cast("string").alias("key"), F.concat_ws(":", "role", "text").alias("line"), "first", "last"))
    return lines.mapInPandas(run, "key string, sha256 string").select(
        F.col("key").cast(turns.schema["conv_id"].dataType).alias("conv_id"), "sha256")
