"""Repair of conversations against a search through all edits, on turns made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from tunestack.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place long, edits string"


def cheapest(rows):
    """(cost, letters, repaired lines) of the cheapest edits, by trying all in order of cost and letters."""
    heap = [(0, "", 0, ())]
    while heap:
        cost, letters, at, lines = heapq.heappop(heap)
        roles = "".join(line[0] for line in lines)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, lines
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, letters + "I", at, (*lines, role + ":")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 4, letters + "D", at + 1, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + more, letters + "K", at + 1, (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 3, letters + "R", at + 1, (*lines, f"{new}:{text}")))


def expected(turns):
    """All figures of one conversation by a plain walk over its turns."""
    turns = sorted(((t is not None, t or 0), r or " ", " " if x is None else x) for _, t, r, x in turns)
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    seen, rows = set(), []
    for _, role, text in turns:
        body = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text, fault))
        if fault:
            counts[fault] += 1
    numbers = {t[0][1] for t in turns if t[0][0]}
    cost, letters, lines = cheapest(rows)
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **counts,
            "illegal": sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            "cost": cost, "audit": letters, "sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def repaired(spark, rows, piece):
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA)
    plans = conversations.edit_plans(table, piece)
    out = {r["conv_id"]: r.asDict() for r in plans.collect()}
    for r in conversations.digests(conversations.repaired_turns(table, plans)).collect():
        out[r["conv_id"]]["sha256"] = r["sha256"]
    return out


@pytest.mark.parametrize("piece", [2, 1 << 20])
def test_repair_is_the_cheapest_and_first_in_the_alphabet(spark, piece):
    rng = random.Random(4)
    rows = []
    for conv in [None, *range(150)]:
        for turn in range(rng.randrange(1, 6)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No?", "why", "Well\n", "Né! \t", "", " \n", None, f"Turn {turn}."])
            rows.append((conv, rng.choice([turn, turn, turn * 2, None]), role, text))
    got = repaired(spark, rows, piece)
    for conv in {r[0] for r in rows}:
        want = expected([r for r in rows if r[0] == conv])
        have = {k: got[conv].get(k, hashlib.sha256().hexdigest()) for k in want}
        assert have == want, conv


def test_a_very_long_conversation_goes_through_in_pieces(spark):
    rows = [(7, k, "user" if k % 2 == 0 else "assistant", f"Part {k}.") for k in range(30_000) if k != 15_000]
    rows += [(8, 0, "user", "x" * 3_000_000 + ".")]
    got = repaired(spark, rows, 1000)
    assert got[7]["audit"] == "K" * 15_000 + "I" + "K" * 14_999 and (got[7]["cost"], got[7]["gaps"], got[7]["illegal"]) == (3, 1, 1)
    assert got[8]["audit"] == "KI"


def test_no_turns(spark):
    assert repaired(spark, [], 5) == {}
