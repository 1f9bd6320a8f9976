"""Repaired conversations against an exhaustive search; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from segwise.llm.turn_repair import join_runs, read_run, repair_report, repaired_conversations

TURNS = "conv_id bigint, turn int, role string, text string, place int, code string"  # the last two clash with inner names


def _faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        bare = (text or "").strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "none" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def _cheapest(turns, faults):
    """Try all edits in the order of their cost and audit."""
    heap = [(0, "", 0, "", ())]
    while heap:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        if len(roles) > 2 * len(turns) + 2 or not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", i, roles + role[0], (*lines, f"{role}:")))
        if i < len(turns):
            _, own, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, roles, lines))
            if faults[i] in ("none", "truncated"):
                extra = faults[i] == "truncated"
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, roles + (own or "?")[:1], (*lines, f"{own}:{text}")))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, roles + role[0], (*lines, f"{role}:{text}")))


def _conversations():
    rng = random.Random(5)
    rows = []
    for conversation in [None, *range(60)]:
        for _ in range(rng.randrange(1, 6)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            rows.append((conversation, rng.choice([None, 0, 1, 2, 3, 7]), role, rng.choice(["Yes.", "No", "Why?", "é!", "", " \n", None, f"Say {rng.randrange(99)}.\n"]), 1, "x"))
    return rows


def test_repairs_match_an_exhaustive_search(spark):
    rows, expected = _conversations(), {}
    for conversation in {row[0] for row in rows}:
        turns = sorted((row[1:4] for row in rows if row[0] == conversation), key=lambda t: tuple((v is not None, v if v is not None else 0) for v in t))
        faults, initials = _faults(turns), "".join((role or "?")[0] for _, role, _ in turns)
        numbers = [turn for turn, _, _ in turns if turn is not None]
        expected[conversation] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(faults.count(k) for k in ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:]))), *_cheapest(turns, faults))
    expected[99] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    df = spark.createDataFrame(rows, TURNS)
    ids = df.select("conv_id").union(spark.createDataFrame([(99,)], "conv_id bigint"))
    assert {row[0]: tuple(row[1:]) for row in repair_report(df, ids).collect()} == expected


def test_runs_join_to_the_whole_reading():
    rng = random.Random(6)
    codes = "".join(rng.choice("suaoSUA13") for _ in range(40))
    for size in (1, 3, 7, 39):
        assert join_runs([read_run(codes[i:i + size]) for i in range(0, 40, size)]) == read_run(codes)


def test_long_conversations_are_repaired_in_runs(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", 0, "") for i in range(20_000) if i != 9_001]
    report, turns = repaired_conversations(spark.createDataFrame(rows, TURNS))
    row = report.first()
    assert (row["gaps"], row["illegal"], row["cost"]) == (1, 1, 2) and row["audit"].replace("K", "") == "I" and len(row["audit"]) == 20_000
    inserted = turns.where("edit = 'I'").collect()
    assert [(r["position"], r["role"], r["text"]) for r in inserted] == [(9_001, "assistant", "")]


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
