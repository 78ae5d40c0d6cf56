"""Conversation repair against an exhaustive search.  All chat turns here are made up for the test."""

from __future__ import annotations

import heapq
import random

import pytest

from tessera.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, block string, position int"


def chats(spark, rows):
    """A table with columns whose names the repair uses itself."""
    return spark.createDataFrame([(*r, "b", 1) for r in rows], SCHEMA)


def cheapest(codes: str) -> tuple[int, str]:
    """Least cost and audit by uniform-cost search over single edits."""
    turns = [codes[i : i + 2] for i in range(0, len(codes), 2)]
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        after = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in after.replace("s", ""):
            heapq.heappush(heap, (cost + 3, audit + "I", i, role))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last))
            for to in after if fault not in "bd" else "":
                cut = 3 if fault == "t" else 0
                if to == role:
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, to))
                elif to != "s":
                    heapq.heappush(heap, (cost + cut + 3, audit + "R", i + 1, to))


@pytest.mark.parametrize("longest", [1, 4, 12, 150])
def test_parse_finds_the_cheapest_edits(longest):
    rng = random.Random(longest)
    for _ in range(150):
        codes = "".join(rng.choice("suua?a") + rng.choice("---bdt") for _ in range(rng.randint(0, longest)))
        assert turn_repair.parse(codes) == cheapest(codes)


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "user", "Still there?"), (1, 3, "assistant", "Yes"),
        (2, 5, "user", "Once."), (2, 5, "user", "Once."), (2, 8, "assistant", "Reply. \n"), (2, None, "user", " \t"),
        (3, 1, None, None), (4, 0, "tool", "x."), (4, 1, "assistant", "Done."), (None, 0, "user", "No id."),
    ]
    report, turns = turn_repair.repair_conversations(chats(spark, rows))
    found = {r["conv_id"]: r for r in report.collect()}
    assert set(found) == {1, 2, 3, 4, None}
    assert (found[1]["audit"], found[1]["cost"], found[1]["truncated"], found[1]["illegal"]) == ("KKIKK", 6, 1, 1)
    assert (found[2]["audit"], found[2]["blank"], found[2]["duplicate"], found[2]["gaps"]) == ("DKDK", 1, 1, 2)
    assert (found[3]["audit"], found[3]["gaps"], found[4]["audit"], found[None]["audit"]) == ("D", 0, "RK", "KI")
    after = {}
    for r in turns.orderBy("conv_id", "position").collect():
        after.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert after == {
        1: [("system", "Be kind."), ("user", "Hello?"), ("assistant", ""), ("user", "Still there?"), ("assistant", "Yes")],
        2: [("user", "Once."), ("assistant", "Reply. \n")],
        4: [("user", "x."), ("assistant", "Done.")],
        None: [("user", "No id."), ("assistant", "")],
    }
    digests = {r["conv_id"]: r["digest"] for r in turn_repair.conversation_digests(turns).collect()}
    assert set(digests) == set(after) and len(set(digests.values())) == 4


def test_one_long_conversation_over_many_partitions(spark):
    rng = random.Random(5)
    rows = [(7, i, rng.choice(["user", "assistant"]), f"Line {i}" + rng.choice([".", ""])) for i in range(9_000)]
    report, turns = turn_repair.repair_conversations(chats(spark, rows).repartition(5))
    codes = "".join(r[2][0] + ("-" if r[3].endswith(".") else "t") for r in rows)
    assert [(r["cost"], r["audit"]) for r in report.collect()] == [cheapest(codes)]
    roles = [r["role"] for r in turns.orderBy("position").collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_no_conversations(spark):
    report, turns = turn_repair.repair_conversations(chats(spark, []))
    assert report.count() == turns.count() == turn_repair.conversation_digests(turns).count() == 0
