"""Conversation repair against a search that tries every sequence of edits.

All turns are made up for the tests.
"""

import heapq
import random
import re

import pytest

from somnia.llm import dialogue_repair as dr

SCHEMA = "conv_id long, turn int, role string, text string, cost string, audit int"
LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest_by_trying(turns):
    """Dijkstra over (cost, edits); complete sequences are judged by the pattern of their roles alone."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, i, roles = heapq.heappop(queue)
        if i == len(turns) and LEGAL.fullmatch(roles):
            return cost, edits
        if not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        if len(roles) <= 2 * len(turns) + 2:
            for role in "ua":
                heapq.heappush(queue, (cost + 2, edits + "I", i, roles + role))
        if i < len(turns):
            role, _, fault = turns[i]
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(queue, (cost + extra, edits + "K", i + 1, roles + role[0]))
                for other in "ua":
                    heapq.heappush(queue, (cost + extra + 2, edits + "R", i + 1, roles + other))


def invented(rng, n):
    faults = ["", "", "", "truncated", "blank", "duplicate"]
    return [dr.Turn(rng.choice(["user", "assistant", "system", "tool"]), "x", rng.choice(faults)) for _ in range(n)]


@pytest.mark.parametrize("part", [2, 64])
def test_cheapest_and_first_edits(monkeypatch, part):
    monkeypatch.setattr(dr, "PART_TURNS", part)
    rng = random.Random(part)
    for _ in range(150):
        turns = invented(rng, rng.randrange(6))
        assert dr.repair(turns) == cheapest_by_trying(turns)


def test_parts_give_the_same_repair(monkeypatch):
    turns = invented(random.Random(5), 300)
    whole = dr.repair(turns)
    monkeypatch.setattr(dr, "PART_TURNS", 7)
    assert dr.repair(turns) == whole
    assert LEGAL.fullmatch("".join(t["role"][0] for t in dr._apply(turns, whole[1])))


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there."), (1, 1, "user", "Hello there."), (1, 4, "assistant", "Yes"),
        (2, 0, "user", "\n\t"), (3, None, None, None), (3, None, "user", "Why?"),
        (None, 2, "assistant", "No id."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "conv_id long")
    got = {r["conv_id"]: r.asDict(recursive=True) for r in dr.repair_conversations(turns, ids).collect()}
    assert {k: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for k, r in got.items()} == {
        1: (2, 0, 1, 1, 1, 4, "KKDK"),
        2: (0, 1, 0, 0, 0, 3, "D"),
        3: (0, 1, 0, 0, 1, 5, "DKI"),
        4: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 2, "IK"),
    }
    assert [t["role"] for t in got[1]["repaired"]] == ["system", "user", "assistant"]
    assert got[3]["repaired"] == [{"role": "user", "text": "Why?"}, {"role": "assistant", "text": ""}]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert dr.repair_conversations(none).collect() == []
    assert dr.with_digest(dr.repair_conversations(none, none)).columns[-1] == "repaired_sha256"
