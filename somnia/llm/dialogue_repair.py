"""Conversations put back into a legal order of turns at the least cost.

A legal conversation is empty, or an optional system turn followed by one or
more pairs of a user's and an assistant's turn.  Turns may be kept, given the
role that is due, or deleted, and empty turns may be inserted.  The cheapest
edits are found by iterative-deepening A*: a depth-first search tries edits in
alphabetical order under a cost bound, and the bound rises until a path gets
through.  What is learned about a place (turn and state) is kept for later
visits, so no place is searched twice for the same budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns that are searched at once.  Longer conversations are solved part by part from the end.
PART_TURNS = 64

#: Characters of repaired text after which results leave the worker.
FLUSH_CHARS = 1 << 20

RENAME, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1  # costs; keeping is free

BLANKS = " \t\n\v\f\r"

# States: 0 nothing yet, 1 after the system's turn, 2 after a user's, 3 after an assistant's.
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_DUE = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
_LEGAL_NEIGHBOURS = {"su", "ua", "au"}
#: Cost of closing a conversation in each state, and the edits that do it.
_CLOSING = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))


class Turn(NamedTuple):
    role: str
    text: str
    fault: str


def _judged(rows: list[tuple[str | None, str | None]]) -> list[Turn]:
    """Each turn with its first fault: blank, duplicate, truncated or none."""
    seen, turns = set(), []
    for role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        said = text.rstrip(BLANKS)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append(Turn(role, text, fault))
    return turns


def _cheapest(turns: list[Turn], start: int, closing: list[int]) -> tuple[int, str, int]:
    """Least cost from state ``start`` over all turns, with the edits and the last state.

    closing: what follows costs, by last state.  Of equally cheap edits the alphabetically first are returned.
    """
    n, path = len(turns), []
    least = [min(closing)] * (n + 1)
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + {"blank": DELETE, "duplicate": DELETE, "truncated": UNFINISHED}.get(turns[i].fault, 0)
    needed: dict[tuple[int, int], int] = {(n, s): cost for s, cost in enumerate(closing)}

    def visit(i: int, state: int, budget: int) -> int | None:
        """None if a path within the budget was found, else a budget below which none exists."""
        need = needed.get((i, state), least[i])
        if need > budget:
            return need
        if i == n:
            path.append(state)
            return None
        role, _, fault = turns[i]
        due = _DUE[state][1]
        moves = [("D", DELETE, i + 1, state), ("I", INSERT, i, due)]
        if fault not in ("blank", "duplicate"):
            extra = UNFINISHED if fault else 0
            if role[:1] in _AFTER[state]:
                moves.append(("K", extra, i + 1, _AFTER[state][role[:1]]))
            moves.append(("R", RENAME + extra, i + 1, due))
        need = None
        for edit, cost, j, after in moves:
            rest = visit(j, after, budget - cost)
            if rest is None:
                path.append(edit)
                return None
            need = cost + rest if need is None else min(need, cost + rest)
        needed[i, state] = need
        return need

    bound = least[0]
    while (higher := visit(0, start, bound)) is not None:
        bound = higher
    return bound, "".join(reversed(path[1:])), path[0]


def repair(turns: list[Turn]) -> tuple[int, str]:
    """Least cost of making the turns a legal conversation, and the alphabetically first edits that reach it."""
    after = [cost for cost, _ in _CLOSING]
    parts = []
    for first in reversed(range(0, len(turns), PART_TURNS)):
        solved = [_cheapest(turns[first : first + PART_TURNS], s, after) for s in (range(4) if first else (0,))]
        after = [cost for cost, _, _ in solved]
        parts.append(solved)
    state, edits = 0, []
    for solved in reversed(parts):
        _, done, state = solved[state]
        edits.append(done)
    return after[0], "".join(edits) + _CLOSING[state][1]


def _apply(turns: list[Turn], edits: str) -> list[dict[str, str]]:
    """The conversation after its edits, as role and text."""
    left, state, out = iter(turns), 0, []
    for edit in edits:
        turn = None if edit == "I" else next(left)
        if edit == "D":
            continue
        role, after = (turn.role, _AFTER[state][turn.role[:1]]) if edit == "K" else _DUE[state]
        state = after
        out.append({"role": role, "text": turn.text if turn else ""})
    return out


def _repairs(schema: pa.Schema):
    def results(conversations: Iterator[tuple[object, list]]) -> Iterator[dict]:
        for conv_id, rows in conversations:
            turns = _judged([(role, text) for _, role, text in rows])
            numbers = {t for t, _, _ in rows if t is not None}
            cost, edits = repair(turns)
            initials = [t.role[:1] for t in turns]
            yield {
                "conv_id": conv_id,
                "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                **{f: sum(t.fault == f for t in turns) for f in ("blank", "duplicate", "truncated")},
                "illegal": sum(a + b not in _LEGAL_NEIGHBOURS for a, b in zip(initials, initials[1:])),
                "cost": cost,
                "audit": edits,
                "repaired": _apply(turns, edits),
            }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        conversations = ((key, [row[1:] for row in group]) for key, group in groupby(rows, key=lambda r: r[0]))
        out, chars = [], 0
        for result in results(conversations):
            out.append(result)
            chars += 100 + sum(len(t["text"]) for t in result["repaired"])
            if chars > FLUSH_CHARS:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, chars = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    return run


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation, with its faults and its cheapest repair.

    turns: conv_id, turn, role and text, one row for each turn; other columns are ignored.
    conversations: ids (conv_id) that get a row even if no turn of theirs is left.

    Returns conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate and truncated (turns by their first fault),
    illegal (neighbours whose roles can't follow each other), cost, audit (one
    letter for each edit: D delete, I insert, K keep, R give the due role) and
    repaired, the turns afterwards as role and text.

    Turns are taken by number, those without one first, equal ones by role and
    text.  A missing role or text counts as one space, so such a turn is blank
    or needs a role.  Turns without conv_id are a conversation of their own.  A
    conversation without turns costs nothing and stays empty.

    A conversation goes through one task as a sorted stream, since its audit
    and its repaired turns are one row; a task holds one conversation at a time.
    """
    kind = "string" if dict(turns.dtypes)["conv_id"] == "string" else "long"
    faults = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = f"conv_id {kind}, {', '.join(f'{c} long' for c in faults)}, audit string, repaired array<struct<role:string,text:string>>"
    ordered = (
        turns.select(F.col("conv_id").cast(kind), F.col("turn").cast("long").alias("turn"), "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    )
    from_arrow = pa.schema(
        [
            ("conv_id", pa.string() if kind == "string" else pa.int64()),
            *[(c, pa.int64()) for c in faults],
            ("audit", pa.string()),
            ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ]
    )
    found = ordered.mapInArrow(_repairs(from_arrow), schema)
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").cast(kind).alias("asked")).distinct()
    return ids.join(found, F.col("asked").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("asked").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in faults],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired", F.array()).alias("repaired"),
    )


def with_digest(repairs: DataFrame) -> DataFrame:
    """Repairs with ``repaired_sha256``, the hash of their lines ``role:text``, in place of the turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repairs.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
