"""Mends conversations with the cheapest edits that make their turns alternate.

Wanted is an optional system turn, then questions and answers in turn.  The search
goes through a conversation's turns depth first and tries the edits in the order of
their letters, so of two ways to one place the earlier has the smaller audit.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cost of each edit by its letter: delete, insert, keep, give another role.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
#: A turn that stays although it breaks off.
CUT_SHORT = 1
#: What the last turn so far was: none, a system turn, a question, an answer.
NOTHING, SYSTEM, QUESTION, ANSWER = range(4)
#: White space: a text of nothing else is blank.
SPACES = " \t\n\v\f\r"


def _steps(last: int, row: tuple[str, str] | None) -> list[tuple[str, int, int, int]]:
    """Edits possible after ``last`` with the next turn: letter, cost, turns used up and what is last then.

    A turn is its role's initial and its fault; after the last one there is None.
    """
    after = ANSWER if last == QUESTION else QUESTION
    if row is None:
        return [("I", COSTS["I"], 0, after)]
    initial, fault = row
    steps = [("D", COSTS["D"], 1, last), ("I", COSTS["I"], 0, after)]
    if fault not in ("blank", "duplicate"):
        stays = CUT_SHORT if fault == "truncated" else 0
        if initial == ("a" if last == QUESTION else "u"):
            steps.append(("K", COSTS["K"] + stays, 1, after))
        elif initial == "s" and last == NOTHING:
            steps.append(("K", COSTS["K"] + stays, 1, SYSTEM))
        steps.append(("R", COSTS["R"] + stays, 1, after))
    return steps


def _bounds(rows: tuple[tuple[str, str], ...]) -> list[list[int]]:
    """The least that the turns from each place on can cost, by what came last, wherever the conversation may end."""
    bounds = [[0] * 4]
    for row in reversed(rows):
        rest = bounds[-1]
        used = [min(cost + rest[to] for _, cost, n, to in _steps(last, row) if n) for last in range(4)]
        inserted = [COSTS["I"] + used[ANSWER if last == QUESTION else QUESTION] for last in range(4)]
        bounds.append([min(pair) for pair in zip(used, inserted)])
    return bounds[::-1]


def _first_guess(rows: tuple[tuple[str, str], ...], bounds: list[list[int]]) -> tuple[int, str]:
    """Cost and letters of edits that follow the bounds, and so cost little more than the cheapest."""
    at, last, cost, audit = 0, NOTHING, 0, ""
    while at < len(rows) or last in (SYSTEM, QUESTION):
        steps = _steps(last, rows[at] if at < len(rows) else None)
        letter, price, used, last = min(steps, key=lambda s: (s[1] + bounds[at + s[2]][s[3]], -s[2]))
        at, cost, audit = at + used, cost + price, audit + letter
    return cost, audit


def cheapest_edits(rows: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones those whose letters sort first.

    Branches are cut off when their cost and the least cost of the rest exceed the best
    found, or when the same place was reached before at no higher cost.
    """
    bounds, n = _bounds(rows), len(rows)
    best = _first_guess(rows, bounds)
    # By place and what came last: the least cost that led there.
    reached: dict[tuple[int, int], int] = {}
    audit: list[str] = []
    stack = [(0, NOTHING, 0, 0, "")]
    while stack:
        at, last, cost, depth, letter = stack.pop()
        del audit[max(depth - 1, 0) :]
        audit.append(letter)
        if cost + bounds[at][last] > best[0] or reached.get((at, last), cost + 1) <= cost:
            continue
        reached[at, last] = cost
        if at == n and last in (NOTHING, ANSWER):
            best = min(best, (cost, "".join(audit)))
            continue
        for letter, price, used, after in reversed(_steps(last, rows[at] if at < n else None)):
            stack.append((at + used, after, cost + price, depth + 1, letter))
    return best


@lru_cache(1 << 16)
def _known_edits(rows: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Remembers results: short conversations have few different patterns of roles and faults."""
    return cheapest_edits(rows)


def _faults(rows: list[dict]) -> list[str]:
    seen, faults = set(), []
    for row in rows:
        text = row["text"].rstrip(SPACES)
        key = (row["role"], row["text"])
        faults.append("blank" if not text else "duplicate" if key in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(key)
    return faults


def _edited(rows: list[dict], audit: str) -> list[dict]:
    """The conversation after its edits."""
    left, turns = iter(rows), []
    for letter in audit:
        row = {"role": None, "text": ""} if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter != "K":
            row = {"role": "assistant" if turns and turns[-1]["role"][:1] == "u" else "user", "text": row["text"]}
        turns.append({"role": row["role"], "text": row["text"]})
    return turns


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: id, its faults as counts, ``cost``, ``audit`` and the repaired ``turns``.

    Turns are taken by number, those without one first; equal numbers by role and text.
    Null roles and texts count as a space.  A turn has one fault at most: ``blank``
    (white space only), ``duplicate`` (role and text stood earlier) or ``truncated``
    (doesn't end in ``.``, ``!`` or ``?``).  ``gaps`` counts missing numbers and
    ``illegal`` neighbours whose roles don't follow each other.  The first two kinds are
    always deleted.  Conversations of ``conversations`` without turns come out empty.

    A conversation becomes one row, so it must fit in a task's memory; the search itself
    holds a few numbers per turn.
    """
    cell = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    row = F.struct(F.col(turn).cast("long").alias("turn"), cell(role).alias("role"), cell(text).alias("text"))
    rows = turns.select(F.col(id).alias("conv"), row.alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id).alias("conv")).distinct(), allowMissingColumns=True)
    whole = rows.groupBy("conv").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    kind = turns.schema[id].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches):
        for batch in batches:
            found = []
            for rows in batch.column("rows").to_pylist():
                faults, initials = _faults(rows), [r["role"][:1] for r in rows]
                numbers = {r["turn"] for r in rows} - {None}
                gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                pattern = tuple(zip(initials, faults))
                cost, audit = (_known_edits if len(pattern) <= 32 else cheapest_edits)(pattern)
                found.append((gaps, *[faults.count(f) for f in counts[1:4]], illegal, cost, audit, _edited(rows, audit)))
            columns = list(zip(*found)) or [()] * 8
            arrays = [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.string()), pa.array(columns[7], turn_type)]
            yield pa.record_batch([batch.column("conv"), *arrays], ["conv", *counts, "audit", "turns"])

    schema = f"conv {kind}, " + ", ".join(f"{c} long" for c in counts) + ", audit string, turns array<struct<role:string,text:string>>"
    return whole.mapInArrow(run, schema).withColumnRenamed("conv", id)
