"""Repair conversations at the least cost so that their roles alternate properly.

Allowed orders of roles are an optional system turn and then pairs of user and assistant turns, or nothing at all. While
a conversation is read it is in one of four states: empty, or after a system, a user or an assistant turn. The cheapest
edits are found by divide and conquer in linear space (Hirschberg's algorithm): a vector with the cost of reaching each
state from the front meets one with the cost of finishing from each state, in the middle of the conversation; the best
crossing splits the work in two.
"""

from __future__ import annotations

import functools
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairlake.llm.common import map_rows

#: Costs of edits, by the letter that stands for them in an audit; a turn that stays though it is cut off costs more.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
CUT_OFF = 3
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: State after a turn of each role that may follow a state.
FOLLOWS = {EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {"u": "user", "a": "assistant"}
PAIRS = {"su", "ua", "au"}
_INK = re.compile(r"[^\x20\x09-\x0D]")
_END = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")

REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired array<struct<role:string,text:string>>")


def _made(state: int) -> str:
    """Initial of the role of a turn that is inserted, or gets another role, in a state: only one of the two fits."""
    return "a" if state == USER else "u"


@functools.cache
def _steps(initial: str, fault: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Least cost and edits that take a turn from one state to another, with turns inserted before it where they help."""
    steps: dict[tuple[int, int], tuple[int, str]] = {}
    for start in FOLLOWS:
        state, inserted = start, ""
        for _ in range(3):
            ways = [("D", state)]
            if fault not in ("blank", "duplicate"):
                ways.append(("R", FOLLOWS[state][_made(state)]))
                if initial in FOLLOWS[state]:
                    ways.append(("K", FOLLOWS[state][initial]))
            for edit, end in ways:
                cost = COSTS["I"] * len(inserted) + COSTS[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
                steps[start, end] = min(steps.get((start, end), (cost, inserted + edit)), (cost, inserted + edit))
            state, inserted = FOLLOWS[state][_made(state)], inserted + "I"
    return steps


#: Cost and edits that finish a conversation in each state.
FINISH = {EMPTY: (0, ""), SYSTEM: (2 * COSTS["I"], "II"), USER: (COSTS["I"], "I"), ASSISTANT: (0, "")}


def _forward(turns: list[tuple[str, str]], start: int) -> dict[int, tuple[int, int]]:
    """For each state after ``turns``, the least cost and the place of its least edits in ASCII order among the states.

    All edits compared here consume the same turns and end with one, so none is the beginning of another, and their order
    holds whatever follows.
    """
    reached = {start: (0, 0)}
    for turn in turns:
        found: dict[int, tuple[int, int, str]] = {}
        for (a, b), (cost, edits) in _steps(*turn).items():
            if a in reached:
                way = (reached[a][0] + cost, reached[a][1], edits)
                found[b] = min(found.get(b, way), way)
        order = sorted(way[1:] for way in found.values())
        reached = {b: (way[0], order.index(way[1:])) for b, way in found.items()}
    return reached


def _backward(turns: list[tuple[str, str]], finish: dict[int, tuple[int, str]]) -> dict[int, int]:
    """For each state before ``turns``, the least cost to get through them and finish."""
    left = {state: cost for state, (cost, _) in finish.items()}
    for turn in reversed(turns):
        found: dict[int, int] = {}
        for (a, b), (cost, _) in _steps(*turn).items():
            if b in left:
                found[a] = min(found.get(a, cost + left[b]), cost + left[b])
        left = found
    return left


def cheapest_edits(turns: list[tuple[str, str]], start: int = EMPTY, finish: dict[int, tuple[int, str]] = FINISH) -> str:
    """The ASCII-least of the cheapest edits for turns, each given by its role's initial and its fault (or '')."""
    if not turns:
        return finish[start][1]
    if len(turns) == 1:
        return min((cost + finish[b][0], edits + finish[b][1]) for (a, b), (cost, edits) in _steps(*turns[0]).items()
                   if a == start and b in finish)[1]
    middle = len(turns) // 2
    reached, left = _forward(turns[:middle], start), _backward(turns[middle:], finish)
    crossing = min((reached[s][0] + left[s], reached[s][1], s) for s in reached if s in left)[2]
    return cheapest_edits(turns[:middle], start, {crossing: (0, "")}) + cheapest_edits(turns[middle:], crossing, finish)


def fault_of(role: str | None, text: str | None, seen: set) -> str:
    """The first fault of a turn; ``seen`` holds the roles and texts before it and takes its own."""
    known = (role, text) in seen
    seen.add((role, text))
    if not text or not _INK.search(text):
        return "blank"
    return "duplicate" if known else "" if _END.search(text) else "truncated"


def _repair(conv_id: int | None, turns: list[dict]) -> tuple:
    seen: set = set()
    faults = [fault_of(t["role"], t["text"], seen) for t in turns]
    initials = [(t["role"] or "")[:1] for t in turns]
    audit = cheapest_edits(list(zip(initials, faults)))
    state, at, cost, repaired = EMPTY, 0, 0, []
    for edit in audit:
        cost += COSTS[edit]
        role, text = ROLES[_made(state)], ""
        if edit != "I":
            if edit == "K":
                role = turns[at]["role"]
            text, fault, at = turns[at]["text"], faults[at], at + 1
            if edit == "D":
                continue
            cost += CUT_OFF if fault == "truncated" else 0
        repaired.append((role, text))
        state = FOLLOWS[state][role[0]]
    numbers = {t["turn"] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in PAIRS for a, b in zip(initials, initials[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return conv_id, gaps, *counts, illegal, cost, audit, [{"role": r, "text": t} for r, t in repaired]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired turns of each conversation of ``turns`` (``conv_id, turn, role, text``).

    ``audit`` holds an edit's initial for each turn, in order: Keep, Rerole (to user or assistant), Delete (blank and
    repeated turns must go), and Insert for each empty turn added. Turns are taken by number, without one first, and equal
    numbers by role and text. A null text is blank; a null or unknown role can't stay. A null ``conv_id`` is a conversation
    of its own. Further columns are ignored, and an empty table gives an empty result. A conversation is a row of the
    result, so its turns meet in one place; beside them, the search needs four numbers at a time.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), "role", "text")
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return map_rows(grouped, REPAIRED, lambda ids, lists: map(_repair, ids, lists))
