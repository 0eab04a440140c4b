"""Repair the roles of chat turns at least cost, and render them.

A well-formed conversation has at most one system turn, first, and then user and assistant turns in
turn, the user's first; it may end with either.  Repair may merge a turn into the one before, give it
another role, or put an empty turn before it.  Each has a cost, and dynamic programming over the last
turn's role finds the cheapest repair of the whole conversation.

What a stretch of turns does to the costs is a small matrix, and matrices of neighbouring stretches
combine.  So a conversation may spread over any number of tasks: each task first sums up the stretches
at its edges, and repairs its turns once it knows the costs before and the role to end with.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import shared_dir

ROLES = ("start", "system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, GUESS, INSERT = 2, 3, 1, 4  # a missing or unknown role is guessed, not relabelled
MARK = re.compile(r"<(\\*)\|")
BATCH_ROWS = 10_000
REPAIRED = "conv_id {id}, turn {turn}, position long, role string, text string, new_turn boolean, inserted boolean, rendered string"


def step_costs(role: int | None) -> np.ndarray:
    """Cost of going from each role of the last turn (rows) to each role of this one, written as ``role``."""
    costs = np.full((4, 4), np.inf)
    for last in range(4):
        for now in (SYSTEM, USER, ASSISTANT):
            named = 0 if role == now else GUESS if role is None else RELABEL
            if now in FOLLOWS[last]:
                costs[last, now] = named
            elif now == last:
                costs[last, now] = named + MERGE
            elif now == ASSISTANT and last in (START, SYSTEM):
                costs[last, now] = named + INSERT
    return costs


STEPS = {role: step_costs(role) for role in (None, SYSTEM, USER, ASSISTANT)}
NUMBERS = {name: number for number, name in enumerate(ROLES) if number}


def role_number(role: object) -> int | None:
    return NUMBERS.get(role.strip().lower()) if isinstance(role, str) else None


def total_costs(roles: list[int | None]) -> np.ndarray:
    """The matrix of least costs over a stretch of turns."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + STEPS[role][None]).min(axis=1)
    return total


def best_roles(roles: list[int | None], before: np.ndarray, last: int | None = None) -> list[int]:
    """Repaired roles of a stretch, with the role before it first.

    ``before`` has the least cost of each role before the stretch; ``last`` is the role to end with, or
    the cheapest one if None.  Ties go to the role listed first in ``ROLES``.
    """
    costs = [before]
    for role in roles:
        costs.append((costs[-1][:, None] + STEPS[role]).min(axis=0))
    path = [int(np.argmin(costs[-1])) if last is None else last]
    for at in range(len(roles) - 1, -1, -1):
        path.append(int(np.argmin(costs[at] + STEPS[roles[at]][:, path[-1]])))
    return path[::-1]


def _same(a: object, b: object) -> bool:
    return a == b or (pd.isna(a) and pd.isna(b))


def _stretches(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows of each conversation in turn; they lie together."""
    ids = rows["conv_id"]
    new = (ids != ids.shift()) & ~(ids.isna() & ids.shift().isna())
    new.iloc[0] = True
    starts = [*np.flatnonzero(new.to_numpy()), len(rows)]
    for start, stop in zip(starts, starts[1:]):
        yield rows.iloc[start:stop]


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, bool]]:
    """All rows that a task has of each conversation, one at a time, and whether it is the task's last."""
    held: list[pd.DataFrame] = []
    for rows in batches:
        for stretch in _stretches(rows) if len(rows) else ():
            if held and not _same(held[-1]["conv_id"].iloc[0], stretch["conv_id"].iloc[0]):
                yield pd.concat(held), False
                held = []
            held.append(stretch)
    if held:
        yield pd.concat(held), True


def escaped(text: str) -> str:
    """``text`` without anything that reads as a turn's opening: ``<|`` gets a backslash in between.

    Backslashes that are there already get one more, so taking one away again restores the text.
    """
    return MARK.sub(r"<\1\\|", text)


def _edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number of turns and cost matrix of the first and the last conversation of a task."""
    first: list | None = None
    last: list | None = None
    for rows in batches:
        for stretch in _stretches(rows) if len(rows) else ():
            own, total = stretch["conv_id"].iloc[0], total_costs([role_number(r) for r in stretch["role"]])
            if last is not None and _same(last[1], own):
                last[2] = (last[2][:, :, None] + total[None]).min(axis=1)
                continue
            first = first or last
            last = [int(stretch["part"].iloc[0]), own, total]
    if last is not None:
        edges = [first, last] if first is not None else [last]
        yield pd.DataFrame([[part, i, len(edges), own, total.ravel().tolist()] for i, (part, own, total) in enumerate(edges)], columns=["part", "edge", "edges", "conv_id", "costs"])


def _joints(edges: pd.DataFrame) -> dict[tuple[int, int], tuple[np.ndarray, int | None]]:
    """Costs before, and role to end with, of each task's edge conversations."""
    edges = edges.sort_values(["part", "edge"], ignore_index=True)
    found: dict[tuple[int, int], tuple[np.ndarray, int | None]] = {}
    for pieces in _stretches(edges) if len(edges) else ():
        before = [np.array([0, np.inf, np.inf, np.inf])]
        totals = [np.array(costs).reshape(4, 4) for costs in pieces["costs"]]
        for total in totals:
            before.append((before[-1][:, None] + total).min(axis=0))
        role = int(np.argmin(before[-1]))
        for i in range(len(totals) - 1, -1, -1):
            found[int(pieces["part"].iloc[i]), int(pieces["edge"].iloc[i])] = (before[i], role)
            role = int(np.argmin(before[i] + totals[i][:, role]))
    return found


def repair(turns: DataFrame) -> DataFrame:
    """Repaired turns of ``turns(conv_id, turn, role, text)``, in pieces that render the conversation.

    Returns a row for each turn delivered and each empty turn put in: ``conv_id``, ``turn``, ``position``
    (orders the rows of a conversation), the repaired ``role``, ``text``, ``new_turn`` (false if merged into
    the turn before), ``inserted``, and ``rendered``.  The ``rendered`` pieces of a conversation, put together
    by position, are its text in the chat format: each turn opens with ``<|role|>`` and its parts are on
    lines of their own, ``escaped`` so that no text can open a turn.

    Rows equal in all four columns count once.  Turns with the same number are ordered by role and text;
    a null number comes first.  A null text is empty, a missing or unknown role is guessed, and rows
    without ``conv_id`` form one conversation.  Other columns are ignored.  An empty table gives no rows.
    """
    shared_dir(turns.sparkSession)
    keys = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(keys).distinct().repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = ordered.checkpoint().withColumn("part", F.spark_partition_id())
    types = dict(ordered.dtypes)
    edges = ordered.select("part", "conv_id", "role").mapInPandas(_edges, f"part int, edge int, edges int, conv_id {types['conv_id']}, costs array<double>")
    joints = _joints(edges.toPandas())  # two rows for each task at most

    columns = ["conv_id", "turn", "position", "role", "text", "new_turn", "inserted", "rendered"]

    def repair_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        for i, (stretch, is_last) in enumerate(_conversations(batches)):
            part, edge = int(stretch["part"].iloc[0]), 0 if i == 0 else 1 if is_last else None
            before, last = joints[part, edge] if edge is not None else (np.array([0, np.inf, np.inf, np.inf]), None)
            path = best_roles([role_number(r) for r in stretch["role"]], before, last)
            for at, (own, turn, _, text, _) in enumerate(stretch.itertuples(index=False)):
                was, now = path[at], path[at + 1]
                position, text = (part << 40) + 2 * at + 1, "" if text is None or pd.isna(text) else text
                if now == ASSISTANT and was in (START, SYSTEM):
                    out.append((own, turn, position - 1, ROLES[USER], "", True, True, f"<|{ROLES[USER]}|>\n\n"))
                opening = f"<|{ROLES[now]}|>\n" if was != now else ""
                out.append((own, turn, position, ROLES[now], text, was != now, False, f"{opening}{escaped(text)}\n"))
                if len(out) >= BATCH_ROWS:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
        if out:
            yield pd.DataFrame(out, columns=columns)

    return ordered.select("conv_id", "turn", "role", "text", "part").mapInPandas(repair_part, REPAIRED.format(id=types["conv_id"], turn=types["turn"]))
