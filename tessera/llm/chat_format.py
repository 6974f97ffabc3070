"""Repair the turn order of conversations at least cost and render them as training text.

A legal conversation may open with a system turn and then alternates user and
assistant, ending with the assistant. Dynamic programming over this automaton
picks, for every turn, the cheapest way to fit in: keep it, merge it with the
turn before, give it another role, or put an empty turn in front.

Conversations are handled in parts of ``PART`` turn numbers. Each part is
summarised by the cost of going from every state to every other, so even a
conversation with a large share of all rows is solved in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = 1024
ROLES = ("system", "user", "assistant")
START = 3  # state before the first turn; the others are the role of the last turn
FOLLOWS = {(START, 0), (START, 1), (0, 1), (1, 2), (2, 1)}
MERGE, RELABEL, INSERT = 1, 2, 3
NEVER = 10 ** 9


def _step(state: int, role: int) -> list[tuple[int, int | None]]:
    """For each new role of a turn: cost, and the role of an empty turn before it if one is needed."""
    ways = []
    for new in range(3):
        changed = RELABEL * (new != role)
        between = [x for x in range(3) if (state, x) in FOLLOWS and (x, new) in FOLLOWS]
        if state == new:
            ways.append((MERGE + changed, None))
        elif (state, new) in FOLLOWS:
            ways.append((changed, None))
        else:
            ways.append((INSERT + changed, between[0]) if between else (NEVER, None))
    return ways


STEPS = {(s, r): _step(s, r) for s in range(4) for r in range(-1, 3)}
ENDINGS = {0: (2 * INSERT, (1, 2)), 1: (INSERT, (2,)), 2: (0, ())}


def cheapest(roles: list[int], enter: int) -> tuple[list[int], list[list[int]]]:
    """Least cost of ending in each role after ``roles``, and for each turn the state it is best reached from."""
    costs, back = {enter: 0}, []
    for role in roles:
        new, came = [NEVER] * 3, [enter] * 3
        for state, cost in costs.items():
            for to, (more, _) in enumerate(STEPS[state, role]):
                if cost + more < new[to]:
                    new[to], came[to] = cost + more, state
        costs = dict(enumerate(new))
        back.append(came)
    return [costs[s] for s in range(3)], back


def _clean(text: str | None) -> str:
    return (text or "").replace("<|", "< |")


def render(turns: list[dict], roles: list[int], enter: int, leave: int, last: bool) -> dict:
    """The repaired turns of one part as text, with counts of what was changed."""
    _, back = cheapest(roles, enter)
    path = [leave]
    for came in reversed(back):
        path.append(came[path[-1]])
    path.reverse()
    out, made = [], {"merged": 0, "relabelled": 0, "inserted": 0}

    def begin(role, after):
        out.append(("<|end|>\n" if after != START else "") + f"<|{ROLES[role]}|>\n")

    for turn, role, state, new in zip(turns, roles, path, path[1:]):
        empty = STEPS[state, role][new][1]
        made["relabelled"] += new != role
        if empty is not None:
            begin(empty, state)
            made["inserted"] += 1
        if state == new:
            made["merged"] += 1
            out.append("\n")
        else:
            begin(new, state)
        out.append(_clean(turn["text"]))
    if last:
        for role in ENDINGS[leave][1]:
            begin(role, leave)
            made["inserted"] += 1
        out.append("<|end|>\n")
    return made | {"text": "".join(out)}


def _roles(turns: list[dict]) -> list[int]:
    return [ROLES.index(t["role"]) if t["role"] in ROLES else -1 for t in turns]


def _costs(batches):
    for batch in batches:
        table = [[c for enter in range(4) for c in cheapest(_roles(turns), enter)[0]]
                 for turns in batch["turns"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["part"], pa.array(table, pa.list_(pa.int64()))],
                                         ["conv_id", "part", "costs"])


def _joints(batches):
    """Choose the states in which the parts of each conversation meet."""
    for batch in batches:
        rows = []
        for conv_id, parts in zip(batch["conv_id"].to_pylist(), batch["parts"].to_pylist()):
            costs, back = {START: 0}, []
            for part in parts:
                table = np.array(part["costs"]).reshape(4, 3)
                best = [min((cost + int(table[s, to]), s) for s, cost in costs.items()) for to in range(3)]
                costs = {to: cost for to, (cost, _) in enumerate(best)}
                back.append([s for _, s in best])
            total, state = min((cost + ENDINGS[s][0], s) for s, cost in costs.items())
            for i in reversed(range(len(parts))):
                rows.append((conv_id, parts[i]["part"], back[i][state], state, i == len(parts) - 1, total))
                state = back[i][state]
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))),
                                             ["conv_id", "part", "enter", "leave", "last", "cost"])


def _render(batches):
    for batch in batches:
        rows = [{"conv_id": r["conv_id"], "part": r["part"], "cost": r["cost"]} | render(
            r["turns"], _roles(r["turns"]), r["enter"], r["leave"], r["last"]) for r in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("conv_id", pa.int64()), ("part", pa.int64()), ("cost", pa.int64()), ("merged", pa.int64()),
            ("relabelled", pa.int64()), ("inserted", pa.int64()), ("text", pa.string())]))


def format_chats(turns: DataFrame) -> DataFrame:
    """Per conversation part: conv_id, part, cost, merged, relabelled, inserted, text.

    ``turns`` has conv_id, turn, role and text. The texts of a conversation's
    parts, in order, make up its rendering; ``cost`` is that of the whole
    conversation. Exact copies of a turn count once; turns with equal numbers
    are ordered by role and text, null numbers come first. A null or unknown
    role takes whichever role is cheapest at the price of a relabel; a null
    text is an empty turn. A "<|" inside a turn becomes "< |", so that texts
    cannot pass for turn marks. Rows without conv_id are left out.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long"), "role", "text").where("conv_id is not null")
    parts = (turns.groupBy("conv_id", F.coalesce(F.floor(F.col("turn") / PART), F.lit(-1 << 62)).alias("part"))
             .agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns")))
    joints = (parts.mapInArrow(_costs, "conv_id long, part long, costs array<long>")
              .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "costs"))).alias("parts"))
              .mapInArrow(_joints, "conv_id long, part long, enter long, leave long, last boolean, cost long"))
    return (parts.join(joints, ["conv_id", "part"])
            .mapInArrow(_render, "conv_id long, part long, cost long, merged long, relabelled long, "
                                 "inserted long, text string"))


def formatted_conversations(spark, data_dir: str) -> DataFrame:
    """Every conversation with its turn order repaired at least cost, rendered as training text.

    One row holds the turns of up to 1,024 turn numbers, so that no row grows with its conversation. The texts of
    a conversation, joined in ascending order of ``part``, are its rendering; nearly all have one part.
    """
    return format_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
