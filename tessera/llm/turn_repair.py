"""Repair damaged conversations with the cheapest edits and say which edits were made.

A sound conversation may open with a system turn and then alternates user and
assistant, ending with the assistant. Every turn has one symbol: the initial
of its role and its fault. Equal neighbours collapse into runs, and dynamic
programming passes a run of any length in a few steps, through cached powers
of two of its min-plus transition. The same halves of runs spell out the edits.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import text_slices
from tessera.llm.tables import stored

BLANKS = " \t\n\x0b\f\r"
TURNS = 1024  # turn numbers whose symbols are put in order together
DELETE, INSERT, REROLE, CUT_SHORT = 3, 2, 2, 1  # costs
NEVER = 1 << 60
RUN = re.compile(r"(.)\1*")
# Symbols: s, u, a (the role's initial) or x (any other role) for a sound turn, the capital letter for one that is
# cut short, and 0 to 3 in the same order for one that has to go.
SYMBOLS = ("suax", "SUAX", "0123")
INITIALS = str.maketrans("SUAX0123", "suaxsuax")
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
REMEMBERED = 4096  # longest part of a run whose edits are kept for other conversations
# States: nothing written yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # where an inserted or re-roled turn leads
END = (0, 2 * INSERT, INSERT, 0)


def _edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of what can be done with a turn, by letter."""
    edits = [("D", DELETE, state)]
    for i, group in enumerate(SYMBOLS[:2]):
        if symbol in group:
            to = (SYSTEM, USER, ASSISTANT, None)[group.index(symbol)]
            if to == NEXT[state] or (state, to) == (START, SYSTEM):
                edits.append(("K", i * CUT_SHORT, to))
            edits.append(("R", REROLE + i * CUT_SHORT, NEXT[state]))
    return edits


@lru_cache(maxsize=None)
def _transition(symbol: str, power: int) -> tuple[tuple[int, ...], ...]:
    """Least cost from each state to each other over 2^power turns with ``symbol``."""
    if power:
        half = _transition(symbol, power - 1)
        return tuple(tuple(min(half[a][b] + half[b][c] for b in range(4)) for c in range(4)) for a in range(4))
    table = []
    for start in range(4):
        row, state, cost = [NEVER] * 4, start, 0
        for _ in range(4):  # more insertions than these only go round in circles
            for _, more, to in _edits(symbol, state):
                row[to] = min(row[to], cost + more)
            state, cost = NEXT[state], cost + INSERT
        table.append(tuple(row))
    return tuple(table)


def _before(symbol: str, length: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost to the end from each state before a run, given the costs after it."""
    for power in range(length.bit_length()):
        if length >> power & 1:
            table = _transition(symbol, power)
            after = tuple(min(table[a][b] + after[b] for b in range(4)) for a in range(4))
    return after


@lru_cache(maxsize=1 << 16)
def _choices(symbol: str, length: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The first of the cheapest edit strings for a run entered in ``state``, and the state it leads to."""
    if length > 1:
        half = 1 << (length - 1).bit_length() - 1
        first, state = choices(symbol, length - half, _before(symbol, half, after), state)
        second, state = choices(symbol, half, after, state)
        return first + second, state
    best, letters = _before(symbol, 1, after), ""
    while True:
        ways = [*_edits(symbol, state), ("I", INSERT, None)]
        for letter, cost, to in sorted(ways):
            if letter == "I" and INSERT + best[NEXT[state]] == best[state]:
                letters, state = letters + "I", NEXT[state]
                break
            if letter != "I" and cost + after[to] == best[state]:
                return letters + letter, to


def choices(symbol: str, length: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """As ``_choices``; only differences between the costs matter, which lets the parts of long runs share results."""
    least = min(after)
    solve = _choices if length <= REMEMBERED else _choices.__wrapped__
    return solve(symbol, length, tuple(cost - least for cost in after), state)


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Least cost of repairing a conversation, and its edits in order: Delete, Insert, Keep or Rerole.

    Of equally cheap strings the first in ASCII order is taken.
    """
    runs = [(m[1], len(m[0])) for m in RUN.finditer(symbols)]
    afters = [END]
    for symbol, length in reversed(runs):
        afters.append(_before(symbol, length, afters[-1]))
    cost, audit, state = afters.pop()[START], [], START
    for symbol, length in runs:
        letters, state = choices(symbol, length, afters.pop(), state)
        audit.append(letters)
    return cost, "".join(audit) + "I" * (END[state] // INSERT)


def _report(symbols: str) -> tuple[int, int, str]:
    """Neighbours whose roles don't follow each other, least cost, and edits."""
    initials = symbols.translate(INITIALS)
    return sum(pair not in LEGAL for pair in zip(initials, initials[1:])), *cheapest_edits(symbols)


_known_report = lru_cache(maxsize=1 << 14)(_report)


def _solve(batches):
    for batch in batches:
        solved = [(_known_report if len(s) < 64 else _report)(s) for s in batch["symbols"].to_pylist()]
        illegal, cost, audit = zip(*solved) if solved else ((), (), ())
        names = [name for name in batch.schema.names if name != "symbols"]
        yield pa.RecordBatch.from_arrays(
            [*(batch[name] for name in names), pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()),
             pa.array(audit, pa.string())], [*names, "illegal", "cost", "audit"])


def _placed(turns: DataFrame) -> DataFrame:
    """Turns with ``place``, by which they are sorted within their conversation."""
    return (turns.where("conv_id is not null")
            .select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                    F.coalesce("text", F.lit(" ")).alias("text"))
            .select("conv_id", "role", "text", F.struct(
                "turn", "role", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")).alias("place")))


def repair_plans(turns: DataFrame) -> DataFrame:
    """Per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost and ``audit``, its edits.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are taken by number, null first, then by role and text hash. The
    first fault of a turn counts: blank (only white space), duplicate (role
    and text seen earlier in the conversation), truncated (the text does not
    end with ., ! or ?). ``gaps`` counts missing turn numbers, ``illegal``
    neighbours whose roles do not follow each other. A null role or text
    counts as one space; rows without conv_id are left out.

    Texts stay where they are: only their hashes and faults are shuffled, and
    equal turns travel as one row with a count.
    """
    body = F.rtrim("text", F.lit(BLANKS))
    kinds = (_placed(turns)
             .select("conv_id", "place", (body == "").alias("blank"), F.right(body, F.lit(1)).isin(*".!?").alias("ended"))
             .groupBy("conv_id", "place", "blank", "ended").agg(F.count("*").alias("n")))
    first = (kinds.groupBy("conv_id", "place.role", "place.a", "place.b").agg(F.min("place").alias("place"))
             .select("conv_id", "place", F.lit(1).alias("fresh")))
    initial = F.substring("place.role", 1, 1)
    role = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    sound = F.when(F.col("fresh") == 0, F.lit("")).otherwise(
        F.substring(F.when(F.col("ended"), SYMBOLS[0]).otherwise(SYMBOLS[1]), role, F.lit(1)))
    kinds = (kinds.join(first, ["conv_id", "place"], "left")
             .withColumn("fresh", F.when(F.col("blank"), 0).otherwise(F.coalesce("fresh", F.lit(0))))
             .withColumn("symbols", F.concat(sound, F.repeat(F.substring(F.lit(SYMBOLS[2]), role, F.lit(1)),
                                                             (F.col("n") - F.col("fresh")).cast("int")))))

    def in_order(key):
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(key, "symbols"))), lambda s: s["symbols"]), "")

    blocks = kinds.groupBy("conv_id", F.floor(F.col("place.turn") / TURNS).alias("block")).agg(
        in_order("place").alias("symbols"), F.min("place.turn").alias("low"), F.max("place.turn").alias("high"),
        F.size(F.collect_set("place.turn")).alias("turns"), F.sum(F.when(F.col("blank"), F.col("n"))).alias("blank"),
        F.sum(F.when(~F.col("blank"), F.col("n") - F.col("fresh"))).alias("duplicate"),
        F.sum(F.when(~F.col("ended"), F.col("fresh"))).alias("truncated"))
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    whole = blocks.groupBy("conv_id").agg(
        in_order("block").alias("symbols"), count("blank"), count("duplicate"), count("truncated"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"))
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    return whole.select("conv_id", "gaps", "blank", "duplicate", "truncated", "symbols").mapInArrow(
        _solve, f"conv_id {conv_id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                "audit string")


def _write(batches):
    """Follow each conversation's edits, which stand before its turns, and write what they leave."""
    conv_id, edits, state, position = None, iter(""), START, 0
    rows = []

    def put(role, text, to):
        nonlocal state, position
        rows.append((conv_id, position, role, text))
        state, position = to, position + 1

    def insert(text=""):
        put("assistant" if NEXT[state] == ASSISTANT else "user", text, NEXT[state])

    def written():
        columns = zip(*rows) if rows else ((),) * 4
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
            ids, pa.int64(), pa.string(), pa.string()))], ["conv_id", "position", "role", "text"])
        rows.clear()
        return batch

    ids = None
    for batch in text_slices(batches):
        ids = batch["conv_id"].type
        for key, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                for _ in edits:  # what is left of a conversation after its last turn are insertions
                    insert()
                conv_id, edits, state, position = key, iter(audit), START, 0
                continue
            while (edit := next(edits)) == "I":
                insert()
            if edit == "K":
                put(role, text, (SYSTEM, USER, ASSISTANT)["sua".index(role[0])])
            elif edit == "R":
                insert(text)
        yield written()
    if ids is not None:
        for _ in edits:
            insert()
        yield written()


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns of the repaired conversations: conv_id, position (from 0), role, text.

    ``plans`` is what ``repair_plans`` says about ``turns``. The turns of a
    conversation stand in one partition, in order, and stream through it.
    """
    placed = _placed(turns)
    heads = plans.select("conv_id", "audit")
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    return (heads.unionByName(placed, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", "place").select("conv_id", "audit", "role", "text")
            .mapInArrow(_write, f"conv_id {conv_id}, position long, role string, text string"))


def _digest(batches):
    conv_id, digest, ids = None, None, None
    for batch in batches:
        ids, done = batch["conv_id"].type, []
        for key, position, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "position", "role", "text"))):
            if position == 0:
                if digest:
                    done.append((conv_id, digest.hexdigest()))
                conv_id, digest = key, hashlib.sha256()
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], ids), pa.array([d for _, d in done], pa.string())],
                                         ["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv_id], ids), pa.array([digest.hexdigest()])],
                                         ["conv_id", "repaired_sha256"])


def repair_summary(turns: DataFrame) -> DataFrame:
    """``repair_plans`` with ``repaired_sha256``, the digest of each repaired conversation.

    It covers the lines ``role:text`` joined by line feeds. A digest depends on
    all bytes in order, so each conversation streams through one task, a few
    turns at a time.
    """
    plans = stored(repair_plans(turns))
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    digests = repaired_turns(turns, plans).mapInArrow(_digest, f"conv_id {conv_id}, repaired_sha256 string")
    return plans.join(digests, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
