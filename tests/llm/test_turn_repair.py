"""Conversation repair against plain searches. All turns are made up for the test."""

import hashlib
import heapq
import itertools
import random
import re

from tessera.llm.turn_repair import cheapest_edits, repair_plans, repair_summary, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")


def best_by_search(symbols):
    """Cheapest edits by uniform-cost search over (turns used, roles written), strings in ASCII order."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        state = (at, "" if not roles else "s" if roles == "s" else roles[-1])
        if at == len(symbols) and SOUND.fullmatch(roles):
            return cost, audit
        if (cost, audit, state) in seen or len(roles) > 2 * len(symbols) + 2:
            continue
        seen.add((cost, audit, state))
        steps = [("I", 2, 0, r) for r in "ua"]
        if at < len(symbols):
            one = symbols[at]
            steps.append(("D", 3, 1, ""))
            if not one.isdigit():
                late = one.isupper()
                steps += [("K", late, 1, one.lower())] + [("R", 2 + late, 1, r) for r in "ua"]
        for letter, more, used, role in steps:
            after = roles + role
            if re.fullmatch(r"s?(ua)*u?", after):
                heapq.heappush(queue, (cost + more, audit + letter, at + used, after))


def test_edits_equal_a_plain_search():
    cases = ["".join(p) for n in range(4) for p in itertools.product("suaxSUA2", repeat=n)]
    draw = random.Random(3)
    cases += ["".join(draw.choice("suaUAx1") * draw.randint(1, 3) for _ in range(3)) for _ in range(60)]
    for symbols in cases:
        assert cheapest_edits(symbols) == best_by_search(symbols), symbols


def test_long_runs():
    assert cheapest_edits("u" * 100_000) == (100_000, "KR" * 50_000)  # every second turn becomes an answer
    assert cheapest_edits("s" + "1" * 70_001) == (3 * 70_002, "D" * 70_002)


def expected(turns):
    """Faults, edits and digest of one conversation, read turn by turn in the order of ``turns``."""
    seen, symbols, counts, initials = set(), "", [0, 0, 0], ""
    for _, role, text in turns:
        body = text.rstrip(" \t\n\x0b\f\r")
        fault = 0 if not body else 1 if (role, text) in seen else 2 if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        initials += initial
        symbols += "0" if fault in (0, 1) else initial.upper() if fault == 2 else initial
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits(symbols)
    lines, left, last = [], iter(turns), ""
    for letter in audit:
        other = "assistant" if last == "u" else "user"
        _, role, text = next(left) if letter != "I" else (None, other, "")
        if letter != "D":
            role = other if letter == "R" else role
            lines.append(f"{role}:{text}")
            last = role[0]
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Hello.")],
    2: [(None, "user", "a."), (3, "user", "a."), (3, "user", "a."), (7, "assistant", " \n")],
    3: [(5, "tool", "42"), (6, "assistant", "It is 42 "), (9, "user", "Why\nso")],
    4: [(0, "assistant", ""), (1, "user", "\t")],
    5: [(None, " ", " "), (None, "user", "?")],
    6: [(i, ("user", "assistant")[i % 3 == 1], f"{i}." if i % 7 else "same!") for i in range(-3, 3000)],
}


def test_summary_equals_reading_turn_by_turn(spark):
    rows = [(c, turn, role if role != " " else None, text if text != " " else None, "x")
            for c, turns in CHATS.items() for turn, role, text in turns] + [(None, 1, "user", "lost.", "x")]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(5)
    got = {r.conv_id: tuple(r)[1:] for r in repair_summary(turns).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256").collect()}
    assert got == {c: expected(turns) for c, turns in CHATS.items()}


def test_repaired_conversations_are_sound(spark):
    turns = spark.createDataFrame([(c, *t) for c, chat in CHATS.items() for t in chat],
                                  "conv_id long, turn int, role string, text string")
    rows = repaired_turns(turns, repair_plans(turns)).orderBy("conv_id", "position").collect()
    for _, chat in itertools.groupby(rows, lambda r: r.conv_id):
        chat = list(chat)
        assert [r.position for r in chat] == list(range(len(chat)))
        assert SOUND.fullmatch("".join(r.role[0] for r in chat))


def test_no_turns(spark):
    assert repair_summary(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
