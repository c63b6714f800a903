"""Conversation repair against a search over all repairs, on chat turns made up for the test."""

import hashlib
import heapq
import random

import pytest

from clickfold.llm.conversation_repair import WHITESPACE, repair, repaired_turns, reports

STATE_AFTER = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
ADDED = {0: 2, 1: 2, 2: 3, 3: 2}
EXTRA = "id int, part string, rows double, known int, score string"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        rest = text.strip(WHITESPACE)
        found.append("blank" if not rest else "duplicate" if (role, text) in seen else "" if rest[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, audit, repaired lines) by searching all repairs in order of cost, then audit."""
    found, done, heap = faults(rows), set(), [(0, "", 0, 0, ())]
    while True:
        cost, audit, i, state, lines = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(rows) and state in (0, 3):
            return cost, audit, lines
        name = "assistant" if state == 2 else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", i, ADDED[state], (*lines, f"{name}:")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state, lines))
            if found[i] in ("", "truncated"):
                more = 3 if found[i] else 0
                heapq.heappush(heap, (cost + more + 3, audit + "R", i + 1, ADDED[state], (*lines, f"{name}:{text}")))
                if (role[:1], state) in STATE_AFTER:
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, STATE_AFTER[role[:1], state], (*lines, f"{role}:{text}")))


def plain_report(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    found, turns, initials = faults(rows), [t for t, _, _ in rows if t is not None], [r[:1] for _, r, _ in rows]
    cost, audit, lines = cheapest(rows)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, found.count("blank"), found.count("duplicate"), found.count("truncated"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversations(seed, count):
    """Random conversations with every fault, nulls, ties in the turn and repeated rows."""
    pick = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "so", "", " \t\n", None, "Ünï 🙂.", "End. ", "a\x00."]
    return {i: [(pick.choice([None, *range(12)]), pick.choice(["user", "assistant", "system", "tool", None, ""]) if pick.random() < 0.3 else ("user", "assistant")[k % 2],
                 pick.choice(texts) if pick.random() < 0.4 else f"Text {pick.random()}.") for k in range(pick.choice([1, 2, 3, 5, 9, 30]))] for i in range(count)}


def table(spark, chats):
    rows = [(i, t, r, x, 1, "p", 0.5, 2, "y") for i, own in chats.items() for t, r, x in own]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, {EXTRA}")


@pytest.mark.parametrize("part_weight", [4_000_000, 20_000, 1])
def test_equals_search_over_all_repairs(spark, part_weight):
    """Also when conversations are cut into parts of a few rows, down to one."""
    chats = conversations(part_weight, 60)
    repaired = repair(table(spark, chats), part_weight=part_weight)
    assert {r.conv_id: tuple(r)[1:] for r in reports(repaired).collect()} == {i: plain_report(rows) for i, rows in chats.items()}


def test_turns_are_those_of_the_digest(spark):
    chats = conversations(7, 20)
    repaired = repair(table(spark, chats), part_weight=20_000)
    lines = {i: [] for i in chats}
    for turn in repaired_turns(repaired).orderBy("conv_id", "part", "place").collect():
        lines[turn.conv_id].append(f"{turn.role}:{turn.text}")
    assert {r.conv_id: r.repaired_sha256 for r in reports(repaired).collect()} == {
        i: hashlib.sha256("\n".join(own).encode()).hexdigest() for i, own in lines.items()}


def test_one_long_conversation_and_missing_rows(spark):
    chats = {1: [(t, ("user", "assistant")[t % 2], f"Turn {t}." if t % 50 else "") for t in range(3000)], None: [(1, "user", "No conversation.")], 2: [(5, "user", "x" * 300_000 + ".")]}
    found = {r.conv_id: r for r in reports(repair(table(spark, chats), part_weight=1_000_000)).collect()}
    assert set(found) == {1, 2}
    assert (found[1].blank, found[1].gaps, len(found[1].audit)) == (60, 0, 3000 + found[1].audit.count("I"))
    assert (found[2].cost, found[2].audit) == (3, "KI")
    assert reports(repair(table(spark, {}))).count() == 0
