"""Finds the faults of conversations and repairs their structure at the least cost.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in pairs. Each row is kept, deleted or given another role,
and empty turns may be inserted. The edits' initials in order are the audit.
The repair has the lowest cost; of equally cheap ones it has the least audit.

Positions between rows and the four states of a conversation
(empty, or after a system, user or assistant turn) form a graph whose arcs are edits. Costs to the end are computed first. What
remains is a graph of optimal arcs. Its nodes are ranked by the least audit
of length 1, 2, 4 and so on that starts there: a node's rank at twice the
length comes from its own rank and that of the node which it reaches. The
same pointers, doubled each time, then give all nodes of a path at once.

Rows are sorted over the cluster and cut into parts of bounded size, so a
conversation may be spread over many tasks. Parts of the same conversation
pass on only their costs and the state between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.llm.common import stored
from clickfold.session import ship_library

#: The state after a user or assistant turn is added, whichever fits. The fitting role leads to it.
ADDED = np.array([2, 2, 3, 2])
#: The state after a kept row, by the row's role initial (s, u, a, other) and the state before; -1 where it doesn't fit.
KEPT = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1, -1, -1, -1]])
#: Cost to end a conversation in each state, by inserts.
ENDING = [0, 6, 3, 0]
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = np.frombuffer(b"DIKR", np.uint8)
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
NEVER = 1 << 50
#: Whether a row may follow another, by their role initials.
FOLLOWS = np.array([[False, True, False, False], [False, False, True, False], [False, True, False, False], [False] * 4])

#: What a conversation's only part knows of others, as SQL.
NONE_KNOWN = "cast(array() as array<struct<hash: bigint, other_hash: bigint>>)"
NOTHING_FOLLOWS = f"cast(array({', '.join(map(str, ENDING))}) as array<bigint>)"

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
WHITESPACE = " \t\n\x0b\x0c\r"

#: A part ends when its rows' bytes, with ``ROW_WEIGHT`` added for each, exceed this.
PART_WEIGHT = 4_000_000
ROW_WEIGHT = 4_000

#: What is known of a row: its fault, duplicates aside, and hashes of its role and text.
ROW = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.int32()), ("hash", pa.int64()), ("other_hash", pa.int64())])
FIGURES = ["turns", "blank", "duplicate", "truncated", "illegal", "cost"]
#: Columns of a solved part. ``exits`` holds the state at its end by the state before it.
SOLVED = {"first_turn": "bigint", "last_turn": "bigint", **dict.fromkeys(FIGURES, "bigint"), "first_role": "int", "last_role": "int",
          "exits": "array<int>", "audit": "string", "repaired": "array<struct<role: string, text: string>>"}
REPORT = {"gaps": pa.int64(), **dict.fromkeys(FIGURES[1:], pa.int64()), "audit": pa.string(), "repaired_sha256": pa.string()}


# ---- cutting sorted rows into parts -------------------------------------------------------------


def cut(batches: Iterator[pa.RecordBatch], part_weight: int) -> Iterator[pa.RecordBatch]:
    """Parts (id, part, whole, rows) of a sorted partition. A part is whole if it surely is its conversation's only one."""
    part, held, begun = TaskContext.get().partitionId() << 32, None, True
    for batch in chain(batches, [None]):
        if batch is not None and not batch.num_rows:
            continue
        if batch is None and held is None:
            return
        rows = held if batch is None else batch if held is None else pa.concat_batches([held, batch])
        ids, size = rows.column(0), rows.num_rows
        new = np.concatenate([[True], pc.not_equal(ids.slice(1), ids.slice(0, size - 1)).to_numpy(zero_copy_only=False)])
        weight = np.cumsum(pc.binary_length(rows.column(3)).to_numpy().astype(np.int64) + ROW_WEIGHT)
        before = np.concatenate([[0], weight[:-1]])
        piece = (before - before[new][np.cumsum(new) - 1]) // part_weight
        starts = np.flatnonzero(new | (np.diff(piece, prepend=0) != 0))
        if batch is None:
            starts = np.append(starts, size)  # nothing follows, but the next partition may hold more of the last one
        alone = new[starts[:-1]] & np.append(new, False)[starts[1:]]
        alone[:1] &= not begun
        if len(starts) > 1:
            values = pa.StructArray.from_arrays(rows.columns[1:], fields=list(ROW))
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(starts[:-1])), pa.array(part + np.arange(len(alone))), pa.array(alone),
                pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), values)], names=["id", "part", "whole", "rows"])
        part += len(alone)
        if batch is not None:
            begun = begun and len(starts) == 1 or not new[starts[-1]]
            held = rows.slice(starts[-1])


# ---- solving parts ------------------------------------------------------------------------------


class Parts:
    """The rows of several parts as flat arrays."""

    def __init__(self, lists: pa.ListArray, known: pa.ListArray):
        self.sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
        self.part = np.repeat(np.arange(len(lists)), self.sizes)
        rows = lists.flatten()
        self.turn, self.role, self.text = rows.field("turn"), rows.field("role"), rows.field("text")
        initial = pc.index_in(pc.utf8_slice_codeunits(self.role, 0, 1), pa.array(["s", "u", "a"]))
        self.initial = pc.fill_null(initial, 3).to_numpy().astype(np.int64)
        self.fault = rows.field("fault").to_numpy().astype(np.int64)
        # A row is a duplicate if its hashes occurred before in its part, or in an earlier part.
        seen = known.flatten()
        columns = [np.concatenate([np.repeat(np.arange(len(known)), pc.fill_null(pc.list_value_length(known), 0).to_numpy()), self.part])]
        columns += [np.concatenate([seen.field(name).to_numpy(), rows.field(name).to_numpy()]) for name in ("hash", "other_hash")]
        order = np.lexsort((np.arange(len(columns[0])), *columns))
        repeated = np.zeros(len(order), bool)
        if len(order):
            repeated[order[1:]] = np.all([column[order[1:]] == column[order[:-1]] for column in columns], axis=0)
        self.fault[(self.fault != BLANK) & repeated[len(seen):]] = DUPLICATE


def costs_to_end(sizes: np.ndarray, initial: np.ndarray, fault: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least cost from each position and state to the end of its part; a part of n rows has n + 1 positions.

    All parts step back from their ends together; the longest come first.
    """
    last = np.cumsum(sizes + 1) - 1
    cost = np.empty((last[-1] + 1, 4), np.int64)
    cost[last] = ends
    longest = np.argsort(-sizes, kind="stable")
    for step in range(1, sizes.max() + 1):
        active = longest[:np.searchsorted(-sizes[longest], -step, side="right")]
        here = last[active] - step
        row = here - active  # earlier parts have one position more than rows
        after = cost[here + 1]
        must_go = np.isin(fault[row], (BLANK, DUPLICATE))[:, None]
        extra = np.where(fault[row] == TRUNCATED, TRUNCATED_COST, 0)[:, None]
        to = KEPT[initial[row]]
        kept = np.where(must_go | (to < 0), NEVER, np.take_along_axis(after, np.maximum(to, 0), 1) + extra)
        changed = np.where(must_go, NEVER, after[:, ADDED] + extra + REROLE_COST)
        best = np.minimum(np.minimum(kept, changed), after + DELETE_COST)
        best = np.minimum(best, best[:, ADDED] + INSERT_COST)
        cost[here] = np.minimum(best, best[:, ADDED] + INSERT_COST)
    return cost


def optimal_arcs(sizes: np.ndarray, initial: np.ndarray, fault: np.ndarray, cost: np.ndarray, final: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(letter, target) of the first optimal edit at each node (position * 4 + state); letter -1 where a path ends.

    From a node no two edits have the same letter, so the least letter leads
    on to the least audit, and equal audits from a node reach the same node.
    """
    positions = len(cost)
    last = np.cumsum(sizes + 1) - 1
    inner = np.ones(positions, bool)
    inner[last] = False
    row_cost, row_to = np.full((4, positions, 4), NEVER), np.zeros((4, positions, 4), np.int64)
    at = np.flatnonzero(inner)
    after, to = cost[at + 1], KEPT[initial]
    must_go = np.isin(fault, (BLANK, DUPLICATE))[:, None]
    extra = np.where(fault == TRUNCATED, TRUNCATED_COST, 0)[:, None]
    next_node = (at + 1)[:, None] * 4
    row_cost[DELETE, at], row_to[DELETE, at] = after + DELETE_COST, next_node + np.arange(4)
    row_cost[KEEP, at] = np.where(must_go | (to < 0), NEVER, np.take_along_axis(after, np.maximum(to, 0), 1) + extra)
    row_to[KEEP, at] = next_node + to
    row_cost[REROLE, at], row_to[REROLE, at] = np.where(must_go, NEVER, after[:, ADDED] + extra + REROLE_COST), next_node + ADDED
    may_insert = inner.copy()
    may_insert[last[final]] = True  # elsewhere the next part inserts at the shared position
    row_cost[INSERT] = np.where(may_insert[:, None], cost[:, ADDED] + INSERT_COST, NEVER)
    row_to[INSERT] = np.arange(positions)[:, None] * 4 + ADDED
    optimal = row_cost == cost
    letter = np.where(optimal.any(axis=0), optimal.argmax(axis=0), -1)
    target = np.take_along_axis(row_to, np.maximum(letter, 0)[None], 0)[0]
    nodes = np.arange(positions * 4)
    return letter.ravel(), np.where(letter.ravel() < 0, nodes, target.ravel())


def ranked_paths(letter: np.ndarray, target: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the path from each start, and each start's rank by its audit; equal audits have equal ranks.

    A path's row is filled up with its last node.
    """
    rank, jumps = letter + 1, [target]
    while True:
        reached = jumps[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[reached], return_inverse=True)[1]
        if (letter[reached[starts]] < 0).all():
            break
        jumps.append(reached[reached])
    paths = starts[:, None]
    for jump in reversed(jumps):
        paths = np.stack([paths, jump[paths]], axis=2).reshape(len(starts), -1)
    return paths, rank[starts]


def least_audits(parts: Parts, own: np.ndarray, ends: np.ndarray, final: np.ndarray, entry: np.ndarray) -> dict[str, np.ndarray]:
    """Solve the parts numbered ``own``, which are of similar length: per part its path's rows, states and letters, its cost, exits and audit."""
    sizes, number = parts.sizes[own], np.arange(len(own))
    first = np.cumsum(parts.sizes) - parts.sizes
    rows = np.arange(sizes.sum()) + np.repeat(first[own] - np.cumsum(sizes) + sizes, sizes)
    initial, fault = parts.initial[rows], parts.fault[rows]
    cost = costs_to_end(sizes, initial, fault, ends[own])
    letter, target = optimal_arcs(sizes, initial, fault, cost, final[own])
    position = np.cumsum(sizes + 1) - sizes - 1
    paths, ranks = ranked_paths(letter, target, (position[:, None] * 4 + np.arange(4)).ravel())
    exits = (paths[:, -1] % 4).reshape(-1, 4)
    chosen = number * 4 + entry[own]
    paths, letters = paths[chosen], letter[paths[chosen]]
    _, sample, same = np.unique(ranks[chosen], return_index=True, return_inverse=True)
    spelled = [LETTERS[row[row >= 0]].tobytes().decode() for row in letters[sample]]  # each distinct audit once
    return {"row": rows[np.minimum(paths // 4 - number[:, None], len(rows) - 1)], "state": paths % 4, "letters": letters, "exits": exits,
            "cost": cost[position, entry[own]] - ends[own, exits[number, entry[own]]], "audit": np.array(spelled, object)[same]}


def equal_lists(values: np.ndarray, value_type: pa.DataType) -> pa.ListArray:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(values.ravel(), value_type))


def length_classes(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Numbers of the parts in groups whose longest has at most twice the rows of the shortest."""
    classes = np.frexp(sizes)[1]
    for one in np.unique(classes):
        yield np.flatnonzero(classes == one)


def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, costs, audit and repaired turns of each part.

    Columns in: id, part, rows, known (hashes from earlier parts), ends (cost
    onward from each state at the part's end), final, entry (the state before the part).
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = batch.num_rows
        parts = Parts(batch.column(2), batch.column(3))
        ends = batch.column(4).flatten().to_numpy().reshape(size, 4)
        final, entry = batch.column(5).to_numpy(zero_copy_only=False), batch.column(6).to_numpy().astype(np.int64)
        cost, exits, audit = np.zeros(size, np.int64), np.zeros((size, 4), np.int32), np.empty(size, object)
        part, row, role = [], [], []  # of each repaired turn: its part, its row or -1, its new role or -1
        for own in length_classes(parts.sizes):
            found = least_audits(parts, own, ends, final, entry)
            cost[own], exits[own], audit[own] = found["cost"], found["exits"], found["audit"]
            letters, stays = found["letters"], found["letters"] >= INSERT
            part.append(np.broadcast_to(own[:, None], letters.shape)[stays])
            row.append(np.where(letters == INSERT, -1, found["row"])[stays])
            role.append(np.where(letters == KEEP, -1, np.where(found["state"] == 2, 1, 0))[stays])
        part, row, role = map(np.concatenate, (part, row, role))
        order = np.argsort(part, kind="stable")
        row, role, rows = row[order], role[order], len(parts.role)
        roles = pa.concat_arrays([parts.role, pa.array(["user", "assistant"])]).take(pa.array(np.where(role < 0, row, rows + role)))
        texts = pa.concat_arrays([parts.text, pa.array([""])]).take(pa.array(np.where(row < 0, rows, row)))
        offsets = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=size))]).astype(np.int32)

        first = np.cumsum(parts.sizes) - parts.sizes
        last = first + parts.sizes - 1
        within = parts.part[1:] == parts.part[:-1]
        turn, known = pc.fill_null(parts.turn, 0).to_numpy(), pc.is_valid(parts.turn).to_numpy(zero_copy_only=False)
        new_turn = known.copy()
        new_turn[1:] &= ~(within & known[:-1] & (turn[1:] == turn[:-1]))
        some = known[last]  # rows without a turn come first
        first_known = np.minimum(first + np.bincount(parts.part[~known], minlength=size), last)
        illegal = np.append(False, within & ~FOLLOWS[parts.initial[:-1], parts.initial[1:]])
        count = lambda flags: pa.array(np.bincount(parts.part[flags], minlength=size))
        columns = {
            "first_turn": pa.array(turn[first_known], mask=~some), "last_turn": pa.array(turn[last], mask=~some), "turns": count(new_turn),
            "blank": count(parts.fault == BLANK), "duplicate": count(parts.fault == DUPLICATE), "truncated": count(parts.fault == TRUNCATED),
            "illegal": count(illegal), "cost": pa.array(cost), "first_role": pa.array(parts.initial[first].astype(np.int32)),
            "last_role": pa.array(parts.initial[last].astype(np.int32)), "exits": equal_lists(exits, pa.int32()), "audit": pa.array(audit.tolist(), pa.string()),
            "repaired": pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([roles, texts], names=["role", "text"]))}
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *[columns[name] for name in SOLVED]], names=["id", "part", *SOLVED])


# ---- conversations of several parts -------------------------------------------------------------


def costs_by_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part's cost from every entry state to every end state, as 16 numbers. Columns in: id, part, rows, known."""
    for batch in batches:
        if not batch.num_rows:
            continue
        parts, size = Parts(batch.column(2), batch.column(3)), batch.num_rows
        tables, position = np.empty((size, 4, 4), np.int64), np.cumsum(parts.sizes + 1) - parts.sizes - 1
        for end in range(4):
            only = np.full((size, 4), NEVER)
            only[:, end] = 0
            tables[:, :, end] = costs_to_end(parts.sizes, parts.initial, parts.fault, only)[position]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), equal_lists(tables.reshape(size, 16), pa.int64())], names=["id", "part", "costs"])


def along(step: Callable, start, names: list[str], value_type: pa.DataType) -> Callable:
    """A function for mapInArrow that walks sorted parts (id, part, values) and carries a state within each conversation.

    ``step`` takes the carried state and a part's values, and returns what to
    report for the part and the state for the next one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, start
        for batch in batches:
            found = []
            for conversation, values in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if conversation != current:
                    current, state = conversation, start
                report, state = step(state, values)
                found.append(report)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, value_type)], names=names)

    return run


def onward(after: list[int] | None, costs: list[int]) -> tuple[list[int] | None, list[int]]:
    """Parts from last to first: the cost onward from a part's end, null for the last part."""
    ends = after or ENDING
    return after, [min(costs[4 * entry + end] + ends[end] for end in range(4)) for entry in range(4)]


def forward(state: int, exits: list[int]) -> tuple[int, int]:
    """Parts from first to last: the state before a part."""
    return state, exits[state]


def in_context(parts: DataFrame) -> DataFrame:
    """Parts of longer conversations with what ``solve`` must know of the other parts."""
    typed = lambda columns: f"id {parts.schema['id'].dataType.simpleString()}, part bigint, {columns}"
    hashes = parts.select("id", "part", F.explode("rows").alias("row")).select("id", "part", "row.hash", "row.other_hash").distinct()
    firsts = hashes.groupBy("id", "hash", "other_hash").agg(F.min("part").alias("first"))
    known = hashes.join(firsts, ["id", "hash", "other_hash"]).where("first < part").groupBy("id", "part").agg(
        F.collect_list(F.struct("hash", "other_hash")).alias("known"))
    rows = stored(parts.join(known, ["id", "part"], "left").withColumn("known", F.coalesce("known", F.expr(NONE_KNOWN))), "conversation-parts")

    costs = rows.select("id", "part", "rows", "known").mapInArrow(costs_by_end, typed("costs array<bigint>"))
    backward = costs.repartition("id").sortWithinPartitions("id", F.desc("part"))
    ends = backward.mapInArrow(along(onward, None, ["id", "part", "ends"], pa.list_(pa.int64())), typed("ends array<bigint>"))
    rows = rows.join(ends, ["id", "part"]).withColumn("final", F.col("ends").isNull()).withColumn("ends", F.coalesce("ends", F.expr(NOTHING_FOLLOWS)))
    rows = stored(rows, "conversation-parts")

    exits = solved(rows.withColumn("entry", F.lit(0))).select("id", "part", "exits").repartition("id").sortWithinPartitions("id", "part")
    return rows.join(exits.mapInArrow(along(forward, 0, ["id", "part", "entry"], pa.int32()), typed("entry int")), ["id", "part"])


def solved(parts: DataFrame) -> DataFrame:
    columns = ", ".join(f"{name} {kind}" for name, kind in SOLVED.items())
    return parts.select("id", "part", "rows", "known", "ends", "final", "entry").mapInArrow(
        solve, f"id {parts.schema['id'].dataType.simpleString()}, part bigint, {columns}")


class Report:
    """A conversation's report, from its parts in order. Texts are hashed as they pass."""

    def __init__(self, part: dict):
        self.part, self.audits, self.hash, self.empty = part, [part["audit"]], hashlib.sha256(), True

    def add(self, part: dict) -> None:
        whole = self.part
        for name in FIGURES:
            whole[name] += part[name]
        whole["illegal"] += int(not FOLLOWS[whole["last_role"], part["first_role"]])
        if part["last_turn"] is not None:
            whole["turns"] -= whole["last_turn"] == part["first_turn"]
            whole["last_turn"] = part["last_turn"]
            if whole["first_turn"] is None:
                whole["first_turn"] = part["first_turn"]
        whole["last_role"] = part["last_role"]
        self.audits.append(part["audit"])

    def write(self, lines: list[str]) -> None:
        if lines:
            self.hash.update(("" if self.empty else "\n").encode() + "\n".join(lines).encode())
            self.empty = False

    def row(self) -> dict:
        whole = self.part
        gaps = 0 if whole["last_turn"] is None else whole["last_turn"] - whole["first_turn"] + 1 - whole["turns"]
        return {**whole, "gaps": gaps, "audit": "".join(self.audits), "repaired_sha256": self.hash.hexdigest()}


def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation of solved parts that are sorted by conversation and part."""
    current, schema = None, None
    for batch in batches:
        schema, done = pa.schema([("id", batch.schema.field("id").type), *REPORT.items()]), []
        turns = batch.column(batch.schema.get_field_index("repaired"))
        lines = pc.binary_join_element_wise(turns.flatten().field("role"), turns.flatten().field("text"), ":").to_pylist()
        at = 0
        for part, size in zip(batch.drop_columns(["repaired", "exits"]).to_pylist(), pc.list_value_length(turns).to_pylist()):
            if current and current.part["id"] == part["id"]:
                current.add(part)
            else:
                done += [current.row()] if current else []
                current = Report(part)
            current.write(lines[at:at + size])
            at += size
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if current:
        yield pa.RecordBatch.from_pylist([current.row()], schema=schema)


# ---- the operator -------------------------------------------------------------------------------


class Repaired(NamedTuple):
    """Solved conversations: those of one part, and the parts of the others."""

    whole: DataFrame
    parts: DataFrame
    id_column: str


def repair(rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
           part_weight: int = PART_WEIGHT) -> Repaired:
    """Repair all conversations. ``reports`` and ``repaired_turns`` give the results.

    A conversation's rows go by turn (nulls first), then role, then text.
    Null roles and texts count as one space. Rows without a conversation id
    take no part. An empty table gives empty results. Other columns are ignored.

    Each row has at most one fault. It is blank without a character besides
    white space, a duplicate if its role and text occurred before in the
    conversation, and truncated if its last such character isn't one of
    ``.!?``. Blank rows and duplicates must go.

    ``part_weight`` bounds the parts in which rows are solved, in bytes with
    ``ROW_WEIGHT`` more for each row; results don't depend on it.
    """
    ship_library(rows.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(" "))
    source = rows.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(turn_column).cast("bigint").alias("turn"), F.coalesce(F.col(role_column), F.lit(" ")).alias("role"), text.alias("text"))
    end = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    source = source.withColumns({
        "fault": F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED),
        "hash": F.xxhash64("role", "text"), "other_hash": F.xxhash64("text", "role")})
    # The beginning of a text is enough to divide the rows of one turn among tasks.
    ordered = source.repartitionByRange("id", "turn", "role", F.substring("text", 1, 100)).sortWithinPartitions("id", "turn", "role", "text")
    fields = ", ".join(f"{field.name}: {'string' if field.type == pa.string() else 'int' if field.type == pa.int32() else 'bigint'}" for field in ROW)
    id_type = source.schema["id"].dataType.simpleString()
    parts = stored(ordered.mapInArrow(lambda batches: cut(batches, part_weight), f"id {id_type}, part bigint, whole boolean, rows array<struct<{fields}>>"), "conversation-parts")
    alone = parts.where("whole").select("id", "part", "rows", F.expr(NONE_KNOWN).alias("known"), F.expr(NOTHING_FOLLOWS).alias("ends"),
                                        F.lit(True).alias("final"), F.lit(0).alias("entry"))
    return Repaired(solved(alone), solved(in_context(parts.where("not whole").drop("whole"))), id_column)


def reports(repaired: Repaired) -> DataFrame:
    """One row per conversation with its faults, the repair's cost and audit, and the SHA-256 of the repaired text.

    * gaps: turn numbers missing between the first and the last
    * blank, duplicate, truncated: rows with that fault
    * illegal: neighbouring rows whose roles can't follow one another
    * repaired_sha256: of the repaired turns as ``role:text``, one a line
    """
    columns = ", ".join(f"{name} {'string' if kind == pa.string() else 'bigint'}" for name, kind in REPORT.items())
    schema = f"id {repaired.whole.schema['id'].dataType.simpleString()}, {columns}"
    in_order = repaired.parts.repartition("id").sortWithinPartitions("id", "part")
    return repaired.whole.mapInArrow(report, schema).unionAll(in_order.mapInArrow(report, schema)).withColumnRenamed("id", repaired.id_column)


def repaired_turns(repaired: Repaired) -> DataFrame:
    """The turns of the repaired conversations: id, part, place, role and text, in the order of part and place."""
    turns = repaired.whole.select("id", "part", F.posexplode("repaired").alias("place", "turn")).unionAll(
        repaired.parts.select("id", "part", F.posexplode("repaired").alias("place", "turn")))
    return turns.select(F.col("id").alias(repaired.id_column), "part", "place", "turn.role", "turn.text")
