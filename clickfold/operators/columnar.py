"""Profiles of whole keys, from clicks that were shuffled once.

Unpivoting clicks into one row per item makes several rows of each click, and
few of them share a key and item, so hash tables over them grow with the
input. Here the clicks of a key are brought together instead, in tasks of a
bounded number of clicks, and sorted and counted there as columns. Keys with
more clicks than a task takes are left to ``profile.fold_parts``, which spreads
a key over tasks.

Where profiles are kept as counts, the counts of a key may also come from
several tasks and times (``count_items``). They are added up when they are read
(``map_counts``).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import ship_library

#: Clicks of a task, and the most that a key may have to be kept whole.
TASK_CLICKS = 400_000
#: Rows that a task hands back at a time.
OUTPUT_ROWS = 100_000
#: Most clicks, and about the bytes of stored counts, that a task holds at a time.
HELD_CLICKS = 1_000_000
HELD_BYTES = 64 << 20

#: Counts of a key's clicks: a row for the clicks as a whole (``dim`` 0) and one for each dimension with its items in first-seen order.
COUNTS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("dim", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("last_seq", T.LongType()),
    T.StructField("last_ms", T.LongType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("item", T.StringType()), T.StructField("n", T.LongType()), T.StructField("first_seq", T.LongType())]))),
])


def split_busy(events: DataFrame, task_clicks: int) -> tuple[DataFrame, DataFrame | None]:
    """Events dealt by key to tasks of about ``task_clicks``, and those of keys with more than that (None: there are none)."""
    counts = events.groupBy("key").agg(F.count("*").alias("n"))
    total, busy = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.collect_list(F.when(F.col("n") > task_clicks, F.col("key")))).first()
    tasks = max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / task_clicks))
    if not busy:
        return events.repartition(tasks, "key"), None
    many = F.coalesce(F.col("key").isin(busy), F.lit(False))
    return events.where(~many).repartition(tasks, "key"), events.where(many)


class SortedClicks:
    """A task's clicks as columns, sorted by key and arrival."""

    def __init__(self, clicks: pa.Table):
        keys = clicks["key"].combine_chunks().dictionary_encode("encode")
        codes, seq = keys.indices.to_numpy(), clicks["seq"].to_numpy()
        order = np.lexsort((seq, codes))
        self.columns, self.order = clicks, order
        self.codes, self.keys = codes[order].astype(np.int64), keys.dictionary
        self.bounds, self.seq = np.searchsorted(self.codes, np.arange(len(self.keys) + 1)), seq[order]
        self.n, self.last_seq = np.diff(self.bounds), self.seq[self.bounds[1:] - 1]

    def last_times(self) -> pa.Array:
        """The time of each key's last-arrived click."""
        return self.columns["ms"].combine_chunks().take(pa.array(self.order[self.bounds[1:] - 1]))

    def items(self, column: str) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """Each key's distinct items in the order of their first clicks: the key's number, the item, its clicks and the first one's ``seq``."""
        items = self.columns[column].combine_chunks().dictionary_encode()
        codes = items.indices.fill_null(-1).to_numpy()[self.order].astype(np.int64)
        known = np.flatnonzero(codes >= 0)
        _, first, n = np.unique(self.codes[known] * max(len(items.dictionary), 1) + codes[known], return_index=True, return_counts=True)
        by_arrival = np.argsort(first)
        at = known[first[by_arrival]]
        return self.codes[at], items.dictionary.take(pa.array(codes[at])), n[by_arrival], self.seq[at]


class AddedCounts:
    """Stored counts of whole keys, added up. It has what ``SortedClicks`` has of the clicks that were counted."""

    def __init__(self, rows: pa.Table, numbers: dict[str, int]):
        keys = rows["key"].combine_chunks().dictionary_encode("encode")
        self.rows, self.numbers, self.keys, self.codes = rows.combine_chunks(), numbers, keys.dictionary, keys.indices.to_numpy().astype(np.int64)
        self.dims = rows["dim"].to_numpy()
        whole = np.flatnonzero(self.dims == 0)
        owner, n, last = self.codes[whole], self._numbers("n", whole), self._numbers("last_seq", whole)
        order = np.lexsort((last, owner))
        ends = np.searchsorted(owner[order], np.arange(len(self.keys)), "right") - 1
        self.n = np.zeros(len(self.keys), np.int64)
        np.add.at(self.n, owner, n)
        self.newest, self.last_seq = whole[order[ends]], last[order[ends]]

    def _numbers(self, column: str, at: np.ndarray) -> np.ndarray:
        return self.rows[column].take(pa.array(at)).to_numpy()

    def last_times(self) -> pa.Array:
        return self.rows["last_ms"].take(pa.array(self.newest)).combine_chunks()

    def items(self, column: str) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        at = np.flatnonzero(self.dims == self.numbers[column])
        lists = self.rows["items"].take(pa.array(at)).combine_chunks()
        entries, owner = lists.flatten(), np.repeat(self.codes[at], pc.list_value_length(lists).to_numpy())
        items, n, first = entries.field("item").dictionary_encode(), entries.field("n").to_numpy(), entries.field("first_seq").to_numpy()
        codes = items.indices.to_numpy().astype(np.int64)
        if len(at) > len(np.unique(self.codes[at])):
            both = owner * max(len(items.dictionary), 1) + codes
            order = np.argsort(both, kind="stable")
            starts = np.flatnonzero(np.diff(both[order], prepend=-1))
            n, first = np.add.reduceat(n[order], starts), np.minimum.reduceat(first[order], starts)
            owner, codes = owner[order[starts]], codes[order[starts]]
        order = np.lexsort((first, owner))
        return owner[order], items.dictionary.take(pa.array(codes[order])), n[order], first[order]


def each_part(parts: Callable[[Iterator[pa.RecordBatch]], Iterator], make: Callable[..., Iterator[list]], schema: pa.Schema) -> Callable:
    """A function for mapInArrow that gives ``make`` the ``parts`` of a task's rows and hands back the columns it yields."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batch for batch in batches if batch.num_rows):
            for columns in make(part):
                table = pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=schema.names).cast(schema)
                yield from table.to_batches(max_chunksize=OUTPUT_ROWS)

    return run


def all_clicks(batches: Iterator[pa.RecordBatch]) -> Iterator[SortedClicks]:
    clicks = list(batches)
    if clicks:
        yield SortedClicks(pa.Table.from_batches(clicks))


def some_clicks(held: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[SortedClicks]]:
    """At most about ``held`` clicks at a time, so a key's clicks may be in several parts."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[SortedClicks]:
        clicks, rows = [], 0
        for batch in batches:
            clicks.append(batch)
            rows += batch.num_rows
            if rows >= held:
                yield SortedClicks(pa.Table.from_batches(clicks))
                clicks, rows = [], 0
        yield from all_clicks(iter(clicks))

    return parts


def whole_keys(held: int, numbers: dict[str, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[AddedCounts]]:
    """Counts sorted by key, about ``held`` bytes at a time, or a key if it has more."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[AddedCounts]:
        rows, size = [], 0
        for batch in batches:
            rows.append(batch)
            size += batch.nbytes
            if size >= held:
                table = pa.Table.from_batches(rows)
                cut = pc.index(table["key"], table["key"][-1]).as_py()
                if cut:
                    yield AddedCounts(table[:cut], numbers)
                    rows = table[cut:].to_batches()
                size = sum(batch.nbytes for batch in rows) if cut else 0
        if rows:
            yield AddedCounts(pa.Table.from_batches(rows), numbers)

    return parts


def map_clicks(events: DataFrame, make: Callable[[SortedClicks], Iterator[list]], schema: T.StructType) -> DataFrame:
    ship_library(events.sparkSession)
    return events.mapInArrow(each_part(all_clicks, make, to_arrow_schema(schema)), schema)


def count_items(events: DataFrame, dimensions: dict[str, tuple[int, str]], held: int = HELD_CLICKS) -> DataFrame:
    """The ``COUNTS`` of clicks. A key may have several rows of a dimension, so its clicks are spread over tasks if they are many."""
    ship_library(events.sparkSession)
    columns = events.select("key", "seq", "ms", *[column for _, column in dimensions.values()])
    return columns.hint("rebalance", F.col("key")).mapInArrow(each_part(some_clicks(held), item_counts(dimensions), to_arrow_schema(COUNTS)), COUNTS)


def map_counts(counts: DataFrame, dimensions: dict[str, tuple[int, str]], make: Callable[[AddedCounts], Iterator[list]], schema: T.StructType,
               held: int = HELD_BYTES) -> DataFrame:
    """What ``make`` yields of the added up ``COUNTS`` of each key."""
    ship_library(counts.sparkSession)
    numbers = {column: number for number, column in dimensions.values()}
    rows = counts.select(*COUNTS.fieldNames()).repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(each_part(whole_keys(held, numbers), make, to_arrow_schema(schema)), schema)


def item_counts(dimensions: dict[str, tuple[int, str]]) -> Callable:
    """The ``COUNTS`` rows of clicks, or of counts that were added up."""
    def make(clicks: SortedClicks | AddedCounts) -> Iterator[list]:
        kinds, size = to_arrow_schema(COUNTS), len(clicks.keys)
        yield [clicks.keys, np.zeros(size, np.int32), clicks.n, clicks.last_seq, clicks.last_times(), pa.nulls(size, kinds.field("items").type)]
        for number, column in dimensions.values():
            owner, items, n, first = clicks.items(column)
            own, starts = np.unique(owner, return_index=True)
            entries = pa.StructArray.from_arrays([items, pa.array(n), pa.array(first)], ["item", "n", "first_seq"])
            yield [clicks.keys.take(pa.array(own)), np.full(len(own), number, np.int32), *[pa.nulls(len(own), pa.int64())] * 3,
                   pa.ListArray.from_arrays(pa.array(np.append(starts, len(owner)), pa.int32()), entries)]

    return make


def whole_profiles(dimensions: dict[str, tuple[int, str]], scores: dict[str, str]) -> Callable:
    """One row per key: user_id, actions_count, last_action, favourite_device, device_usage, listings and the scores."""
    def make(clicks: SortedClicks | AddedCounts) -> Iterator[list]:
        numbers = np.arange(len(clicks.keys) + 1)

        def lists(owner: np.ndarray, entries: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, numbers), pa.int32()), entries)

        owner, devices, n, _ = clicks.items(dimensions["device"][1])
        best = np.lexsort((-n, owner))  # stable, so the device seen first wins a tie
        at = np.searchsorted(owner, numbers)
        favourite = devices.take(pa.array(best[np.minimum(at[:-1], max(len(n) - 1, 0))] if len(n) else np.zeros(len(at) - 1, np.int64), mask=at[1:] == at[:-1]))
        usage = lists(owner, pa.StructArray.from_arrays([devices, pa.array(n)], ["device", "actions_count"]))
        owner, listings, _, _ = clicks.items(dimensions["listing"][1])
        columns = [clicks.keys, clicks.n, clicks.last_times(), favourite, usage, lists(owner, listings)]
        for name in scores.values():
            owner, values, n, _ = clicks.items(dimensions[name][1])
            columns.append(lists(owner, pa.StructArray.from_arrays([values, pa.array(n.astype(float))], ["item_value", "item_score"])))
        yield columns

    return make
