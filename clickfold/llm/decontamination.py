"""Finds benchmark passages in training documents, even where some words were replaced.

Words are hashed under fixed masks that look at some positions of a window
and ignore the others. A replaced word on an ignored position leaves the hash
unchanged. Windows of documents and benchmark items that share a hash are
then compared word by word around the hit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm.common import WordHashes, stored, texts
from clickfold.session import ship_library
from clickfold.sources.tables import read_table

#: Positions that each mask looks at. Up to two replaced words in any ten still leave one mask whole somewhere near.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 6, 7), (0, 2, 4, 5, 8))
#: Words of an overlap; shorter items must be found whole.
MIN_WORDS = 12
#: Share of an overlap's words that must be equal.
MIN_SHARE = 0.8
#: Characters of benchmark text sent to the tasks at a time.
BLOCK_CHARS = 16_000_000

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
PUNCTUATION = b".,;:!?\"'()[]*#$%&|"
PRIME = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = np.uint64(64 - 22)


def plain_words(text: bytes) -> list[bytes]:
    """Words without ASCII case and punctuation."""
    return text.translate(LOWER, PUNCTUATION).split()


def masked_hashes(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """One hash per window start, over the positions in ``mask``."""
    count = len(words) - mask[-1]
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for offset in mask:
        total *= PRIME
        total += words[offset:offset + count]
        total ^= total >> np.uint64(29)
    return total * PRIME


class Passages:
    """Benchmark items as word hashes, with an index of their masked windows."""

    def __init__(self, items: list[tuple[int, bytes]]):
        table = WordHashes()
        self.items = [(i, words) for i, text in items if len(words := table.of(plain_words(text)))]
        self.index = []
        for mask in MASKS:
            parts = [masked_hashes(words, mask) for _, words in self.items]
            owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
            place = np.concatenate([np.arange(len(p)) for p in parts]) if parts else owner
            keys = np.concatenate(parts) if parts else np.empty(0, np.uint64)
            order = np.argsort(keys, kind="stable")
            present = np.zeros(1 << 22, bool)
            present[keys >> FILTER_BITS] = True
            self.index.append((mask, keys[order], owner[order], place[order], present))
        self.short: dict[bytes, list[int]] = {}  # items too short for any mask
        for item_id, words in self.items:
            if len(words) <= MASKS[0][-1]:
                self.short.setdefault(words.tobytes(), []).append(item_id)

    def alignments(self, words: np.ndarray) -> set[tuple[int, int]]:
        """(item, document position of the item's first word) of every shared hash."""
        found = set()
        for mask, keys, owner, place, present in self.index:
            hashes = masked_hashes(words, mask)
            at = np.flatnonzero(present[hashes >> FILTER_BITS])
            first, last = np.searchsorted(keys, hashes[at], "left"), np.searchsorted(keys, hashes[at], "right")
            for position, a, b in zip(at[last > first], first[last > first], last[last > first]):
                found.update(zip(owner[a:b].tolist(), (position - place[a:b]).tolist()))
        return found

    def overlaps(self, words: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item id, first word, end word, equal words) of each passage found in a document."""
        found = []
        for item, shift in self.alignments(words):
            item_id, own = self.items[item]
            start, end = max(shift, 0), min(shift + len(own), len(words))
            need = min(MIN_WORDS, len(own))
            if end - start < need:
                continue
            equal = words[start:end] == own[start - shift:end - shift]
            total = np.concatenate([[0], np.cumsum(equal)])
            good = np.flatnonzero(total[need:] - total[:-need] >= MIN_SHARE * need)
            if len(good):
                first, last = int(good[0]), int(good[-1]) + need
                found.append((item_id, start + first, start + last, int(total[last] - total[first])))
        for size in {len(key) // 8 for key in self.short}:
            for at in range(len(words) - size + 1):
                found.extend((item_id, at, at + size, size) for item_id in self.short.get(words[at:at + size].tobytes(), ()))
        return sorted(found)


def find_passages(passages: Passages):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordHashes()
        for batch in batches:
            rows = [(doc_id, *hit) for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch, 1))
                    for hit in passages.overlaps(table.of(plain_words(text)))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*rows)],
                                                 names=["doc_id", "item_id", "first_word", "end_word", "equal_words"])

    return find


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Passages of benchmark items in documents: (doc_id, item_id, first_word, end_word, equal_words).

    An overlap has ``MIN_WORDS`` words in a row, or the whole item where that
    is shorter, of which ``MIN_SHARE`` are equal by place. Case and punctuation
    don't count. Null or empty texts match nothing; repeated documents and
    items each give their rows; rows with a null item id are ignored; without documents or items
    the result is empty. Other columns are ignored.

    The benchmark goes out in blocks of about ``BLOCK_CHARS``, each one scan
    of the documents, so that its size doesn't bound what a task must hold.
    """
    spark = docs.sparkSession
    ship_library(spark)
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("passage"))
    items = items.where("item is not null and passage is not null")
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("passage"))).first()[0] or 0) / BLOCK_CHARS))
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    result = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "passage"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast([(r.item, r.passage.encode()) for r in own])
        part = source.mapInArrow(in_task(sent), "doc_id long, item_id long, first_word long, end_word long, equal_words long")
        result = part if result is None else result.unionAll(part)
    return result


def in_task(sent):
    """Build the index from the broadcast items in each task."""
    return lambda batches: find_passages(Passages(sent.value))(batches)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; rows with a null id stay."""
    leaked = stored(benchmark_overlaps(docs, benchmark, id_column).select(F.col("doc_id").alias("leaked_id")).distinct(), "benchmark-leaks")
    return docs.join(leaked, docs[id_column] == leaked["leaked_id"], "left_anti")


def document_benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents, one row for each document, item and place."""
    return benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
