"""Exact top-k search by inner product with quantised vectors (a vector-approximation file)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.llm.common import stored
from clickfold.session import ship_library
from clickfold.sources.tables import read_table

#: Queries sent to the tasks at a time: 2,048 vectors of 64 numbers take 1 MB.
QUERY_BLOCK = 2048
#: Vectors whose bounds are computed at a time; with a block of queries they take 32 MB.
SCAN_ROWS = 1024
#: Exact vectors read at a time while a query's result is still open.
READ_ROWS = 32
#: Integer components are held within this, so that bounds of scores are finite numbers.
LARGEST = 2.0 ** 400
#: Sums of products below this are exact in 64 bits.
FITS = 2.0 ** 62
SCORES = np.iinfo(np.int64)


def as_integers(vectors: list) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.clip(np.floor(np.array(vectors, dtype=np.float64) * 1024), -LARGEST, LARGEST)


def long_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of integers of any size, each held within the range of 64 bits."""
    whole = [int(x) for x in query.tolist()]
    sums = (sum(int(x) * y for x, y in zip(row, whole)) for row in vectors.tolist())
    return np.array([min(max(total, SCORES.min), SCORES.max) for total in sums], np.int64)


def usable(vector) -> bool:
    """Whether a vector has components and all of them are finite numbers."""
    return bool(vector) and None not in vector and bool(np.isfinite(np.array(vector, dtype=np.float64)).all())


class Best:
    """The k best (score, id) of one query; equal scores go by the smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def kth(self) -> float:
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def scan(best: list[Best], query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, exact: np.ndarray) -> None:
    """Take a block of vectors into the results of all queries.

    Each vector is cut to 8-bit cells of its own width. A query's inner
    product with the cell's centre, plus and minus half the width times the
    query's absolute sum, bounds the true score. Vectors are then read
    exactly, best upper bound first, until no open bound reaches the kth score.
    """
    width = np.maximum(np.abs(exact).max(axis=1) / 127, 1e-9)
    cells = np.rint(exact / width[:, None]).astype(np.int8)
    centre = (queries @ cells.T.astype(np.float64)) * width
    total = np.abs(queries).sum(axis=1)
    reach = total[:, None] * (width * 0.500001)[None, :] + 1
    upper = np.clip(centre + reach, SCORES.min, SCORES.max)
    count = min(best[0].k + 1, len(ids))  # one more, as the query's own row may be among them
    lower = np.partition(centre - reach, len(ids) - count, axis=1)[:, len(ids) - count] if len(ids) > best[0].k else np.full(len(best), -np.inf)
    lower = np.clip(lower, -np.inf, SCORES.max)
    largest = np.abs(exact).max()
    whole = exact.astype(np.int64) if largest < FITS else None
    for q, found in enumerate(best):
        open_rows = np.flatnonzero((upper[q] >= max(lower[q], found.kth())) & (ids != query_ids[q]))
        open_rows = open_rows[np.argsort(-upper[q, open_rows], kind="stable")]
        at, step, query = 0, READ_ROWS, queries[q]
        fits = largest * max(total[q], 1) < FITS
        if fits:
            query = query.astype(np.int64)
        while at < len(open_rows) and upper[q, open_rows[at]] >= found.kth():
            rows = open_rows[at:at + step]
            found.add(whole[rows] @ query if fits else long_scores(exact[rows], query), ids[rows])
            at, step = at + step, step * 2


def search_partition(queries: list[tuple[int, list]], k: int):
    """A function for mapInArrow that returns each query's k best among a partition's rows."""
    by_length: dict[int, list] = {}
    for query_id, vector in queries:
        by_length.setdefault(len(vector), []).append((query_id, vector))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = {n: (np.array([i for i, _ in rows], np.int64), as_integers([v for _, v in rows]), [Best(k) for _ in rows])
                 for n, rows in by_length.items()}
        for batch in batches:
            rows = [(i, v) for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if i is not None and usable(v)]
            for n, (query_ids, vectors, best) in sides.items():
                own = [(i, v) for i, v in rows if len(v) == n]
                for at in range(0, len(own), SCAN_ROWS):
                    part = own[at:at + SCAN_ROWS]
                    scan(best, query_ids, vectors, np.array([i for i, _ in part], np.int64), as_integers([v for _, v in part]))
        for query_ids, _, best in sides.values():
            counts = [len(b.ids) for b in best]
            if sum(counts):
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, counts)), pa.array(np.concatenate([b.ids for b in best])),
                                                  pa.array(np.concatenate([b.scores for b in best]))], names=["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each query's ``k`` rows with the highest integer inner product: (query_id, rank, vec_id, score).

    A component x counts as floor(1024 * x). Ranks begin at 1, ties go to the
    smaller id, and a query's own id is no candidate. Rows with a null id, a
    null or empty vector, or a null or non-finite component take no part;
    vectors of another length than the query's aren't compared with it. An
    empty table gives an empty result. Other columns are ignored. Of several
    rows with a query's id, the one whose vector sorts first is asked. A score
    outside the range of 64-bit integers counts as the end of that range.

    Queries go out in blocks of ``QUERY_BLOCK``; each block is one scan of
    ``vectors`` that returns at most k rows a query from each partition.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    side = lambda df: df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN sorts above all numbers
    asked = side(queries).where(F.col("id").isNotNull() & finite).groupBy("id").agg(F.min("vector").alias("vector"))
    rows, last, parts = side(vectors), None, []
    while True:
        block = (asked if last is None else asked.where(F.col("id") > last)).orderBy("id").limit(QUERY_BLOCK).collect()
        if not block and parts:
            break
        sent = [(r.id, list(r.vector)) for r in block if usable(r.vector)]
        found = rows.mapInArrow(search_partition(sent, k), "query_id long, vec_id long, score long")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        parts.append(stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "top-k"))
        if len(block) < QUERY_BLOCK:
            break
        last = block[-1].id
    result = parts[0]
    for part in parts[1:]:
        result = result.unionAll(part)
    return result.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
