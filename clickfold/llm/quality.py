"""Text quality by the votes of the most similar labelled documents.

A text is described by how it is written, not by its language: frequencies of
three-character patterns of letter cases, digits, spaces and punctuation marks, and of
repeated words. A singular value decomposition over labelled documents turns
these counts into short vectors. Every document is compared with all labelled
vectors, and the closest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm.common import id_remainder, label_rows, texts
from clickfold.session import ship_library
from clickfold.sources.tables import read_table

#: Labelled documents that are compared with; as vectors they take 1 MB.
SAMPLE = 4000
#: Length of a vector.
DIMENSIONS = 48
#: Labelled documents that vote.
NEIGHBOURS = 25
#: Documents whose similarities are computed at a time; the products take 8 MB.
BLOCK = 512

PATTERNS = 2039
FEATURES = PATTERNS + 2
#: Kinds of character: letters that aren't upper case ASCII, upper case, digits, white space, then each mark by itself.
KIND_OF = bytes(0 if 97 <= c < 123 or c >= 128 else 1 if 65 <= c < 91 else 2 if 48 <= c < 58 else 3 if c in b" \t\r" else 4 if c == 10 else 5 + c % 58 for c in range(256))


def features(text: bytes) -> np.ndarray:
    """Square roots of relative pattern frequencies, and of the shares of repeated words."""
    out = np.zeros(FEATURES, np.float32)
    kinds = np.frombuffer(text.translate(KIND_OF), np.uint8).astype(np.int32)
    if len(kinds) > 2:
        counts = np.bincount((kinds[:-2] * 4096 + kinds[1:-1] * 64 + kinds[2:]) % PATTERNS, minlength=PATTERNS)
        out[:PATTERNS] = counts / (len(kinds) - 2)
    words = text.split()
    if words:
        out[PATTERNS] = sum(map(eq, words, words[1:])) / len(words)
        out[PATTERNS + 1] = (len(words) - len(set(words))) / (len(words) + 100)
    return np.sqrt(out)


def feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([features(t).tobytes() for t in texts(batch, 1)], pa.binary())], names=["y", "features"])


class Voters:
    """Labelled vectors and the projection that makes a document comparable with them."""

    def __init__(self, labels: np.ndarray, matrix: np.ndarray):
        self.labels = labels.astype(np.float32)
        self.mean = matrix.mean(axis=0)
        self.scale = 1 / (matrix.std(axis=0) + 0.01)
        centred = (matrix - self.mean) * self.scale
        _, vectors = np.linalg.eigh(centred.T @ centred)
        self.axes = np.ascontiguousarray(vectors[:, ::-1][:, :DIMENSIONS])
        self.vectors = self.place(matrix)

    def place(self, matrix: np.ndarray) -> np.ndarray:
        """Unit vectors of documents in the latent space."""
        vectors = ((matrix - self.mean) * self.scale) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, matrix: np.ndarray) -> np.ndarray:
        near = self.place(matrix) @ self.vectors.T
        count = min(NEIGHBOURS, near.shape[1])
        top = np.argpartition(-near, count - 1, axis=1)[:, :count]
        weight = np.maximum(np.take_along_axis(near, top, axis=1), 1e-6) ** 4
        return (weight * self.labels[top]).sum(axis=1) / weight.sum(axis=1)


def learn_voters(docs: DataFrame, labels: DataFrame) -> Voters | None:
    """Voters from at most ``SAMPLE`` labelled documents, chosen by a hash of their ids; None without any label."""
    sample = labels.orderBy(F.xxhash64("id"), "id", "y").limit(SAMPLE)
    rows = docs.join(F.broadcast(sample), "id").select("y", "text").mapInArrow(feature_rows, "y int, features binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.features, r.y))
    return Voters(np.array([r.y for r in rows]), np.frombuffer(b"".join(r.features for r in rows), np.float32).reshape(len(rows), FEATURES))


def score_batches(sent):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = sent.value
        for batch in batches:
            rows, scores = texts(batch, 1), []
            for at in range(0, len(rows), BLOCK):
                part = np.array([features(t) for t in rows[at:at + BLOCK]])
                scores.append(voters.score(part) if voters else np.full(len(part), 0.5))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores or [[]]).astype(np.float64))], names=["row", "score"])

    return score


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, label: str = "quality",
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, higher where the text more likely has label 1.

    The labels table has the same id column. ``learn_from`` names its rows that
    may be learnt from; other values than 0 and 1 are ignored. Null texts
    count as empty, and an empty text is scored like any other. Equal texts get equal
    scores. Without any usable label every score is 0.5. All columns are kept;
    one that is named ``score`` is replaced.
    """
    spark = docs.sparkSession
    ship_library(spark)
    known = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    voters = spark.sparkContext.broadcast(learn_voters(known, label_rows(labels, id_column, label, learn_from)))
    kept = [c for c in docs.columns if c != "score"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(text_column).alias("text"))
    scored = rows.mapInArrow(score_batches(voters), f"row {rows.schema['row'].dataType.simpleString()}, score double")
    return scored.select(*(F.col(f"row.`{c}`") for c in kept), "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out for measuring."""
    docs, held_out = read_table(spark, tables_dir, "documents").select("doc_id", "text"), id_remainder("doc_id", 4) == 2
    scored = score_quality(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
