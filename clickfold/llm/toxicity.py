"""Toxicity from confirmed toxic documents and unlabelled text alone.

Negative labels aren't used: unlabelled text holds toxic documents too. The
classifier minimises a risk in which the toxic share hidden in the unlabelled
text is subtracted, with the negative part held at zero or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm.common import WordHashes, id_remainder, label_rows, texts
from clickfold.session import ship_library
from clickfold.sources.tables import read_table

#: Confirmed toxic documents, and unlabelled ones, that the classifier is fitted on.
POSITIVE_SAMPLE = 3000
UNLABELLED_SAMPLE = 9000
#: Words with a weight of their own: those that mark toxic documents best.
WORDS = 1024
#: Bytes of the beginnings of words.
STEMS = (4, 6)
#: Standard errors by which a chosen word must be more frequent in toxic documents.
MIN_GAIN = 3
STEPS = 400

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
MARKS = b"".join(bytes([c]) for c in range(33, 127) if not chr(c).isalnum())


def word_set(text: bytes, table: WordHashes) -> np.ndarray:
    """Hashes of a text's distinct words and of their beginnings, without ASCII case and marks.

    Beginnings catch inflected and compound forms that are rare by themselves.
    """
    words = set(text.translate(LOWER, MARKS).split())
    return table.of([*words, *{word[:size] + b"-" for size in STEMS for word in words if len(word) > size}])


def word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = WordHashes()
    for batch in batches:
        sets = [word_set(t, table).tobytes() for t in texts(batch, 1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["y", "words"])


class Weights:
    """A linear classifier over the presence of chosen words."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, bias: float):
        self.words, self.weights, self.bias = words, weights, bias

    def score(self, words: np.ndarray) -> float:
        if not len(self.words):
            return float(1 / (1 + np.exp(-self.bias)))
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return float(1 / (1 + np.exp(-self.bias - self.weights[at[self.words[at] == words]].sum())))


def choose_words(positive: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """The words whose document share differs most between the two sets, in standard errors."""
    p, in_p = np.unique(np.concatenate(positive), return_counts=True)
    u, in_u = np.unique(np.concatenate(unlabelled), return_counts=True)
    at = np.minimum(np.searchsorted(u, p), len(u) - 1)
    share_p = (in_p + 1) / (len(positive) + 2)
    share_u = (np.where(u[at] == p, in_u[at], 0) + 1) / (len(unlabelled) + 2)
    error = np.sqrt(share_p * (1 - share_p) / len(positive) + share_u * (1 - share_u) / len(unlabelled))
    gain = np.where(in_p >= 3, (share_p - share_u) / error, -np.inf)
    best = np.argsort(-gain, kind="stable")[:WORDS]
    return np.sort(p[best[gain[best] > MIN_GAIN]])


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Weights:
    """Minimise the non-negative positive-unlabelled risk of a logistic loss.

    With ``prior`` the toxic share of the unlabelled text, the negative risk is
    the unlabelled texts' loss as negatives minus prior times the positives'
    loss as negatives. Where that falls below zero the step goes the other way.
    """
    words = choose_words(positive, unlabelled)
    table = np.zeros((len(positive) + len(unlabelled), len(words) + 1), np.float32)
    table[:, -1] = 1
    for row, own in zip(table, positive + unlabelled):
        row[:-1] = np.isin(words, own)
    p, u = table[:len(positive)], table[len(positive):]
    weights = np.zeros(len(words) + 1, np.float32)
    weights[-1] = -2
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, STEPS + 1):
        zp, zu = p @ weights, u @ weights
        negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        grad_negative = logistic(zu) @ u / len(u) - prior * (logistic(zp) @ p) / len(p)
        gradient = prior * ((logistic(zp) - 1) @ p) / len(p) + grad_negative if negative >= 0 else -grad_negative
        gradient[:-1] += 1e-5 * weights[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        weights -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Weights(words, weights[:-1].astype(np.float64), float(weights[-1]))


def learn_weights(docs: DataFrame, labels: DataFrame, may_learn: Column) -> Weights:
    """Fit on bounded samples, chosen by a hash of the ids. The toxic share of all usable labels is the class prior."""
    shares = labels.agg(F.avg("y").alias("prior")).first()
    if not shares.prior:
        return Weights(np.empty(0, np.uint64), np.empty(0), -2.0)
    positive = labels.where("y = 1").orderBy(F.xxhash64("id"), "id").limit(POSITIVE_SAMPLE)
    unlabelled = docs.where(may_learn).select("id").distinct().orderBy(F.xxhash64(F.lit("unlabelled"), "id"), "id").limit(UNLABELLED_SAMPLE)
    sample = positive.select("id", "y").unionAll(unlabelled.select("id", F.lit(0)))
    rows = docs.join(F.broadcast(sample), "id").select("y", "text").mapInArrow(word_rows, "y int, words binary").collect()
    rows.sort(key=lambda r: (r.y, r.words))
    sets = [[np.frombuffer(r.words, np.uint64) for r in rows if r.y == y] for y in (1, 0)]
    if not sets[0] or not sets[1]:
        return Weights(np.empty(0, np.uint64), np.empty(0), -2.0)
    return fit(*sets, min(float(shares.prior), 0.9))


def score_batches(sent):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, table = sent.value, WordHashes()
        for batch in batches:
            scores = [weights.score(word_set(t, table)) for t in texts(batch, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from=None, label: str = "toxic",
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) of every document: the probability, from 0 to 1, that its text is toxic.

    ``learn_from`` makes a condition from an id column's name; only rows that
    meet it are learnt from, labelled or not. One row comes back per input row,
    repeated rows included. A null text counts as empty and gets the
    score of a text without known words. Without a toxic label all texts get
    the same low score. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    usable = label_rows(labels, id_column, label, learn_from(id_column) if learn_from else None)
    weights = spark.sparkContext.broadcast(learn_weights(source, usable, learn_from("id") if learn_from else F.lit(True)))
    scored = source.mapInArrow(score_batches(weights), f"id {source.schema['id'].dataType.simpleString()}, score double")
    return scored.withColumnRenamed("id", id_column)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out for measuring."""
    held_out = lambda column: id_remainder(column, 5) == 0
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), lambda column: ~held_out(column))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
