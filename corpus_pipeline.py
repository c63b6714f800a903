"""Prepares a corpus for training a language model, in stages that each read what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm.common import stored
from clickfold.llm.decontamination import without_benchmark
from clickfold.llm.line_dedup import without_repeated_lines
from clickfold.llm.near_duplicates import near_duplicate_groups
from clickfold.llm.quality import score_quality
from clickfold.llm.subwords import encode
from clickfold.sources.tables import read_table

#: Documents with a lower quality score are rejected.
MIN_QUALITY = 0.7


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good."""
    scored = score_quality(docs, read_table(spark, tables_dir, "labels"))
    return scored.where(F.col("score") >= MIN_QUALITY).select(docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document or line already has."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = stored(near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id"), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's subword ids."""
    return encode(docs)


STAGES = [
    ("quality", good_documents),
    ("repeated lines", new_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", clean_documents),
    ("subword ids", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result but the last is written to the shared job folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
