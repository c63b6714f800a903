"""Erasing keys from several tables at once.

Only files with rows of an erased key are written anew. What the cleaned
tables consist of, old files and new ones, is written last and in one go, so
readers see all tables as they were or all of them cleaned.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOUND = "table string, key string, file string, rows long"


class Erasure:
    """Tables without the rows of some keys, under ``folder``. The original files stay where they are."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def erase(self, keys: DataFrame, paths: Mapping[str, str], owners: Mapping[str, list[Column]]) -> None:
        """Clean the Parquet tables at ``paths`` from the rows of ``keys`` (a column ``key`` of distinct texts).

        ``owners`` names for each table the columns that may hold a row's key.
        A row goes if any of them is erased; a null owner never is.
        """
        keys.select("key").write.parquet(f"{self.folder}/keys")
        erased = self.spark.read.schema("key string").parquet(f"{self.folder}/keys")
        for name, path in paths.items():
            owned = self.spark.read.parquet(path).select(
                F.explode(F.array_distinct(F.array_compact(F.array(*owners[name])))).alias("key"), F.col("_metadata.file_path").alias("file"))
            found = owned.join(erased, "key", "left_semi").groupBy("key", "file").agg(F.count("*").alias("rows"))
            found.select(F.lit(name).alias("table"), "key", "file", "rows").write.parquet(f"{self.folder}/found/{name}")

        parts = []
        for name, path in paths.items():
            files = self.spark.read.parquet(path).select(F.col("_metadata.file_path").alias("file")).distinct()
            hit = self._found(name).select("file").distinct()
            touched = [row.file for row in hit.collect()]
            if touched:
                rows = self.spark.read.schema(self.spark.read.parquet(path).schema).parquet(*touched)
                columns = rows.columns
                for i, owner in enumerate(owners[name]):
                    rows = rows.withColumn(f"owner {i}", owner).join(erased.withColumnRenamed("key", f"owner {i}"), f"owner {i}", "left_anti")
                rows.select(columns).write.parquet(f"{self.folder}/tables/{name}")
            parts.append(files.join(hit, "file", "left_anti").select(F.lit(name).alias("table"), "file", F.lit(path).alias("original")))
            parts.append(self.spark.createDataFrame([(name, f"{self.folder}/tables/{name}" if touched else None, path)], "table string, file string, original string"))
        reduce(DataFrame.unionAll, parts).write.parquet(f"{self.folder}/contents")

    def _found(self, name: str) -> DataFrame:
        return self.spark.read.schema(FOUND).parquet(f"{self.folder}/found/{name}")

    def table(self, name: str) -> DataFrame:
        """A cleaned table."""
        rows = self.spark.read.parquet(f"{self.folder}/contents").where(F.col("table") == name).collect()
        return self.spark.read.schema(self.spark.read.parquet(rows[0].original).schema).parquet(*[row.file for row in rows if row.file])

    def report(self, names: Mapping[str, str]) -> DataFrame:
        """For each erased key the rows that were its own, one column for each table in ``names`` (table to column)."""
        report = self.spark.read.schema("key string").parquet(f"{self.folder}/keys")
        for name, column in names.items():
            report = report.join(self._found(name).groupBy("key").agg(F.sum("rows").alias(column)), "key", "left")
        return report.select("key", *[F.coalesce(column, F.lit(0)).alias(column) for column in names.values()])
