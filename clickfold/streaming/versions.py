"""The versions of every listing with the time each was valid, kept from a stream of change records.

A batch works on the listings that its records name: their versions are made
anew from their own records and stored under the batch. Other listings'
versions stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from .batches import BatchTable, Source

ATTRIBUTES = ["job_title", "discipline", "city"]
VERSION = T.StructType([
    T.StructField("msg_key", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    *[T.StructField(name, T.StringType()) for name in ATTRIBUTES],
])


def versions(log: DataFrame) -> DataFrame:
    """The versions that change records describe, one row each; times are [valid_from, valid_to).

    A key's records are ordered by log_time and log_offset, whatever order
    they came in. Of several at the same time the last one counts. Neighbours
    with equal attributes are one version, and a deleted listing has none.
    """
    value = F.struct(*[F.col("listing_value")[name].alias(name) for name in ATTRIBUTES])
    order = Window.partitionBy("msg_key").orderBy("log_time")
    last = log.where(F.col("msg_key").isNotNull()).groupBy("msg_key", "log_time").agg(
        F.max_by(F.struct(F.when(F.col("listing_value").isNotNull(), value).alias("value")), "log_offset")["value"].alias("value"))
    changed = last.withColumn("row", F.row_number().over(order)).withColumn("before", F.lag("value").over(order)).where(
        (F.col("row") == 1) | ~F.col("value").eqNullSafe(F.col("before")))
    return changed.withColumn("valid_to", F.lead("log_time").over(order)).where(F.col("value").isNotNull()).select(
        "msg_key", F.col("log_time").alias("valid_from"), "valid_to", "value.*")


class ListingVersions:
    """Stored versions under a folder. ``update`` takes a batch's change records in."""

    def __init__(self, spark: SparkSession, folder: str):
        self.records = BatchTable(spark, f"{folder}/records", schemas.LISTING_LOG)
        self.versions = BatchTable(spark, f"{folder}/versions", VERSION)

    def update(self, records: DataFrame, batch: int) -> None:
        self.records.write(records.where(F.col("msg_key").isNotNull()), batch)
        keys = self.records.read(batch, batch).select("msg_key").distinct()
        own = versions(self.records.read(last=batch).join(keys, "msg_key", "left_semi"))
        # A listing without any version left still gets a row, which replaces its earlier ones.
        self.versions.write(keys.join(own, "msg_key", "left"), batch)

    def read(self, last: int | None = None) -> DataFrame:
        return self.versions.latest("msg_key", last).where(F.col("valid_from").isNotNull()).select(*VERSION.fieldNames())


def start_listing_history(spark: SparkSession, source: Source, folder: str, trigger: dict):
    """Keep the listing history under ``folder`` from a stream of change records.

    Returns the running query. ``trigger`` is what ``DataStreamWriter.trigger``
    takes. A later call with the same folder goes on where this one stopped.
    """
    history = ListingVersions(spark, folder)
    writer = source.stream(spark, schemas.LISTING_LOG).writeStream.foreachBatch(history.update)
    return writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(**trigger).start()
