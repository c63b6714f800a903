"""Profiles as counts per item, kept over the click stream.

There is one count per key and item (a device, listing, job title, discipline
or city) and one per key for its clicks. A batch's clicks are added up and
stored as the changes of the keys they belong to. A key with thousands of
listings costs no more than another one until its profile is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import joins, profile, records
from ..operators.columnar import COUNTS
from .batches import Source
from .counts import StoredCounts


def texts(items: Column, size: Callable[[Column], Column]) -> Column:
    """The sum of ``size`` over the texts of an entry list."""
    return F.coalesce(F.aggregate(items, F.lit(0).cast("bigint"), lambda total, entry: total + size(entry["item"])), F.lit(0).cast("bigint"))


def row_bytes() -> Column:
    """Size of a stored row: null bits and eight bytes a field, and as much for each of its entries, with texts filled up to eight bytes."""
    padded = lambda text: F.ceil(F.octet_length(text) / 8) * 8
    entry = 8 * (2 + len(COUNTS["items"].dataType.elementType))
    return 8 * (1 + len(COUNTS)) + padded(F.col("key")) + texts(F.col("items"), lambda text: padded(text) + entry)


class ItemCounts:
    """Counts per key and item under ``folder``, from a stream of clicks and a table of listings."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.checkpoint = spark, f"{folder}/checkpoint"
        self.stored = StoredCounts(spark, folder)

    def start(self, clicks: Source, listings: DataFrame, trigger: dict) -> StreamingQuery:
        """Count what arrives until the returned query is stopped; a later call with the same folder goes on from there."""
        events = joins.enrich_with_listings(records.click_events(clicks.stream(self.spark, schemas.CLICK)), listings)
        writer = events.writeStream.foreachBatch(self.stored.add).option("checkpointLocation", self.checkpoint)
        return writer.trigger(**trigger).start()

    def profiles(self) -> DataFrame:
        """The profile of each key, user attributes left null."""
        return profile.profile_record(self.stored.profiles())

    def sizes(self) -> DataFrame:
        """What is stored for each key: clicks, entries, the bytes of their texts and of all its counts."""
        return self.stored.totals().groupBy(F.col("key").alias("user_id")).agg(
            F.max("n").alias("actions_count"), F.sum(F.coalesce(F.size("items"), F.lit(0))).alias("entries"),
            F.sum(texts(F.col("items"), F.octet_length)).alias("text_bytes"), F.sum(row_bytes()).alias("state_bytes"))
