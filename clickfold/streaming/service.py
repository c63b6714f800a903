"""The profile job as a lasting service: it takes in clicks and changes of users and listings until it is stopped.

All that it knows lies in one state folder, so a later call continues it. The
published profiles don't depend on how the rows were cut into batches or in
which order the three streams were read: a listing change that comes after
clicks it applies to corrects the profiles with those clicks.

A profile is stored as counts per item, and a batch only adds the counts of
its own clicks. A key whose earlier clicks need other listing versions gets
new counts from its stored clicks, which replace all counts before them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import joins, profile, records
from .batches import BatchTable, Source
from .counts import ADD_UP_EVERY, PUBLISHED
from .versions import ListingVersions

TABLES = {"clickstream": schemas.CLICK, "user_log": schemas.USER_LOG, "listing_log": schemas.LISTING_LOG}
COUNTS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("dim", T.IntegerType()),
    T.StructField("item", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("first_seq", T.LongType()),
    T.StructField("last_seq", T.LongType()),
    T.StructField("last_ms", T.LongType()),
    T.StructField("replaces", T.BooleanType()),
])


class ProfileService:
    """Profiles kept current under ``folder``, which must be shared by the cluster.

    ``start`` runs the service, and ``stop`` of the query that it returns
    stops it. ``profiles`` reads the latest published profile of each user,
    ``changelog`` every record that was published.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.clicks = BatchTable(spark, f"{folder}/clicks", schemas.CLICK)
        self.users = BatchTable(spark, f"{folder}/users", schemas.USER_LOG)
        self.listings = ListingVersions(spark, f"{folder}/listings")
        self.counts = BatchTable(spark, f"{folder}/counts", COUNTS)
        self.sums = BatchTable(spark, f"{folder}/sums", COUNTS)
        self.published = BatchTable(spark, f"{folder}/published", PUBLISHED)

    def start(self, sources: Mapping[str, Source], trigger: dict) -> StreamingQuery:
        """Take in the sources named ``clickstream``, ``user_log`` and ``listing_log``.

        ``trigger`` is what ``DataStreamWriter.trigger`` takes, such as
        ``{"processingTime": "1 minute"}``, or ``{"availableNow": True}`` to stop
        after the rows that are there. Calls with the same folder must name
        the same sources.
        """
        rows = None
        for name, schema in TABLES.items():
            own = F.struct(*schema.fieldNames())
            stream = sources[name].stream(self.spark, schema).select(
                F.lit(name).alias("table"), *[(own if other == name else F.lit(None).cast(TABLES[other])).alias(other) for other in TABLES])
            rows = stream if rows is None else rows.unionAll(stream)
        writer = rows.writeStream.foreachBatch(self.take_in).option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**trigger).start()

    def take_in(self, rows: DataFrame, batch: int) -> None:
        """Store a batch's rows and publish what they change. Running a batch again gives the same state."""
        arrived = {name: rows.where(F.col("table") == name).select(f"{name}.*") for name in TABLES}
        self.clicks.write(arrived["clickstream"].where(F.col("user_id").isNotNull()), batch)
        self.users.write(arrived["user_log"].where(F.col("msg_key").isNotNull()), batch)
        self.listings.update(arrived["listing_log"], batch)

        outdated = self._outdated_keys(batch)
        new = self.clicks.read(batch, batch)
        if outdated is None:
            counts = self._count(new, batch).withColumn("replaces", F.lit(False))
        else:
            added = self._count(new.join(outdated, new["user_id"] == outdated["key"], "left_anti"), batch)
            clicks = self.clicks.read(last=batch)
            again = self._count(clicks.join(outdated, clicks["user_id"] == outdated["key"], "left_semi"), batch)
            counts = added.withColumn("replaces", F.lit(False)).unionByName(again.withColumn("replaces", F.lit(True)))
        self.counts.write(counts, batch)
        if batch % ADD_UP_EVERY == ADD_UP_EVERY - 1:
            self.sums.write(self._totals(batch).withColumn("replaces", F.lit(False)), batch)
        self.published.write(self._changes(batch), batch)

    def _count(self, clicks: DataFrame, batch: int) -> DataFrame:
        """Counts per key and item, each click with the listing version of its time."""
        versions = self.listings.read(batch).withColumnRenamed("msg_key", "lookup_key")
        events = joins.asof_lookup_join(records.click_events(clicks), versions, "listing_id", "event_date", joins.LISTING_ATTRIBUTES)
        return profile.item_stats(events)

    def _outdated_keys(self, batch: int) -> DataFrame | None:
        """Keys with earlier clicks on a listing at or after the time of one of its new changes; None without new changes."""
        changes = self.listings.records.read(batch, batch).groupBy("msg_key").agg(F.min("log_time").alias("since"))
        earliest = changes.agg(F.min("since")).first()[0]
        if earliest is None:
            return None
        earlier = self.clicks.read(last=batch - 1).where(F.col("event_date") >= earliest)  # reaches the files' statistics
        return earlier.join(changes, (F.col("listing_id") == F.col("msg_key")) & (F.col("event_date") >= F.col("since")), "left_semi").select(
            F.col("user_id").alias("key")).distinct()

    def _totals(self, batch: int, keys: DataFrame | None = None) -> DataFrame:
        """All counts up to a batch, of the given keys only if there are any given."""
        added_up = batch // ADD_UP_EVERY * ADD_UP_EVERY - 1
        counts = self.counts.read(added_up + 1, batch)
        if added_up > 0:
            counts = counts.unionByName(self.sums.read(added_up, added_up))
        if keys is not None:
            counts = counts.join(keys, "key", "left_semi")
        replaced = F.max(F.when(F.col("replaces"), F.col("batch"))).over(Window.partitionBy("key"))
        valid = counts.withColumn("replaced", replaced).where("replaced is null or batch >= replaced")
        return valid.groupBy("key", "dim", "item").agg(
            F.sum("n").alias("n"), F.min("first_seq").alias("first_seq"), F.max_by("last_ms", "last_seq").alias("last_ms"), F.max("last_seq").alias("last_seq"))

    def _changes(self, batch: int) -> DataFrame:
        """The profiles that a batch changes, and a deleted record for each that can't be shown any more."""
        keys = self.counts.read(batch, batch).select("key").union(self.users.read(batch, batch).select("msg_key")).distinct()
        log = self.users.read(last=batch)
        users = joins.latest_by_key(log.join(keys, log["msg_key"] == keys["key"], "left_semi"), "user_value").select(
            F.col("key").alias("lookup_key"), "user_name", F.col("title").alias("user_title"), F.col("gender").alias("user_gender"), F.col("city").alias("user_city"))
        folded = profile.profile_record(profile.assemble(self._totals(batch, keys), list(profile.PART_AGGS)))
        shown = joins.attach_users(folded, users).withColumn("deleted", F.lit(False))
        before = self.published.read(last=batch - 1).select("user_id", "deleted", "batch").join(keys, F.col("user_id") == F.col("key"), "left_semi")
        before = before.groupBy("user_id").agg(F.max_by("deleted", "batch").alias("was_deleted")).where("not was_deleted").select(F.col("user_id").alias("was_shown"))
        both = shown.join(before, F.col("user_id") == F.col("was_shown"), "full")
        empty = {name: F.coalesce(name, F.array().cast(PUBLISHED[name].dataType)) for name in PUBLISHED.names if isinstance(PUBLISHED[name].dataType, T.ArrayType)}
        return both.withColumns({"user_id": F.coalesce("user_id", "was_shown"), "deleted": F.coalesce("deleted", F.lit(True)), **empty})

    def changelog(self) -> DataFrame:
        """Every published record with its batch; ``deleted`` marks the end of a profile."""
        return self.published.read()

    def profiles(self) -> DataFrame:
        """The latest published profile of each user that has one."""
        return self.published.latest("user_id").where("not deleted").select(*schemas.PROFILE_COLUMNS)
