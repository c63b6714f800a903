"""Jobs around the lookup tables: change logs as tables, enrichment, as-of profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import history, joins, profile, records
from ..session import run_folder
from ..sources import tables
from .profiles import EVENT_COLUMNS


def latest_users(spark: SparkSession, root: str) -> DataFrame:
    """The user change log as a table: latest record per key, tombstoned keys removed."""
    return joins.latest_by_key(tables.user_log(spark, root), "user_value")


def latest_listings(spark: SparkSession, root: str) -> DataFrame:
    """The listing change log as a lookup table; joins broadcast it when its size allows."""
    return joins.latest_by_key(tables.listing_log(spark, root), "listing_value")


def _enriched_record(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("user_id").alias("key"),
        F.struct(*[F.col(c) for c in schemas.CLICK_COLUMNS]).alias("clickstream_event"),
        "listing_job_title", "listing_discipline", "listing_city")


def enrich_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Every keyed click with its listing's attributes from the current listing table."""
    keyed = tables.clicks(spark, root).where(F.col("user_id").isNotNull())
    return _enriched_record(joins.enrich_with_listings(keyed, tables.listings(spark, root)))


def enrich_clicks_asof(spark: SparkSession, root: str) -> DataFrame:
    """Every keyed click with the listing version current at its event time."""
    keyed = tables.clicks(spark, root).where(F.col("user_id").isNotNull())
    return _enriched_record(joins.enrich_with_listing_log(keyed, tables.listing_log(spark, root)))


def asof_events(spark: SparkSession, root: str) -> DataFrame:
    """Keyed clicks enriched with the listing version current at each click's time."""
    events = records.click_events(tables.clicks(spark, root).select(*EVENT_COLUMNS))
    return joins.enrich_with_listing_log(events, tables.listing_log(spark, root))


def user_profiles_asof(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of known users with every click scored against the listing version of its time."""
    folded = profile.fold_profiles(asof_events(spark, root))
    return joins.attach_users(folded, joins.user_lookup(tables.users(spark, root)))


def profiles_with_users(spark: SparkSession, root: str) -> DataFrame:
    """Stored profiles joined to the user table, user attributes overwritten."""
    return joins.attach_users(tables.profile_snapshot(spark, root), joins.user_lookup(tables.users(spark, root)))


def latest_user_lookup(user_log: DataFrame) -> DataFrame:
    """The latest user per key from the change log, shaped for the user join."""
    latest = joins.latest_by_key(user_log, "user_value")
    return latest.select(F.col("key").alias("lookup_key"), "user_name", F.col("title").alias("user_title"),
                         F.col("gender").alias("user_gender"), F.col("city").alias("user_city"))


def backfill_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The profile state the streaming job holds at the end of the logs, as a DataFrame."""
    folded = profile.fold_profiles(asof_events(spark, root))
    return joins.attach_users(folded, latest_user_lookup(tables.user_log(spark, root)))


def write_keyed_snapshot(df: DataFrame, path: str, key: str = "user_id") -> None:
    """Write profiles as a snapshot sorted by key inside each file.

    The fold leaves rows hash-partitioned by key, so every file holds a
    disjoint set of keys with no further shuffle.
    """
    df.sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def profile_backfill(spark: SparkSession, root: str, snapshot_path: str | None = None) -> DataFrame:
    """Recompute the streaming profile state in one batch and write it as a keyed snapshot."""
    path = snapshot_path or f"{run_folder(spark, 'profile-backfill')}/snapshot"
    write_keyed_snapshot(backfill_profiles(spark, root), path)
    return spark.read.schema(schemas.PROFILE).parquet(path)


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Each key's running figures after every click, in arrival order."""
    events = records.click_events(tables.clicks(spark, root).select("event_id", "event_date", "user_id", "device"))
    return history.running_profile(events)
