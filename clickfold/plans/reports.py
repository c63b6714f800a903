"""Report jobs: listing misses, keys without users, users without clicks, row quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import id_text
from ..operators import checks, profile, records, sketch
from ..sources import tables


def listing_miss_report(spark: SparkSession, root: str) -> DataFrame:
    """Clicked listing ids that match no listing, with the clicks and users they affect."""
    clicks = tables.clicks(spark, root).select("user_id", "listing_id")
    return checks.listing_misses(clicks, tables.listings(spark, root))


def orphan_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Keys with clicks but no user: their profiles are never published."""
    events = records.click_events(tables.clicks(spark, root).select("event_id", "event_date", "user_id"))
    return checks.keys_without_user(profile.activity(events), tables.users(spark, root))


def inactive_users(spark: SparkSession, root: str) -> DataFrame:
    """Users with no click, who therefore have no profile."""
    return checks.users_without_clicks(tables.users(spark, root), tables.clicks(spark, root).select("user_id"))


def clickstream_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the click table breaking each basic expectation of the profile job."""
    return checks.quality_report(tables.clicks(spark, root), tables.users(spark, root), tables.listings(spark, root))


def approx_visited_listing_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visited listings per key, from fixed-size sketches."""
    clicks = tables.clicks(spark, root).select("user_id", "listing_id").where(F.col("user_id").isNotNull())
    return sketch.approx_distinct(clicks, "user_id", "listing_id", "listings_estimate")


def application_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: its views and applications, their users, and the users who applied after a view.

    Clicks are first reduced to one row per listing and user, which keeps a
    much-clicked listing from landing in one task.
    """
    clicks = tables.clicks(spark, root).where(F.col("event_type").isin("LISTING_VIEW", "APPLICATION"))
    viewed, applied = F.col("event_type") == "LISTING_VIEW", F.col("event_type") == "APPLICATION"
    by_user = clicks.groupBy("listing_id", "user_id").agg(
        F.count_if(viewed).alias("views"), F.count_if(applied).alias("applications"),
        F.min(F.when(viewed, F.col("event_id"))).alias("first_view"), F.max(F.when(applied, F.col("event_id"))).alias("last_application"))
    known = F.col("user_id").isNotNull()
    by_listing = by_user.groupBy(F.col("listing_id").alias("lookup_key")).agg(
        F.sum("views").alias("views"), F.count_if(known & (F.col("views") > 0)).alias("viewers"),
        F.sum("applications").alias("applications"), F.count_if(known & (F.col("applications") > 0)).alias("applicants"),
        F.count_if(known & (F.col("last_application") > F.col("first_view"))).alias("converted"))
    listings = tables.listings(spark, root).select("listing_id", id_text("listing_id").alias("lookup_key"))
    counts = ["views", "viewers", "applications", "applicants", "converted"]
    return listings.join(by_listing, "lookup_key", "left").select("listing_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))
