"""Batch profile jobs over a folder of tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame. The plans read only the columns they need and fold clicks before
any join with the user table, so the user join sees one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import fold, joins, profile, records
from ..sources import tables

EVENT_COLUMNS = ["event_id", "event_date", "user_id", "listing_id", "device"]


def click_events(spark: SparkSession, root: str, with_listings: bool = False) -> DataFrame:
    """Keyed clicks (key, seq, ms and the item columns), optionally enriched with listings."""
    events = records.click_events(tables.clicks(spark, root).select(*EVENT_COLUMNS))
    if with_listings:
        events = joins.enrich_with_listings(events, tables.listings(spark, root))
    return events


def actions_count(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per user key, repeated clicks included."""
    return profile.activity(click_events(spark, root)).select("user_id", "actions_count")


def last_action(spark: SparkSession, root: str) -> DataFrame:
    """Epoch milliseconds of each key's last-arrived click (largest event_id)."""
    return profile.activity(click_events(spark, root)).select("user_id", "last_action")


def device_usage(spark: SparkSession, root: str) -> DataFrame:
    """Devices per key with click counts, in first-use order."""
    return profile.fold_parts(click_events(spark, root), ["device_usage"])


def favourite_device(spark: SparkSession, root: str) -> DataFrame:
    """Most used device per key; the earlier first use wins a tie."""
    return profile.fold_parts(click_events(spark, root), ["favourite_device"])


def visited_listings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clicked listing ids per key in first-visit order, matched or not."""
    return profile.fold_parts(click_events(spark, root), ["listings"])


def job_title_scores(spark: SparkSession, root: str) -> DataFrame:
    """Interest per job title: one point per click on a listing with it."""
    return profile.fold_parts(click_events(spark, root, True), ["job_titles_scores"])


def discipline_scores(spark: SparkSession, root: str) -> DataFrame:
    """Interest per discipline: one point per click on a listing with it."""
    return profile.fold_parts(click_events(spark, root, True), ["disciplines_scores"])


def city_scores(spark: SparkSession, root: str) -> DataFrame:
    """Interest per listing city: one point per click on a listing there."""
    return profile.fold_parts(click_events(spark, root, True), ["cities_scores"])


def profile_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Whole profile per key from all clicks, user attributes left null."""
    return profile.fold_profiles(click_events(spark, root, True))


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every known user: fold all clicks, then attach the user's attributes."""
    folded = profile.fold_profiles(click_events(spark, root, True))
    return joins.attach_users(folded, joins.user_lookup(tables.users(spark, root)))


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """How active each known user is and when they last acted."""
    act = profile.activity(click_events(spark, root))
    users = joins.broadcast_if_small(joins.user_lookup(tables.users(spark, root)).select("lookup_key", "user_name"))
    return act.join(users, act["user_id"] == users["lookup_key"], "inner").select(
        "user_id", "user_name", "actions_count", "last_action")


def first_half_cut(spark: SparkSession, root: str) -> int:
    """A cut halfway through the click log's id range (the id range's midpoint)."""
    hi = tables.clicks(spark, root).agg(F.max("event_id")).first()[0]
    return int(hi or 0) // 2


def profile_as_of(spark: SparkSession, root: str, cut: int | None = None) -> DataFrame:
    """Every key's profile after the clicks with event_id <= ``cut`` (default: the id midpoint)."""
    cut = first_half_cut(spark, root) if cut is None else cut
    events = records.click_events(tables.clicks(spark, root).select(*EVENT_COLUMNS).where(F.col("event_id") <= cut))
    events = joins.enrich_with_listings(events, tables.listings(spark, root))
    return profile.fold_profiles(events)


def ordered_fold(spark: SparkSession, root: str) -> DataFrame:
    """The profile's scalar figures computed by a per-event fold in arrival order, per key."""
    events = click_events(spark, root).select("key", "seq", "ms", "device")
    return fold.ordered_fold(events, "key", "seq", fold.scalar_profile_initial, fold.scalar_profile_step,
                             fold.scalar_profile_finish, fold.SCALAR_PROFILE)
