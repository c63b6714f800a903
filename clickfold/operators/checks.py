"""Data checks around the profile job: misses, orphans, inactive users, row quality.

Each check is an anti join or a flagged aggregate over the whole click table.
Dimension id sets are broadcast behind the size check; all counting is
partial-aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import id_text
from .joins import BROADCAST_LIMIT_BYTES, broadcast_if_small

QUALITY_CHECKS = ["null_user_id", "empty_user_id", "unknown_user_id", "null_listing_id",
                  "unknown_listing_id", "null_device", "repeated_event_id"]


def id_texts(df: DataFrame, id_column: str, alias: str = "id_text") -> DataFrame:
    """Distinct ids of a dimension table written as decimal text."""
    return df.select(id_text(id_column).alias(alias)).distinct()


def listing_misses(clicks: DataFrame, listings: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Clicked listing ids that match no listing, with clicks and distinct users per id."""
    known = broadcast_if_small(id_texts(listings, "listing_id"), limit_bytes)
    missing = clicks.where(F.col("listing_id").isNotNull()).join(
        known, F.col("listing_id") == known["id_text"], "left_anti")
    return missing.groupBy("listing_id").agg(F.count(F.lit(1)).alias("clicks"),
                                             F.count_distinct("user_id").alias("users"))


def keys_without_user(activity: DataFrame, users: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Rows of a per-key table whose ``user_id`` equals no user id text."""
    known = broadcast_if_small(id_texts(users, "user_id"), limit_bytes)
    return activity.join(known, activity["user_id"] == known["id_text"], "left_anti")


def users_without_clicks(users: DataFrame, clicks: DataFrame) -> DataFrame:
    """Users whose id text equals no click's user_id exactly."""
    clicked = clicks.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("clicked")).distinct()
    return users.join(clicked, id_text(users["user_id"]) == clicked["clicked"], "left_anti").select(
        "user_id", "user_name")


def quality_report(clicks: DataFrame, users: DataFrame, listings: DataFrame,
                   limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """One row per check with the number of click rows that break it.

    Six checks are flags summed in one pass over the clicks joined to the
    two id sets; repeated event ids come from a count per event_id.
    """
    user_ids = broadcast_if_small(id_texts(users, "user_id", "known_user"), limit_bytes)
    listing_ids = broadcast_if_small(id_texts(listings, "listing_id", "known_listing"), limit_bytes)
    flagged = (clicks.select("user_id", "listing_id", "device")
               .join(user_ids, F.col("user_id") == user_ids["known_user"], "left")
               .join(listing_ids, F.col("listing_id") == listing_ids["known_listing"], "left"))

    def rows(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    counts = flagged.agg(
        rows(F.col("user_id").isNull()).alias("null_user_id"),
        rows(F.col("user_id") == "").alias("empty_user_id"),
        rows(F.col("user_id").isNotNull() & (F.col("user_id") != "") & F.col("known_user").isNull())
        .alias("unknown_user_id"),
        rows(F.col("listing_id").isNull()).alias("null_listing_id"),
        rows(F.col("listing_id").isNotNull() & F.col("known_listing").isNull()).alias("unknown_listing_id"),
        rows(F.col("device").isNull()).alias("null_device"),
    )
    six = counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.coalesce(F.col(name), F.lit(0).cast("bigint")).alias("rows"))
        for name in QUALITY_CHECKS[:-1]])))
    repeated = (clicks.groupBy("event_id").count()
                .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("rows"))
                .select(F.lit("repeated_event_id").alias("check_name"), "rows"))
    return six.unionByName(repeated)
