"""Joins of the profile job: lookup, as-of lookup and table-table joins.

Dimension sides are broadcast only when Catalyst's size estimate of the
side is under a limit; beyond it the join is left to Spark's shuffle joins,
which adaptive execution may still turn into a broadcast at runtime once the
real size is known, or split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import id_text

# Largest estimated size of a side that is broadcast by hint.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Versions of one key that an event is compared with at most.
SEGMENT_SIZE = 256

LISTING_ATTRIBUTES = {"listing_job_title": "job_title", "listing_discipline": "discipline", "listing_city": "city"}


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a plan, or None where the session cannot tell."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only for a side whose estimated size is under ``limit_bytes``."""
    size = estimated_bytes(df)
    if size is not None and size <= limit_bytes:
        return F.broadcast(df)
    return df


def latest_by_key(log: DataFrame, value: str, key: str = "msg_key", order: str = "log_offset") -> DataFrame:
    """The table a keyed change log describes: the latest record per key.

    Records with a null key are ignored. The record with the largest
    ``order`` wins; when its value is null (a tombstone) the key is absent,
    whatever came before. The winner is chosen first and tombstones dropped
    after, so a delete is never undone by an older value. Returns ``key``,
    the value's fields and the winner's ``order`` column.
    """
    winner = (log.where(F.col(key).isNotNull())
              .groupBy(F.col(key).alias("key"))
              .agg(F.max_by(F.struct(F.col(value).alias("v"), F.col(order).alias("o")), F.col(order)).alias("w")))
    fields = log.schema[value].dataType.fieldNames()
    return (winner.where(F.col("w.v").isNotNull())
            .select("key", *[F.col("w.v").getField(f).alias(f) for f in fields], F.col("w.o").alias(order)))


def listing_lookup(listings: DataFrame) -> DataFrame:
    """The listing table as a lookup by id text: ``lookup_key`` and the three attributes."""
    return listings.select(id_text("listing_id").alias("lookup_key"),
                           *[F.col(src).alias(dst) for dst, src in LISTING_ATTRIBUTES.items()])


def lookup_join(events: DataFrame, lookup: DataFrame, on: Column | str,
                limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Left equi-join of events to a lookup table keyed by ``lookup_key``.

    ``on`` is the events' join key (a column or column name); every event
    stays, with the lookup's columns null on a miss. A null key never matches.
    """
    on = F.col(on) if isinstance(on, str) else on
    lookup = broadcast_if_small(lookup, limit_bytes)
    return events.join(lookup, on == lookup["lookup_key"], "left").drop("lookup_key")


def enrich_with_listings(events: DataFrame, listings: DataFrame,
                         limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Add the clicked listing's job title, discipline and city (null on a miss)."""
    return lookup_join(events, listing_lookup(listings), F.col("listing_id"), limit_bytes)


def validity_intervals(log: DataFrame, value: str, key: str = "msg_key", time: str = "log_time",
                       order: str = "log_offset") -> DataFrame:
    """Turn a keyed change log into validity intervals per key.

    Versions of a key are ordered by (time, order). Each is valid from its
    time until the next version's time; with equal times the later version
    wins, and the earlier one gets an empty interval. A tombstone becomes an
    interval whose value is null. Returns ``lookup_key``, ``valid_from``,
    ``valid_to`` (null: open) and the value's fields.
    """
    w = Window.partitionBy(key).orderBy(F.col(time), F.col(order))
    fields = log.schema[value].dataType.fieldNames()
    return (log.where(F.col(key).isNotNull())
            .select(F.col(key).alias("lookup_key"), F.col(time).alias("valid_from"),
                    F.lead(F.col(time)).over(w).alias("valid_to"),
                    *[F.col(value).getField(f).alias(f) for f in fields]))


def history_segments(intervals: DataFrame, size: int, limit_bytes: int) -> tuple[DataFrame, DataFrame | None]:
    """Cut the histories of keys with more than ``size`` versions into segments of ``size``.

    Returns the intervals with their ``segment`` and, per long key, the sorted
    times at which its segments begin (None without long keys). The other
    keys are one segment, number 0. The times are broadcast if they fit
    ``limit_bytes``, which the number of versions tells beforehand.
    """
    long = (intervals.groupBy("lookup_key").agg(F.count("*").alias("n")).where(F.col("n") > size)
            .agg(F.sum("n").alias("versions"), F.sum(F.octet_length("lookup_key") + 32).alias("key_bytes")).first())
    if not long.versions:
        return intervals.withColumn("segment", F.lit(0)), None
    order = Window.partitionBy("lookup_key").orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    place = F.row_number().over(order) - 1
    numbered = intervals.where(F.col("valid_from").isNotNull()).withColumn("place", place)
    begins = (numbered.where((F.col("place") > 0) & (F.col("place") % size == 0)).groupBy(F.col("lookup_key").alias("long_key"))
              .agg(F.array_sort(F.collect_list("valid_from")).alias("begins")))
    begins = F.broadcast(begins) if long.versions // size * 8 + long.key_bytes <= limit_bytes else begins
    return numbered.withColumn("segment", F.floor(F.col("place") / size).cast("int")).drop("place"), begins


def count_up_to(times: Column, at: Column) -> Column:
    """How many of the sorted ``times`` aren't after ``at``, by binary search (0 for null times)."""
    steps = F.array(*[F.lit(1 << bit) for bit in range(30, -1, -1)])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(times, n + step - 1) <= at, n + step).otherwise(n))


def asof_lookup_join(events: DataFrame, intervals: DataFrame, on: Column | str, at: Column | str,
                     attributes: dict[str, str], limit_bytes: int = BROADCAST_LIMIT_BYTES,
                     segment_size: int = SEGMENT_SIZE) -> DataFrame:
    """Left as-of join: each event sees the version valid at its time ``at``.

    A change logged at the event's exact time is seen. Each event matches at
    most one interval, so the join is an equi-join on the key with a range
    condition and never multiplies events.

    An event is compared with each version that shares its join key. Keys with
    more than ``segment_size`` versions are therefore cut into segments of
    time, and the segment becomes part of the join key. That also spreads the
    events of such a key over tasks.
    """
    on = F.col(on) if isinstance(on, str) else on
    at = F.col(at) if isinstance(at, str) else at
    versions, begins = history_segments(
        intervals.select("lookup_key", "valid_from", "valid_to",
                         *[F.col(src).alias(dst) for dst, src in attributes.items()]), segment_size, limit_bytes)
    side = broadcast_if_small(versions, limit_bytes)
    cond = ((on == side["lookup_key"]) & (side["valid_from"] <= at)
            & (side["valid_to"].isNull() | (at < side["valid_to"])))
    if begins is not None:
        events = events.join(begins, on == F.col("long_key"), "left")
        events = events.withColumn("event_segment", F.when(F.col("long_key").isNull(), 0).otherwise(count_up_to(F.col("begins"), at))).drop("long_key", "begins")
        cond = cond & (F.col("event_segment") == side["segment"])
    return events.join(side, cond, "left").drop("lookup_key", "valid_from", "valid_to", "segment", "event_segment")


def enrich_with_listing_log(events: DataFrame, listing_log: DataFrame,
                            limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Add the attributes of the listing version current at each click's event_date."""
    return asof_lookup_join(events, validity_intervals(listing_log, "listing_value"), F.col("listing_id"),
                            F.col("event_date"), LISTING_ATTRIBUTES, limit_bytes)


def user_lookup(users: DataFrame) -> DataFrame:
    """The user table keyed by id text with profile attribute names."""
    return users.select(id_text("user_id").alias("lookup_key"), F.col("user_name"),
                        F.col("title").alias("user_title"), F.col("gender").alias("user_gender"),
                        F.col("city").alias("user_city"))


def attach_users(profiles: DataFrame, users: DataFrame, key: str = "user_id",
                 limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Inner join of profiles to users; the four user attributes are overwritten.

    A null or empty user value replaces the profile's value too. Profiles
    without a user and users without a profile are left out. The profile
    side keeps the partitioning by key it had from the fold, so only the user
    side moves when the join shuffles.
    """
    side = broadcast_if_small(users, limit_bytes)
    attrs = ["user_name", "user_title", "user_gender", "user_city"]
    base = profiles.drop(*attrs)
    joined = base.join(side, base[key] == side["lookup_key"], "inner")
    return joined.select(*profiles.columns)
