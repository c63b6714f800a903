"""The profile fold: every click of a user folded into one profile record.

The fold reads like a sequential loop over a user's clicks, but it depends on
order only through "first seen" and "last arrived", and both are a min or max
over the arrival order ``seq``. So it runs as two plain aggregations:

1. Each click is unpivoted into one row per item dimension - device, listing
   id, job title, discipline, city - plus a row for the click as a whole.
   Null items are dropped (they count as an action but touch no counter).
2. Group by (key, dimension, item): click count ``n`` and first ``seq``; for
   the whole-click row also the time of the click with the largest ``seq``.
3. Group by key: each dimension's rows, sorted by first ``seq``, become the
   profile's arrays; the favourite device is the device with most clicks,
   the one seen first on a tie.

Both steps aggregate partially before their shuffle, so a user with a huge
share of all clicks is reduced to one row per distinct item on every map
task; memory per user follows its distinct items, not its clicks.

``fold_profiles`` folds only the busiest keys this way, see ``columnar``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.columns import typed_null
from . import columnar

# Item dimensions of the profile: dimension number and the enriched click
# column that holds the item. Number 0 is the click itself.
DIMENSIONS = {
    "device": (1, "device"),
    "listing": (2, "listing_id"),
    "job_title": (3, "listing_job_title"),
    "discipline": (4, "listing_discipline"),
    "city": (5, "listing_city"),
}
SCORE_DIMENSIONS = {"job_titles_scores": "job_title", "disciplines_scores": "discipline", "cities_scores": "city"}
ALL_DIMENSIONS = tuple(DIMENSIONS)
CLICK_DIM = 0


def item_stats(events: DataFrame, dims: tuple[str, ...] = ALL_DIMENSIONS) -> DataFrame:
    """Per (key, dim, item): ``n``, ``first_seq``, ``last_seq``, ``last_ms``.

    ``events`` needs ``key``, ``seq``, ``ms`` and the item columns of
    ``dims``. Every key gets a dim-0 row whose ``n`` counts all its clicks
    and whose ``last_ms`` is the time of its click with the largest ``seq``.
    Items have no last click: no profile needs it, and it would be shuffled.
    The result is mergeable: two sets of stats over disjoint clicks combine
    with sum, min, max and max_by.
    """
    entries = [F.struct(F.lit(CLICK_DIM).alias("dim"), typed_null("string").alias("item"))]
    for name in dims:
        number, column = DIMENSIONS[name]
        entries.append(F.struct(F.lit(number).alias("dim"), F.col(column).alias("item")))
    rows = events.select("key", "seq", "ms", F.inline(F.array(*entries)))
    rows = rows.where((F.col("dim") == CLICK_DIM) | F.col("item").isNotNull())
    click_seq = F.when(F.col("dim") == CLICK_DIM, F.col("seq"))
    return rows.groupBy("key", "dim", "item").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("seq").alias("first_seq"),
        F.max(click_seq).alias("last_seq"),
        F.max_by("ms", click_seq).alias("last_ms"),
    )


def _in_dim(name: str) -> Column:
    return F.col("dim") == DIMENSIONS[name][0]


def _ordered(name: str, *fields: Column) -> Column:
    """The dimension's entries as an array sorted by first seq."""
    entry = F.when(_in_dim(name), F.struct(F.col("first_seq").alias("o"), *fields))
    return F.sort_array(F.collect_list(entry))


def device_usage_agg() -> Column:
    arr = _ordered("device", F.col("item"), F.col("n"))
    return F.transform(arr, lambda x: F.struct(x["item"].alias("device"), x["n"].alias("actions_count")))


def listings_agg() -> Column:
    return F.transform(_ordered("listing", F.col("item")), lambda x: x["item"])


def scores_agg(name: str) -> Column:
    arr = _ordered(name, F.col("item"), F.col("n"))
    return F.transform(arr, lambda x: F.struct(x["item"].alias("item_value"),
                                               x["n"].cast(T.DoubleType()).alias("item_score")))


def favourite_agg() -> Column:
    """Device with most clicks; on a tie the one whose first click came first."""
    return F.min_by(F.when(_in_dim("device"), F.col("item")),
                    F.when(_in_dim("device"), F.struct((-F.col("n")).alias("neg_n"), F.col("first_seq"))))


def actions_count_agg() -> Column:
    return F.max(F.when(F.col("dim") == CLICK_DIM, F.col("n")))


def last_action_agg() -> Column:
    return F.max(F.when(F.col("dim") == CLICK_DIM, F.col("last_ms")))


PART_AGGS = {
    "actions_count": actions_count_agg,
    "last_action": last_action_agg,
    "favourite_device": favourite_agg,
    "device_usage": device_usage_agg,
    "listings": listings_agg,
    "job_titles_scores": lambda: scores_agg("job_title"),
    "disciplines_scores": lambda: scores_agg("discipline"),
    "cities_scores": lambda: scores_agg("city"),
}
PART_DIMS = {
    "actions_count": (), "last_action": (), "favourite_device": ("device",), "device_usage": ("device",),
    "listings": ("listing",), "job_titles_scores": ("job_title",), "disciplines_scores": ("discipline",),
    "cities_scores": ("city",),
}


#: What the fold of a key's clicks gives of its profile.
PARTS = T.StructType([schemas.PROFILE[name] for name in ("user_id", *PART_AGGS)])


def assemble(stats: DataFrame, parts: list[str]) -> DataFrame:
    """One row per key with the requested profile parts, from item stats."""
    aggs = [PART_AGGS[p]().alias(p) for p in parts]
    return stats.groupBy(F.col("key").alias("user_id")).agg(*aggs)


def fold_parts(events: DataFrame, parts: list[str]) -> DataFrame:
    """The requested profile parts per key, computing only the dimensions they need."""
    dims = tuple(d for d in ALL_DIMENSIONS if any(d in PART_DIMS[p] for p in parts))
    return assemble(item_stats(events, dims), parts)


def profile_record(df: DataFrame) -> DataFrame:
    """Select the profile columns in order; absent user attributes become null."""
    cols = []
    for field in schemas.PROFILE.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name))
        else:
            cols.append(typed_null(field.dataType).alias(field.name))
    return df.select(*cols)


def fold_profiles(events: DataFrame, task_clicks: int = columnar.TASK_CLICKS) -> DataFrame:
    """Whole profiles per key with the user attributes left null."""
    columns = events.select("key", "seq", "ms", *[column for _, column in DIMENSIONS.values()])
    whole, busy = columnar.split_busy(columns, task_clicks)
    profiles = columnar.map_clicks(whole, columnar.whole_profiles(DIMENSIONS, SCORE_DIMENSIONS), PARTS)
    return profile_record(profiles if busy is None else profiles.unionByName(fold_parts(busy, list(PART_AGGS))))


def activity(events: DataFrame) -> DataFrame:
    """Clicks per key and the time of the last-arrived click, in one aggregation."""
    return events.groupBy(F.col("key").alias("user_id")).agg(
        F.count(F.lit(1)).alias("actions_count"), F.max_by("ms", "seq").alias("last_action"))
