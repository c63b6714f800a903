"""Batch profile jobs against their reference SQL, on the small tables and the odd ones."""

import os

import pytest

from clickfold.operators import columnar, profile
from clickfold.plans import profiles, profiles_sql
from helpers import assert_same, spark_rows, sql_rows

CASES = [
    (profiles.actions_count, profiles_sql.ACTIONS_COUNT_SQL),
    (profiles.last_action, profiles_sql.LAST_ACTION_SQL),
    (profiles.device_usage, profiles_sql.DEVICE_USAGE_SQL),
    (profiles.favourite_device, profiles_sql.FAVOURITE_DEVICE_SQL),
    (profiles.visited_listings, profiles_sql.VISITED_LISTINGS_SQL),
    (profiles.job_title_scores, profiles_sql.JOB_TITLE_SCORES_SQL),
    (profiles.discipline_scores, profiles_sql.DISCIPLINE_SCORES_SQL),
    (profiles.city_scores, profiles_sql.CITY_SCORES_SQL),
    (profiles.profile_aggregate, profiles_sql.PROFILE_AGGREGATE_SQL),
    (profiles.user_profiles, profiles_sql.USER_PROFILES_SQL),
    (profiles.user_activity, profiles_sql.USER_ACTIVITY_SQL),
    (profiles.profile_as_of, profiles_sql.PROFILE_AS_OF_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    root = os.path.join(data_dir, scale)
    assert_same(spark_rows(job(spark, root)), sql_rows(root, sql))


def test_ordered_fold_equals_the_aggregate(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    folded = spark_rows(profiles.ordered_fold(spark, root))
    agg = profiles.profile_aggregate(spark, root).select("user_id", "actions_count", "last_action", "favourite_device")
    assert_same(folded, spark_rows(agg))


def test_only_whole_clicks_carry_the_last_click(spark):
    """Clicks are made up. What an item doesn't need isn't shuffled with it."""
    clicks = spark.createDataFrame([("a", 1, 10, "x"), ("a", 3, 5, "x"), ("a", 2, 20, None)], "key string, seq long, ms long, device string")
    rows = {(r.dim, r.item): (r.n, r.first_seq, r.last_seq, r.last_ms) for r in profile.item_stats(clicks, ("device",)).collect()}
    assert rows == {(0, None): (3, 1, 3, 5), (1, "x"): (2, 1, None, None)}


def test_whole_profiles_fold_clicks_without_a_row_per_item(spark):
    """Keys with few clicks are folded in one task each and busy ones over tasks; both give the same profile."""
    clicks = spark.range(60).selectExpr(
        "if(id % 3 = 0, 'busy', concat('u', id % 7)) as key", "100 - id as seq", "id as ms", "if(id % 5 = 0, null, concat('d', id % 4)) as device",
        "if(id % 7 = 3, null, concat('l', id % 9)) as listing_id", "if(id % 2 = 0, concat('t', id % 6), null) as listing_job_title",
        "cast(null as string) as listing_discipline", "concat('c', id % 2) as listing_city")
    parts = profile.profile_record(profile.fold_parts(clicks, list(profile.PART_AGGS))).orderBy("user_id").collect()
    whole = profile.fold_profiles(clicks)
    assert "Generate" not in whole._jdf.queryExecution().optimizedPlan().toString()
    assert whole.orderBy("user_id").collect() == profile.fold_profiles(clicks, task_clicks=10).orderBy("user_id").collect() == parts
    assert whole.schema == profile.fold_profiles(clicks.limit(0)).schema and profile.fold_profiles(clicks.limit(0)).count() == 0


def test_stored_counts_add_up_to_whole_profiles(spark):
    """Clicks are made up. They are counted few at a time, so keys have several rows, and added up a few keys at a time."""
    clicks = spark.range(90).selectExpr(
        "if(id % 3 = 0, 'busy', concat('u', id % 7)) as key", "100 - id as seq", "id as ms", "if(id % 5 = 0, null, concat('d', id % 4)) as device",
        "if(id % 7 = 3, null, concat('l', id % 9)) as listing_id", "if(id % 2 = 0, concat('t', id % 6), null) as listing_job_title",
        "cast(null as string) as listing_discipline", "concat('c', id % 2) as listing_city").repartition(3)
    parts = profile.fold_parts(clicks, list(profile.PART_AGGS)).orderBy("user_id").collect()
    counts = columnar.count_items(clicks, profile.DIMENSIONS, held=10)
    assert "Generate" not in counts._jdf.queryExecution().optimizedPlan().toString()
    again = columnar.map_counts(counts, profile.DIMENSIONS, columnar.item_counts(profile.DIMENSIONS), columnar.COUNTS)
    assert again.where("key = 'busy'").count() == 5  # nothing for the disciplines
    make = columnar.whole_profiles(profile.DIMENSIONS, profile.SCORE_DIMENSIONS)
    for stored in (counts, again):
        for held in (1, 1 << 20):
            assert columnar.map_counts(stored, profile.DIMENSIONS, make, profile.PARTS, held).orderBy("user_id").collect() == parts
    batches = counts.coalesce(1).sortWithinPartitions("key").toArrow().to_batches(max_chunksize=3)
    held = [set(part.keys.to_pylist()) for part in columnar.whole_keys(1, {column: number for number, column in profile.DIMENSIONS.values()})(iter(batches))]
    assert len(held) > 2 and sum(map(len, held)) == len(set().union(*held)) == len(parts)
