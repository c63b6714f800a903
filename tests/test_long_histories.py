"""As-of joins where one key has a long history."""

import random
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from clickfold.operators import joins

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
LOG = "log_offset long, log_time timestamp, msg_key string, value struct<city:string>"


def at(second):
    return START + timedelta(seconds=second)


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_segments_give_the_version_of_each_time(spark, size):
    """Equal times across segment ends, deletions, unknown keys, and events before, at and after all changes."""
    rng = random.Random(size)
    changes = [(i, rng.randrange(5, 60), rng.choice("aaaab"), rng.choice([None, f"city {i}"])) for i in range(90)]
    log = spark.createDataFrame([(i, at(t), key, city and (city,)) for i, t, key, city in changes] + [(90, None, "a", ("never",)), (91, at(1), None, ("no key",))], LOG)
    asked = [(key, t) for key in ("a", "b", "c") for t in range(70)] * 2
    events = spark.createDataFrame([(key, at(t), t) for key, t in asked] + [("a", None, -1), (None, at(9), -2)], "key string, time timestamp, t int")
    found = joins.asof_lookup_join(events, joins.validity_intervals(log, "value"), "key", "time", {"city": "city"}, segment_size=size)
    assert found.columns == ["key", "time", "t", "city"]
    expected = []
    for key, t in asked:
        earlier = [(time, i, city) for i, time, own, city in changes if own == key and time <= t]
        expected.append((key, t, max(earlier)[2] if earlier else None))
    order = lambda rows: sorted(rows, key=str)
    assert order((r.key, r.t, r.city) for r in found.collect()) == order(expected + [("a", -1, None), (None, -2, None)])


def test_hundred_thousand_versions_of_one_key(spark):
    versions, clicks = 100_000, 200_000
    log = spark.range(versions).select(
        F.col("id").alias("log_offset"), F.timestamp_seconds(F.col("id") * 7).alias("log_time"), F.lit("k").alias("msg_key"), F.struct(F.col("id").cast("string").alias("city")).alias("value"))
    events = spark.range(clicks).select(F.lit("k").alias("key"), F.timestamp_seconds(F.col("id") * 3).alias("time"), "id")
    begun = time.monotonic()
    found = joins.asof_lookup_join(events, joins.validity_intervals(log, "value"), "key", "time", {"city": "city"})
    wrong = found.where(~F.col("city").eqNullSafe((F.floor(F.col("id") * 3 / 7)).cast("string"))).count()
    assert wrong == 0 and found.count() == clicks
    assert time.monotonic() - begun < 60  # comparing all pairs takes many minutes
