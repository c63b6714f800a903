"""The profile update rules on small hand-built rows, one rule per test, plus edge cases."""

import datetime as dt

import pytest

from clickfold import schemas
from clickfold.operators import joins, profile

EVENT_DDL = ("key string, seq bigint, ms bigint, device string, listing_id string, "
             "listing_job_title string, listing_discipline string, listing_city string")


def stored(spark, **fields):
    base = {"user_id": "1", "actions_count": 0, "last_action": 0, "favourite_device": None, "device_usage": [],
            "listings": [], "user_name": None, "user_title": None, "user_gender": None, "user_city": None,
            "job_titles_scores": [], "disciplines_scores": [], "cities_scores": []}
    base.update(fields)
    return spark.createDataFrame([base], schemas.PROFILE)


def events(spark, *rows):
    full = [(r.get("key", "1"), r["seq"], r.get("ms", 1000 * r["seq"]), r.get("device"), r.get("listing"),
             r.get("title"), r.get("discipline"), r.get("city")) for r in rows]
    return spark.createDataFrame(full, EVENT_DDL)


def devices(row):
    return [(d["device"], d["actions_count"]) for d in row["device_usage"]]


def scores(row, name):
    return [(s["item_value"], s["item_score"]) for s in row[name]]


def test_user_attributes_are_copied(spark):
    users = spark.createDataFrame([(1, "name", "title", "gender", "city")], schemas.USER)
    row = joins.attach_users(stored(spark, user_name="old"), joins.user_lookup(users)).collect()[0]
    assert (row["user_name"], row["user_title"], row["user_gender"], row["user_city"]) == (
        "name", "title", "gender", "city")


def test_user_attributes_overwritten_with_null(spark):
    users = spark.createDataFrame([(1, "name", "", "U", None)], schemas.USER)
    row = joins.attach_users(stored(spark, user_city="Paris"), joins.user_lookup(users)).collect()[0]
    assert row["user_city"] is None and row["user_title"] == ""


def folded(spark, *rows):
    return profile.fold_profiles(events(spark, *rows)).collect()


def test_last_action_follows_arrival(spark):
    row = folded(spark, {"seq": 1, "ms": 2000}, {"seq": 2, "ms": 1000})[0]
    assert row["last_action"] == 1000


def test_tie_goes_to_first_seen_device(spark):
    row = folded(spark, *[{"seq": i, "device": d} for i, d in enumerate(["MOBILE", "DESKTOP", "DESKTOP", "MOBILE"])])[0]
    assert devices(row) == [("MOBILE", 2), ("DESKTOP", 2)] and row["favourite_device"] == "MOBILE"


def test_only_null_devices(spark):
    row = folded(spark, {"seq": 1}, {"seq": 2})[0]
    assert row["device_usage"] == [] and row["favourite_device"] is None


def test_repeat_visit_scores_but_lists_once(spark):
    row = folded(spark, {"seq": 1, "listing": "5", "title": "t"}, {"seq": 2, "listing": "5", "title": "t"})[0]
    assert row["listings"] == ["5"] and scores(row, "job_titles_scores") == [("t", 2.0)]


def test_same_click_twice_counts_twice(spark):
    row = folded(spark, {"seq": 3, "device": "D"}, {"seq": 3, "device": "D"})[0]
    assert row["actions_count"] == 2 and devices(row) == [("D", 2)]


def test_exact_text_keys_and_items(spark):
    rows = folded(spark, {"key": "301", "seq": 1, "device": "DESKTOP"}, {"key": " 301", "seq": 2, "device": "DESKTOP "},
                  {"key": "", "seq": 3, "device": "Desktop"})
    assert {r["user_id"]: devices(r) for r in rows} == {
        "301": [("DESKTOP", 1)], " 301": [("DESKTOP ", 1)], "": [("Desktop", 1)]}


def test_padded_listing_id_misses(spark):
    clicks = spark.createDataFrame([("1", 1, 0, None, "007", None, None, None)], EVENT_DDL).drop(
        "listing_job_title", "listing_discipline", "listing_city")
    listings = spark.createDataFrame([(7, "t", "d", "c")], schemas.LISTING)
    row = joins.enrich_with_listings(clicks, listings).collect()[0]
    assert row["listing_job_title"] is None


def test_asof_sees_change_at_same_time_and_larger_offset_wins(spark):
    log = spark.createDataFrame([
        (1, dt.datetime(2026, 1, 1), "5", (5, "a", "d", "Paris")),
        (3, dt.datetime(2026, 1, 2), "5", (5, "a", "d", "Berlin")),
        (2, dt.datetime(2026, 1, 2), "5", (5, "a", "d", "Rome")),
    ], schemas.LISTING_LOG)
    clicks = spark.createDataFrame([
        (1, dt.datetime(2025, 12, 31), "5"),
        (2, dt.datetime(2026, 1, 1, 12), "5"),
        (3, dt.datetime(2026, 1, 2), "5"),
    ], "event_id bigint, event_date timestamp, listing_id string")
    got = {r["event_id"]: r["listing_city"] for r in joins.enrich_with_listing_log(clicks, log).collect()}
    assert got == {1: None, 2: "Paris", 3: "Berlin"}
