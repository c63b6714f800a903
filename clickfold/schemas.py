"""Record types of the profile job.

Ids are text in clicks and integers in the dimension tables; they meet as
text, with the dimension id written in decimal. Ids are 64-bit throughout.
"""

from __future__ import annotations

from pyspark.sql import types as T

CLICK_COLUMNS = ["event_id", "event_type", "event_date", "user_id", "listing_id", "device"]
USER_COLUMNS = ["user_id", "user_name", "title", "gender", "city"]
LISTING_COLUMNS = ["listing_id", "job_title", "discipline", "city"]

CLICK = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_date", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("listing_id", T.StringType()),
    T.StructField("device", T.StringType()),
])

USER = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()),
])

LISTING = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("discipline", T.StringType()),
    T.StructField("city", T.StringType()),
])

USER_LOG = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("user_value", USER),
])

LISTING_LOG = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("listing_value", LISTING),
])

PROFILE_LOG = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

DEVICE_USAGE = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("actions_count", T.LongType()),
])

ITEM_WITH_SCORE = T.StructType([
    T.StructField("item_value", T.StringType()),
    T.StructField("item_score", T.DoubleType()),
])

SCORE_ARRAYS = ["job_titles_scores", "disciplines_scores", "cities_scores"]
USER_ATTRIBUTES = ["user_name", "user_title", "user_gender", "user_city"]

PROFILE = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("actions_count", T.LongType()),
    T.StructField("last_action", T.LongType()),
    T.StructField("favourite_device", T.StringType()),
    T.StructField("device_usage", T.ArrayType(DEVICE_USAGE)),
    T.StructField("listings", T.ArrayType(T.StringType())),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_title", T.StringType()),
    T.StructField("user_gender", T.StringType()),
    T.StructField("user_city", T.StringType()),
    T.StructField("job_titles_scores", T.ArrayType(ITEM_WITH_SCORE)),
    T.StructField("disciplines_scores", T.ArrayType(ITEM_WITH_SCORE)),
    T.StructField("cities_scores", T.ArrayType(ITEM_WITH_SCORE)),
])
PROFILE_COLUMNS = PROFILE.fieldNames()

# Enriched click: the click nested whole, then the listing's attributes.
ENRICHED_COLUMNS = ["key", "clickstream_event", "listing_job_title", "listing_discipline", "listing_city"]

# Record names and version under which imported values are tagged and
# profiles are stored as Avro.
NAMESPACE = "com.github.clickfold"
CLICK_RECORD = f"{NAMESPACE}.Clickstream"
USER_RECORD = f"{NAMESPACE}.User"
LISTING_RECORD = f"{NAMESPACE}.Listing"
PROFILE_RECORD = "UserProfile"
SCHEMA_VERSION = 1

# Search index names and document type of the two exports.
PROFILE_INDEX = "user-profile-avro"
PROFILE_DOC_TYPE = "user-profile"
SUMMARY_INDEX = "user-profile-json"
SUMMARY_ID_PREFIX = "user-profile-json-v01"
