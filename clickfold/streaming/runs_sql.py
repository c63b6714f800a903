"""Reference SQL of the streaming jobs' final results: the batch answers they must equal."""

from __future__ import annotations

from ..plans.lookups_sql import ENRICH_CLICKS_ASOF_SQL
from ..plans.profiles_sql import PROFILE_AGGREGATE_SQL, PROFILE_BACKFILL_SQL, _events, _FOLD
from ..plans.exports_sql import DOCUMENT_UPSERT_SQL

STREAM_SCAN_CLICKS_SQL = """
SELECT user_id AS key, event_id AS seq, event_id, event_type, event_date, user_id, listing_id, device
FROM clickstream"""

STREAM_PROFILES_SQL = PROFILE_AGGREGATE_SQL
STREAM_RESTART_SQL = PROFILE_AGGREGATE_SQL

STREAM_LATE_EVENTS_SQL = """
WITH k AS (
  SELECT user_id, count(*) AS actions_count, arg_max(epoch_us(event_date) // 1000, event_id) AS last_action,
         max(epoch_us(event_date) // 1000) AS latest_event
  FROM clickstream WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, actions_count, last_action, latest_event, last_action < latest_event AS behind FROM k"""

STREAM_USER_UPDATES_SQL = "WITH" + _events() + ", " + _FOLD + """,
lu AS (
  SELECT msg_key, arg_max({'v': user_value}, log_offset).v AS v
  FROM user_log WHERE msg_key IS NOT NULL GROUP BY msg_key
)
SELECT p.user_id, p.actions_count, p.last_action, p.favourite_device, p.device_usage, p.listings,
       lu.v.user_name AS user_name, lu.v.title AS user_title, lu.v.gender AS user_gender, lu.v.city AS user_city,
       p.job_titles_scores, p.disciplines_scores, p.cities_scores
FROM prof p JOIN lu ON p.user_id = lu.msg_key
WHERE lu.v IS NOT NULL"""

STREAM_USER_PROFILES_SQL = PROFILE_BACKFILL_SQL
STREAM_ENRICH_SQL = ENRICH_CLICKS_ASOF_SQL
STREAM_DOCUMENT_UPSERT_SQL = DOCUMENT_UPSERT_SQL

STREAM_IMPORT_CLICKSTREAM_SQL = """
SELECT user_id AS key, CAST(1 AS BIGINT) AS poll, event_id, event_type, event_date, user_id, listing_id, device
FROM clickstream"""

END_TO_END_PROFILES_SQL = f"""
WITH bp AS ({PROFILE_BACKFILL_SQL})
SELECT user_id AS doc_id, user_id, actions_count, epoch_ms(last_action) AS last_action, favourite_device,
       device_usage, listings
FROM bp"""
