"""Reference SQL of the lasting jobs' results once they have read all rows."""

from __future__ import annotations

from ..plans.profiles_sql import PROFILE_BACKFILL_SQL

PROFILE_SERVICE_SQL = PROFILE_BACKFILL_SQL

STREAM_LISTING_HISTORY_SQL = """
WITH last AS (
  SELECT msg_key, log_time, arg_max({'v': listing_value}, log_offset).v AS v FROM listing_log WHERE msg_key IS NOT NULL GROUP BY ALL
),
attributes AS (
  SELECT msg_key, log_time, v IS NOT NULL AS there, v.job_title AS job_title, v.discipline AS discipline, v.city AS city FROM last
),
marked AS (
  SELECT *, (there, coalesce(job_title, chr(1)), coalesce(discipline, chr(1)), coalesce(city, chr(1))) AS mark FROM attributes
),
starts AS (
  SELECT * FROM (SELECT *, lag(mark) OVER (PARTITION BY msg_key ORDER BY log_time) AS before FROM marked) WHERE before IS NULL OR before <> mark
),
spans AS (
  SELECT *, lead(log_time) OVER (PARTITION BY msg_key ORDER BY log_time) AS valid_to FROM starts
)
SELECT msg_key, log_time AS valid_from, valid_to, job_title, discipline, city FROM spans WHERE there"""

STREAM_ORDERED_FOLD_SQL = """
WITH used AS (
  SELECT user_id, event_id, device, lag(device) OVER (PARTITION BY user_id ORDER BY event_id) AS before
  FROM clickstream WHERE user_id IS NOT NULL AND device IS NOT NULL
),
switches AS (
  SELECT user_id, count(*) FILTER (device <> before) AS device_switches, arg_max(device, event_id) AS last_device FROM used GROUP BY user_id
),
clicks AS (SELECT user_id, count(*) AS actions_count FROM clickstream WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, actions_count, coalesce(device_switches, 0) AS device_switches, last_device FROM clicks LEFT JOIN switches USING (user_id)"""

STATE_ENTRIES_SQL = """
WITH clicks AS (
  SELECT c.user_id, c.device, c.listing_id, l.job_title, l.discipline, l.city
  FROM clickstream c LEFT JOIN job_listings l ON c.listing_id = CAST(l.listing_id AS VARCHAR) WHERE c.user_id IS NOT NULL
),
entries AS (
  SELECT DISTINCT user_id, kind, item FROM (UNPIVOT clicks ON device, listing_id, job_title, discipline, city INTO NAME kind VALUE item)
),
totals AS (SELECT user_id, count(*) AS actions_count FROM clicks GROUP BY user_id),
sizes AS (SELECT user_id, count(*) AS entries, sum(strlen(item))::BIGINT AS text_bytes FROM entries GROUP BY user_id)
SELECT user_id, actions_count, coalesce(entries, 0) AS entries, coalesce(text_bytes, 0) AS text_bytes FROM totals LEFT JOIN sizes USING (user_id)"""
