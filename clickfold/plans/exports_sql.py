"""Reference SQL of the export jobs that need no JSON parsing."""

from __future__ import annotations

from .profiles_sql import USER_PROFILES_SQL

DOCUMENT_MAPPING_SQL = """
SELECT user_id AS doc_id, user_id, coalesce(actions_count, 0) AS actions_count, epoch_ms(last_action) AS last_action,
       favourite_device,
       list_transform(device_usage, lambda x: {'device': x.device, 'actions_count': coalesce(x.actions_count, 0)})
         AS device_usage,
       listings, user_name, user_title, user_gender, user_city, job_titles_scores, disciplines_scores, cities_scores
FROM profile_snapshot"""

DOCUMENT_SUMMARY_SQL = """
WITH s AS (
  SELECT user_id AS source_user_id,
         CASE WHEN regexp_full_match(user_id, '[+-]?[0-9]+') THEN TRY_CAST(user_id AS INTEGER) END AS user_id,
         CASE WHEN actions_count BETWEEN -2147483648 AND 2147483647 THEN CAST(actions_count AS INTEGER) END
           AS actions_count,
         epoch_ms(last_action) AS last_action
  FROM profile_snapshot
)
SELECT source_user_id, user_id, actions_count, last_action,
       user_id IS NOT NULL AND actions_count IS NOT NULL AS fits
FROM s"""

DOCUMENT_UPSERT_SQL = """
SELECT 'user-profile-avro' AS doc_index, 'user-profile' AS doc_type, msg_key AS doc_id, w.p AS payload,
       w.o AS log_offset
FROM (SELECT msg_key, arg_max({'p': payload, 'o': log_offset}, log_offset) AS w
      FROM profile_log WHERE msg_key IS NOT NULL GROUP BY msg_key)
WHERE w.p IS NOT NULL"""

DOCUMENT_APPEND_SQL = """
SELECT 'user-profile-json' AS doc_index,
       'user-profile-json-v01+' || CAST(log_partition AS VARCHAR) || '+' || CAST(log_offset AS VARCHAR) AS doc_id,
       payload, log_offset, msg_key
FROM profile_log WHERE payload IS NOT NULL"""

PROFILE_INDEX_REBUILD_SQL = f"""
WITH up AS ({USER_PROFILES_SQL})
SELECT user_id AS doc_id, user_id, actions_count, epoch_ms(last_action) AS last_action, favourite_device,
       device_usage, listings
FROM up"""

AVRO_ROUNDTRIP_SQL = """
SELECT user_id, actions_count, last_action, favourite_device, device_usage, listings, user_name, user_title,
       user_gender, user_city, job_titles_scores, disciplines_scores, cities_scores
FROM profile_snapshot"""
