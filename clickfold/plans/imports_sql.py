"""Reference SQL of the keyed-record and import jobs."""

from __future__ import annotations

_CLICK = "event_id, event_type, event_date, user_id, listing_id, device"

TAG_SCHEMA_SQL = f"SELECT {_CLICK} FROM clickstream"
VALUE_TO_KEY_SQL = f"SELECT {{'user_id': user_id}} AS key, {_CLICK} FROM clickstream"
EXTRACT_KEY_SQL = f"SELECT user_id AS key, {_CLICK} FROM clickstream"
KEYED_CLICKS_SQL = EXTRACT_KEY_SQL
IMPORT_CLICKSTREAM_SQL = EXTRACT_KEY_SQL
IMPORT_USERS_SQL = "SELECT CAST(user_id AS VARCHAR) AS key, user_id, user_name, title, gender, city FROM site_users"
IMPORT_LISTINGS_SQL = ("SELECT CAST(listing_id AS VARCHAR) AS key, listing_id, job_title, discipline, city "
                       "FROM job_listings")

INCREMENTAL_SCAN_SQL = f"""
SELECT {_CLICK} FROM clickstream
WHERE event_id > (SELECT max(event_id) // 3 FROM clickstream)
  AND event_id <= (SELECT 2 * max(event_id) // 3 FROM clickstream)"""

HIGH_WATER_MARK_SQL = """
SELECT 'clickstream' AS table_name, max(event_id) AS max_id, coalesce(max(event_id) + 1, 1) AS next_id FROM clickstream
UNION ALL SELECT 'site_users', max(user_id), coalesce(max(user_id) + 1, 1) FROM site_users
UNION ALL SELECT 'job_listings', max(listing_id), coalesce(max(listing_id) + 1, 1) FROM job_listings"""

IMPORT_RESUME_SQL = f"""
SELECT CAST(CASE WHEN event_id <= (SELECT max(event_id) // 3 FROM clickstream) THEN 1
                 WHEN event_id <= (SELECT 2 * max(event_id) // 3 FROM clickstream) THEN 2
                 ELSE 3 END AS INTEGER) AS run, {_CLICK}
FROM clickstream"""
