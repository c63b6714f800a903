"""Reference SQL of the lookup jobs (change logs as tables, enrichment, running figures)."""

from __future__ import annotations

from .profiles_sql import PROFILE_BACKFILL_SQL, USER_PROFILES_ASOF_SQL

_CLICK_STRUCT = ("{'event_id': c.event_id, 'event_type': c.event_type, 'event_date': c.event_date, "
                 "'user_id': c.user_id, 'listing_id': c.listing_id, 'device': c.device}")

LATEST_USERS_SQL = """
SELECT msg_key AS key, w.v.user_id AS user_id, w.v.user_name AS user_name, w.v.title AS title,
       w.v.gender AS gender, w.v.city AS city, w.o AS log_offset
FROM (SELECT msg_key, arg_max({'v': user_value, 'o': log_offset}, log_offset) AS w
      FROM user_log WHERE msg_key IS NOT NULL GROUP BY msg_key)
WHERE w.v IS NOT NULL"""

LATEST_LISTINGS_SQL = """
SELECT msg_key AS key, w.v.listing_id AS listing_id, w.v.job_title AS job_title, w.v.discipline AS discipline,
       w.v.city AS city, w.o AS log_offset
FROM (SELECT msg_key, arg_max({'v': listing_value, 'o': log_offset}, log_offset) AS w
      FROM listing_log WHERE msg_key IS NOT NULL GROUP BY msg_key)
WHERE w.v IS NOT NULL"""

ENRICH_CLICKS_SQL = f"""
SELECT c.user_id AS key, {_CLICK_STRUCT} AS clickstream_event,
       l.job_title AS listing_job_title, l.discipline AS listing_discipline, l.city AS listing_city
FROM clickstream c LEFT JOIN job_listings l ON c.listing_id = CAST(l.listing_id AS VARCHAR)
WHERE c.user_id IS NOT NULL"""

ENRICH_CLICKS_ASOF_SQL = f"""
WITH m AS (
  SELECT c.event_id, c.listing_id, c.event_date,
         arg_max({{'v': v.listing_value}}, (v.log_time, v.log_offset)).v AS v
  FROM (SELECT DISTINCT event_id, listing_id, event_date FROM clickstream WHERE user_id IS NOT NULL) c
  JOIN listing_log v ON v.msg_key = c.listing_id AND v.log_time <= c.event_date
  GROUP BY ALL
)
SELECT c.user_id AS key, {_CLICK_STRUCT} AS clickstream_event,
       m.v.job_title AS listing_job_title, m.v.discipline AS listing_discipline, m.v.city AS listing_city
FROM clickstream c
LEFT JOIN m ON m.event_id = c.event_id AND m.listing_id = c.listing_id AND m.event_date = c.event_date
WHERE c.user_id IS NOT NULL"""

PROFILES_WITH_USERS_SQL = """
SELECT p.user_id, p.actions_count, p.last_action, p.favourite_device, p.device_usage, p.listings,
       u.user_name, u.title AS user_title, u.gender AS user_gender, u.city AS user_city,
       p.job_titles_scores, p.disciplines_scores, p.cities_scores
FROM profile_snapshot p JOIN site_users u ON p.user_id = CAST(u.user_id AS VARCHAR)"""

PROFILE_HISTORY_SQL = """
WITH ev AS (
  SELECT user_id AS key, event_id, epoch_us(event_date) // 1000 AS ms, device,
         row_number() OVER (PARTITION BY user_id ORDER BY event_id) AS pos
  FROM clickstream WHERE user_id IS NOT NULL
),
cnt AS (
  SELECT a.key, a.pos, b.device, count(*) AS n, min(b.event_id) AS f
  FROM ev a JOIN ev b ON a.key = b.key AND b.pos <= a.pos AND b.device IS NOT NULL
  GROUP BY a.key, a.pos, b.device
),
fav AS (SELECT key, pos, first(device ORDER BY n DESC, f) AS favourite_device FROM cnt GROUP BY key, pos)
SELECT e.key AS user_id, e.pos AS actions_count, e.event_id, e.ms AS last_action, fav.favourite_device
FROM ev e LEFT JOIN fav ON fav.key = e.key AND fav.pos = e.pos"""

__all__ = ["LATEST_USERS_SQL", "LATEST_LISTINGS_SQL", "ENRICH_CLICKS_SQL", "ENRICH_CLICKS_ASOF_SQL",
           "PROFILES_WITH_USERS_SQL", "PROFILE_HISTORY_SQL", "PROFILE_BACKFILL_SQL", "USER_PROFILES_ASOF_SQL"]
