"""Reference SQL of the report jobs."""

from __future__ import annotations

LISTING_MISS_REPORT_SQL = """
SELECT listing_id, count(*) AS clicks, count(DISTINCT user_id) AS users
FROM clickstream
WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT CAST(listing_id AS VARCHAR) FROM job_listings)
GROUP BY listing_id"""

ORPHAN_PROFILES_SQL = """
SELECT user_id, count(*) AS actions_count, arg_max(epoch_us(event_date) // 1000, event_id) AS last_action
FROM clickstream
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT CAST(user_id AS VARCHAR) FROM site_users)
GROUP BY user_id"""

INACTIVE_USERS_SQL = """
SELECT user_id, user_name FROM site_users
WHERE CAST(user_id AS VARCHAR) NOT IN (SELECT user_id FROM clickstream WHERE user_id IS NOT NULL)"""

CLICKSTREAM_QUALITY_REPORT_SQL = """
WITH u AS (SELECT CAST(user_id AS VARCHAR) AS id FROM site_users),
     l AS (SELECT CAST(listing_id AS VARCHAR) AS id FROM job_listings)
SELECT 'null_user_id' AS check_name, count(*) FILTER (WHERE user_id IS NULL) AS rows FROM clickstream
UNION ALL SELECT 'empty_user_id', count(*) FILTER (WHERE user_id = '') FROM clickstream
UNION ALL SELECT 'unknown_user_id', count(*) FROM clickstream
  WHERE user_id IS NOT NULL AND user_id <> '' AND user_id NOT IN (SELECT id FROM u)
UNION ALL SELECT 'null_listing_id', count(*) FILTER (WHERE listing_id IS NULL) FROM clickstream
UNION ALL SELECT 'unknown_listing_id', count(*) FROM clickstream
  WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT id FROM l)
UNION ALL SELECT 'null_device', count(*) FILTER (WHERE device IS NULL) FROM clickstream
UNION ALL SELECT 'repeated_event_id', count(*) - count(DISTINCT event_id) FROM clickstream"""

APPLICATION_FUNNEL_SQL = """
WITH v AS (SELECT listing_id, user_id, event_id FROM clickstream WHERE event_type = 'LISTING_VIEW'),
     a AS (SELECT listing_id, user_id, event_id FROM clickstream WHERE event_type = 'APPLICATION'),
     c AS (SELECT a.listing_id, count(DISTINCT a.user_id) AS n FROM a
           JOIN (SELECT listing_id, user_id, min(event_id) AS first FROM v GROUP BY ALL) f
             ON f.listing_id = a.listing_id AND f.user_id = a.user_id AND a.event_id > f.first GROUP BY ALL)
SELECT l.listing_id, coalesce(vs.n, 0) AS views, coalesce(vs.u, 0) AS viewers, coalesce(aps.n, 0) AS applications,
       coalesce(aps.u, 0) AS applicants, coalesce(c.n, 0) AS converted
FROM job_listings l
LEFT JOIN (SELECT listing_id, count(*) AS n, count(DISTINCT user_id) AS u FROM v GROUP BY ALL) vs ON vs.listing_id = CAST(l.listing_id AS VARCHAR)
LEFT JOIN (SELECT listing_id, count(*) AS n, count(DISTINCT user_id) AS u FROM a GROUP BY ALL) aps ON aps.listing_id = CAST(l.listing_id AS VARCHAR)
LEFT JOIN c ON c.listing_id = CAST(l.listing_id AS VARCHAR)"""
