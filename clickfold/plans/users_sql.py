"""Reference SQL of the jobs about single users."""

from __future__ import annotations

RECOMMEND_LISTINGS_SQL = """
WITH clicks AS (
  SELECT c.user_id, l.job_title, l.discipline, l.city
  FROM clickstream c JOIN site_users u ON c.user_id = CAST(u.user_id AS VARCHAR) JOIN job_listings l ON c.listing_id = CAST(l.listing_id AS VARCHAR)
),
titles AS (SELECT user_id, job_title, count(*) AS n FROM clicks GROUP BY ALL),
disciplines AS (SELECT user_id, discipline, count(*) AS n FROM clicks GROUP BY ALL),
cities AS (SELECT user_id, city, count(*) AS n FROM clicks GROUP BY ALL),
scored AS (
  SELECT u.user_id, l.listing_id, coalesce(t.n, 0) + coalesce(d.n, 0) + coalesce(c.n, 0) AS score
  FROM (SELECT DISTINCT user_id FROM clicks) u CROSS JOIN job_listings l
  LEFT JOIN titles t ON t.user_id = u.user_id AND t.job_title = l.job_title
  LEFT JOIN disciplines d ON d.user_id = u.user_id AND d.discipline = l.discipline
  LEFT JOIN cities c ON c.user_id = u.user_id AND c.city = l.city
),
fresh AS (
  SELECT * FROM scored s WHERE score > 0
  AND NOT EXISTS (SELECT 1 FROM clickstream c WHERE c.user_id = s.user_id AND c.listing_id = CAST(s.listing_id AS VARCHAR))
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, listing_id, CAST(score AS DOUBLE) AS score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, listing_id) AS rank FROM fresh) WHERE rank <= 10"""

ERASE_DELETED_USERS_SQL = """
WITH deleted AS (
  SELECT msg_key AS user_id FROM user_log WHERE msg_key IS NOT NULL GROUP BY msg_key HAVING arg_max({'v': user_value}, log_offset).v IS NULL
),
payloads AS (
  SELECT log_offset, msg_key, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.user_id') = 'VARCHAR'
                                   THEN json_extract_string(payload, '$.user_id') END AS payload_user
  FROM profile_log WHERE payload IS NOT NULL
)
SELECT user_id,
  (SELECT count(*) FROM clickstream c WHERE c.user_id = d.user_id) AS clicks,
  (SELECT count(*) FROM profile_snapshot p WHERE p.user_id = d.user_id) AS profiles,
  (SELECT count(*) FROM user_log u WHERE u.user_value IS NOT NULL AND (u.msg_key = d.user_id OR CAST(u.user_value.user_id AS VARCHAR) = d.user_id)) AS user_records,
  (SELECT count(*) FROM payloads p WHERE p.msg_key = d.user_id OR p.payload_user = d.user_id) AS profile_records
FROM deleted d"""

PROFILE_ENTRY_HISTORY_SQL = """
WITH clicks AS (
  SELECT c.user_id, c.event_id, c.device, c.listing_id AS listing, l.job_title, l.discipline, l.city
  FROM clickstream c LEFT JOIN job_listings l ON c.listing_id = CAST(l.listing_id AS VARCHAR) WHERE c.user_id IS NOT NULL
),
entries AS (
  SELECT user_id, kind, item, event_id, count(*) AS n
  FROM (UNPIVOT clicks ON device, listing, job_title, discipline, city INTO NAME kind VALUE item) GROUP BY ALL
)
SELECT user_id, kind, item, event_id AS from_event_id, lead(event_id) OVER w AS to_event_id, CAST(sum(n) OVER w AS BIGINT) AS clicks
FROM entries WINDOW w AS (PARTITION BY user_id, kind, item ORDER BY event_id)"""
