"""Reference SQL of the batch profile jobs, as plain SQL over the source tables.

Each constant states what its job returns, written independently of the
Spark plan: per-item aggregates ordered with ``ORDER BY`` inside the list
aggregate. The tables are referred to by name (clickstream, job_listings,
site_users, profile_snapshot, ...). The tests run them in DuckDB and compare.
"""

from __future__ import annotations


def _events(where: str = "") -> str:
    """Keyed clicks with the clicked listing's attributes (null on a miss)."""
    extra = f" AND {where}" if where else ""
    return f"""
ev AS (
  SELECT c.user_id AS key, c.event_id AS seq, (epoch_us(c.event_date) // 1000) AS ms, c.device, c.listing_id,
         l.job_title AS job_title, l.discipline AS discipline, l.city AS city
  FROM clickstream c LEFT JOIN job_listings l ON c.listing_id = CAST(l.listing_id AS VARCHAR)
  WHERE c.user_id IS NOT NULL{extra}
)"""


def _asof_events() -> str:
    """Keyed clicks with the listing version current at each click's time."""
    return """
ver AS (
  SELECT msg_key, log_time, log_offset, listing_value FROM listing_log WHERE msg_key IS NOT NULL
),
ev AS (
  SELECT c.user_id AS key, c.event_id AS seq, (epoch_us(c.event_date) // 1000) AS ms, c.device, c.listing_id,
         w.v.job_title AS job_title, w.v.discipline AS discipline, w.v.city AS city
  FROM clickstream c
  LEFT JOIN (
    SELECT c2.event_id, c2.listing_id, c2.event_date,
           arg_max({'v': ver.listing_value}, (ver.log_time, ver.log_offset)) AS w
    FROM (SELECT DISTINCT event_id, listing_id, event_date FROM clickstream WHERE user_id IS NOT NULL) c2
    JOIN ver ON ver.msg_key = c2.listing_id AND ver.log_time <= c2.event_date
    GROUP BY ALL
  ) w ON w.event_id = c.event_id AND w.listing_id = c.listing_id AND w.event_date = c.event_date
  WHERE c.user_id IS NOT NULL
)"""


_FOLD = """
tot AS (SELECT key, count(*) AS actions_count, arg_max(ms, seq) AS last_action FROM ev GROUP BY key),
dev AS (
  SELECT key, list({'device': item, 'actions_count': n} ORDER BY f) AS device_usage,
         first(item ORDER BY n DESC, f) AS favourite_device
  FROM (SELECT key, device AS item, count(*) AS n, min(seq) AS f FROM ev WHERE device IS NOT NULL GROUP BY ALL)
  GROUP BY key
),
lst AS (
  SELECT key, list(item ORDER BY f) AS listings
  FROM (SELECT key, listing_id AS item, min(seq) AS f FROM ev WHERE listing_id IS NOT NULL GROUP BY ALL)
  GROUP BY key
),
jts AS (
  SELECT key, list({'item_value': item, 'item_score': n::DOUBLE} ORDER BY f) AS s
  FROM (SELECT key, job_title AS item, count(*) AS n, min(seq) AS f FROM ev WHERE job_title IS NOT NULL GROUP BY ALL)
  GROUP BY key
),
dis AS (
  SELECT key, list({'item_value': item, 'item_score': n::DOUBLE} ORDER BY f) AS s
  FROM (SELECT key, discipline AS item, count(*) AS n, min(seq) AS f FROM ev WHERE discipline IS NOT NULL GROUP BY ALL)
  GROUP BY key
),
cis AS (
  SELECT key, list({'item_value': item, 'item_score': n::DOUBLE} ORDER BY f) AS s
  FROM (SELECT key, city AS item, count(*) AS n, min(seq) AS f FROM ev WHERE city IS NOT NULL GROUP BY ALL)
  GROUP BY key
),
prof AS (
  SELECT t.key AS user_id, t.actions_count, t.last_action, d.favourite_device,
         coalesce(d.device_usage, []) AS device_usage, coalesce(l.listings, []) AS listings,
         coalesce(j.s, []) AS job_titles_scores, coalesce(di.s, []) AS disciplines_scores,
         coalesce(ci.s, []) AS cities_scores
  FROM tot t LEFT JOIN dev d USING (key) LEFT JOIN lst l USING (key) LEFT JOIN jts j USING (key)
       LEFT JOIN dis di USING (key) LEFT JOIN cis ci USING (key)
)"""

_PROFILE_NULL_USER = """
SELECT user_id, actions_count, last_action, favourite_device, device_usage, listings,
       NULL::VARCHAR AS user_name, NULL::VARCHAR AS user_title, NULL::VARCHAR AS user_gender,
       NULL::VARCHAR AS user_city, job_titles_scores, disciplines_scores, cities_scores
FROM prof"""

_PROFILE_WITH_USER = """
SELECT p.user_id, p.actions_count, p.last_action, p.favourite_device, p.device_usage, p.listings,
       u.user_name, u.title AS user_title, u.gender AS user_gender, u.city AS user_city,
       p.job_titles_scores, p.disciplines_scores, p.cities_scores
FROM prof p JOIN site_users u ON p.user_id = CAST(u.user_id AS VARCHAR)"""

ACTIONS_COUNT_SQL = "WITH" + _events() + ", " + _FOLD + "\nSELECT user_id, actions_count FROM prof"
LAST_ACTION_SQL = "WITH" + _events() + ", " + _FOLD + "\nSELECT user_id, last_action FROM prof"
DEVICE_USAGE_SQL = "WITH" + _events() + ", " + _FOLD + "\nSELECT user_id, device_usage FROM prof"
FAVOURITE_DEVICE_SQL = "WITH" + _events() + ", " + _FOLD + "\nSELECT user_id, favourite_device FROM prof"
VISITED_LISTINGS_SQL = "WITH" + _events() + ", " + _FOLD + "\nSELECT user_id, listings FROM prof"
JOB_TITLE_SCORES_SQL = "WITH" + _events() + ", " + _FOLD + "\nSELECT user_id, job_titles_scores FROM prof"
DISCIPLINE_SCORES_SQL = "WITH" + _events() + ", " + _FOLD + "\nSELECT user_id, disciplines_scores FROM prof"
CITY_SCORES_SQL = "WITH" + _events() + ", " + _FOLD + "\nSELECT user_id, cities_scores FROM prof"
PROFILE_AGGREGATE_SQL = "WITH" + _events() + ", " + _FOLD + _PROFILE_NULL_USER
USER_PROFILES_SQL = "WITH" + _events() + ", " + _FOLD + _PROFILE_WITH_USER
PROFILE_AS_OF_SQL = ("WITH" + _events("c.event_id <= (SELECT max(event_id) // 2 FROM clickstream)")
                     + ", " + _FOLD + _PROFILE_NULL_USER)
USER_PROFILES_ASOF_SQL = "WITH" + _asof_events() + ", " + _FOLD + _PROFILE_WITH_USER

USER_ACTIVITY_SQL = """
SELECT c.user_id, u.user_name, count(*) AS actions_count, arg_max((epoch_us(c.event_date) // 1000), c.event_id) AS last_action
FROM clickstream c JOIN site_users u ON c.user_id = CAST(u.user_id AS VARCHAR)
GROUP BY c.user_id, u.user_name"""

PROFILE_BACKFILL_SQL = "WITH" + _asof_events() + ", " + _FOLD + """,
lu AS (
  SELECT msg_key, arg_max({'v': user_value}, log_offset).v AS v
  FROM user_log WHERE msg_key IS NOT NULL GROUP BY msg_key
)
SELECT p.user_id, p.actions_count, p.last_action, p.favourite_device, p.device_usage, p.listings,
       lu.v.user_name AS user_name, lu.v.title AS user_title, lu.v.gender AS user_gender, lu.v.city AS user_city,
       p.job_titles_scores, p.disciplines_scores, p.cities_scores
FROM prof p JOIN lu ON p.user_id = lu.msg_key
WHERE lu.v IS NOT NULL"""
