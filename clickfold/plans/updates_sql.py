"""Reference SQL of the incremental profile jobs.

Stored array entries are ranked by (0, position) and new items by
(1, first event_id); per key and item, counts add and the smallest rank
orders the merged array. Keys without clicks keep their stored row.
"""

from __future__ import annotations

from .profiles_sql import _events

_ARRAYS = [
    # (array, click column, stored item field, stored count field, list element)
    ("device_usage", "device", "device", "actions_count", "{'device': item, 'actions_count': n}"),
    ("listings", "listing_id", None, None, "item"),
    ("job_titles_scores", "job_title", "item_value", "item_score", "{'item_value': item, 'item_score': n::DOUBLE}"),
    ("disciplines_scores", "discipline", "item_value", "item_score",
     "{'item_value': item, 'item_score': n::DOUBLE}"),
    ("cities_scores", "city", "item_value", "item_score", "{'item_value': item, 'item_score': n::DOUBLE}"),
]


def _merged(name: str, column: str, item_field: str | None, count_field: str | None, element: str) -> str:
    item = "e" if item_field is None else f"e.{item_field}"
    count = "0" if count_field is None else f"coalesce(e.{count_field}, 0)"
    count_type = "DOUBLE" if "score" in (count_field or "") else "BIGINT"
    return f"""
m_{name} AS (
  SELECT key, list({element} ORDER BY src, ord) AS arr, first(item ORDER BY n DESC, src, ord) AS top
  FROM (
    SELECT key, item, sum(n) AS n, min({{'s': src, 'o': ord}}).s AS src, min({{'s': src, 'o': ord}}).o AS ord
    FROM (
      SELECT user_id AS key, {item} AS item, CAST({count} AS {count_type}) AS n, 0 AS src, pos AS ord
      FROM (SELECT user_id, unnest({name}) AS e, generate_subscripts({name}, 1) AS pos FROM profile_snapshot)
      WHERE user_id IN (SELECT key FROM new_tot)
      UNION ALL
      SELECT key, {column}, CAST(count(*) AS {count_type}), 1, min(seq) FROM ev WHERE {column} IS NOT NULL
      GROUP BY key, {column}
    ) GROUP BY key, item
  ) GROUP BY key
)"""


def _update(where: str = "") -> str:
    merged = ",".join(_merged(*spec) for spec in _ARRAYS)
    arrays = ",\n       ".join(
        f"CASE WHEN t.key IS NULL THEN s.{name} ELSE coalesce(m_{name}.arr, []) END AS {name}"
        for name, *_ in _ARRAYS)
    joins = "\n".join(f"LEFT JOIN m_{name} ON m_{name}.key = t.key" for name, *_ in _ARRAYS)
    return ("WITH" + _events(where) + """,
new_tot AS (SELECT key, count(*) AS n, arg_max(ms, seq) AS last_ms FROM ev GROUP BY key),""" + merged + f""",
upd AS (
SELECT coalesce(t.key, s.user_id) AS user_id,
       CASE WHEN t.key IS NULL THEN s.actions_count ELSE coalesce(s.actions_count, 0) + t.n END AS actions_count,
       CASE WHEN t.key IS NULL THEN s.last_action ELSE t.last_ms END AS last_action,
       CASE WHEN t.key IS NULL THEN s.favourite_device ELSE m_device_usage.top END AS favourite_device,
       {arrays},
       CASE WHEN t.key IS NULL THEN s.user_name END AS user_name,
       CASE WHEN t.key IS NULL THEN s.user_title END AS user_title,
       CASE WHEN t.key IS NULL THEN s.user_gender END AS user_gender,
       CASE WHEN t.key IS NULL THEN s.user_city END AS user_city
FROM profile_snapshot s FULL OUTER JOIN new_tot t ON s.user_id = t.key
{joins}
)""")


PROFILE_UPDATE_SQL = _update() + """
SELECT user_id, actions_count, last_action, favourite_device, device_usage, listings, user_name, user_title,
       user_gender, user_city, job_titles_scores, disciplines_scores, cities_scores
FROM upd"""

PROFILE_UPDATE_ROUNDS_SQL = PROFILE_UPDATE_SQL

INCREMENTAL_PROFILE_REFRESH_SQL = _update() + """
SELECT p.user_id, p.actions_count, p.last_action, p.favourite_device, p.device_usage, p.listings,
       u.user_name, u.title AS user_title, u.gender AS user_gender, u.city AS user_city,
       p.job_titles_scores, p.disciplines_scores, p.cities_scores
FROM upd p JOIN site_users u ON p.user_id = CAST(u.user_id AS VARCHAR)"""
