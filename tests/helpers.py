"""Comparison helpers: run reference SQL in DuckDB and compare rows as multisets."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = ["clickstream", "site_users", "job_listings", "user_log", "listing_log", "profile_snapshot", "profile_log"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1000) if v.microsecond % 1000 == 0 else round(v.timestamp() * 1e6)
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return {k: norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def spark_rows(df) -> list[dict]:
    return [norm(r.asDict(recursive=False)) for r in df.collect()]


def sql_rows(root: str, sql: str) -> list[dict]:
    con = duck(root)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [norm(dict(zip(names, r))) for r in cur.fetchall()]


def canon(rows: list[dict]) -> list[str]:
    return sorted(json.dumps(r, sort_keys=True, default=str) for r in rows)


def assert_same(actual: list[dict], expected: list[dict]):
    a, e = canon(actual), canon(expected)
    if a != e:
        only_a = sorted(set(a) - set(e))[:3]
        only_e = sorted(set(e) - set(a))[:3]
        raise AssertionError(f"{len(a)} vs {len(e)} rows\nonly in result: {only_a}\nonly expected: {only_e}")
