"""Export jobs: reference SQL where it applies, and a plain-Python reading of the JSON log."""

import json
import os

import pytest

from clickfold.plans import exports, exports_sql
from helpers import assert_same, spark_rows, sql_rows

CASES = [
    (exports.document_mapping, exports_sql.DOCUMENT_MAPPING_SQL),
    (exports.document_summary, exports_sql.DOCUMENT_SUMMARY_SQL),
    (exports.document_upsert, exports_sql.DOCUMENT_UPSERT_SQL),
    (exports.document_append, exports_sql.DOCUMENT_APPEND_SQL),
    (exports.profile_index_rebuild, exports_sql.PROFILE_INDEX_REBUILD_SQL),
    (exports.avro_roundtrip, exports_sql.AVRO_ROUNDTRIP_SQL),
]

PROFILE_TEXT = ["user_id", "favourite_device", "user_name", "user_title", "user_gender", "user_city"]
SCORES = ["job_titles_scores", "disciplines_scores", "cities_scores"]
INT32 = (-(2 ** 31), 2 ** 31 - 1)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    root = os.path.join(data_dir, scale)
    assert_same(spark_rows(job(spark, root)), sql_rows(root, sql))


def _log(spark, root):
    return [r.asDict() for r in spark.read.parquet(os.path.join(root, "profile_log.parquet")).collect()]


def _obj(payload):
    if payload is None:
        return None
    try:
        value = json.loads(payload)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _text(v):
    return v if isinstance(v, str) else None


def _count(v):
    return v if _is_int(v) else None


def _pairs(v, name, count, cast):
    if not isinstance(v, list):
        return None
    out = []
    for e in v:
        if not isinstance(e, dict):
            out.append(None)
            continue
        c = e.get(count)
        ok = _is_int(c) or (cast is float and isinstance(c, float))
        out.append({name: _text(e.get(name)), count: cast(c) if ok else None})
    return out


def _parse(o):
    listings = o.get("listings")
    return {
        "user_id": _text(o.get("user_id")), "actions_count": _count(o.get("actions_count")),
        "last_action": _count(o.get("last_action")), "favourite_device": _text(o.get("favourite_device")),
        "device_usage": _pairs(o.get("device_usage"), "device", "actions_count", int),
        "listings": [_text(x) for x in listings] if isinstance(listings, list) else None,
        "user_name": _text(o.get("user_name")), "user_title": _text(o.get("user_title")),
        "user_gender": _text(o.get("user_gender")), "user_city": _text(o.get("user_city")),
        **{s: _pairs(o.get(s), "item_value", "item_score", float) for s in SCORES},
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_scan_matches_plain_reading(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    expected = []
    for r in _log(spark, root):
        o = _obj(r["payload"])
        if o is not None:
            expected.append({"log_offset": r["log_offset"], "msg_key": r["msg_key"], **_parse(o)})
    assert_same(spark_rows(exports.json_scan_profiles(spark, root)), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_defaults_matches_plain_reading(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    expected = []
    for r in _log(spark, root):
        o = _obj(r["payload"])
        if o is None:
            continue
        p = _parse(o)
        devices = p["device_usage"] or []
        if p["user_id"] is None or any(e is None or e["device"] is None for e in devices):
            continue
        if any(e is None or e["item_value"] is None or e["item_score"] is None for s in SCORES for e in (p[s] or [])):
            continue
        expected.append({
            "log_offset": r["log_offset"], **p,
            "actions_count": p["actions_count"] or 0, "last_action": p["last_action"] or 0,
            "device_usage": [{"device": e["device"], "actions_count": e["actions_count"] or 0} for e in devices],
            "listings": p["listings"] or [], **{s: p[s] or [] for s in SCORES}})
    assert_same(spark_rows(exports.profile_defaults(spark, root)), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summaries_match_plain_reading(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    expected = []
    for r in _log(spark, root):
        o = _obj(r["payload"])
        if o is None:
            continue
        uid = o.get("user_id")
        if isinstance(uid, str) and uid.lstrip("+-").isdigit() and uid[:1] not in (" ",):
            uid = int(uid)
        if not _is_int(uid) or not INT32[0] <= uid <= INT32[1]:
            continue
        count, last = o.get("actions_count"), o.get("last_action")
        if count is not None and (not _is_int(count) or not INT32[0] <= count <= INT32[1]):
            continue
        if last is not None and not _is_int(last):
            continue
        expected.append({"doc_index": "user-profile-json",
                         "doc_id": f"user-profile-json-v01+{r['log_partition']}+{r['log_offset']}",
                         "user_id": uid, "actions_count": count, "last_action": last})
    assert_same(spark_rows(exports.export_profile_summaries_json(spark, root)), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_documents_match_plain_reading(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    winners = {}
    for r in _log(spark, root):
        if r["msg_key"] is None:
            continue
        o = _obj(r["payload"])
        if r["payload"] is not None and o is None:
            continue
        if o is not None:
            bad = [f for f in ("actions_count", "last_action") if o.get(f) is not None and not _is_int(o.get(f))]
            if bad:
                continue
        best = winners.get(r["msg_key"])
        if best is None or r["log_offset"] > best[0]:
            winners[r["msg_key"]] = (r["log_offset"], o)
    expected = []
    for key, (_, o) in winners.items():
        if o is None:
            continue
        p = _parse(o)
        expected.append({
            "doc_index": "user-profile-avro", "doc_type": "user-profile", "doc_id": key, "user_id": p["user_id"],
            "actions_count": p["actions_count"] or 0, "last_action": p["last_action"],
            "favourite_device": p["favourite_device"],
            "device_usage": None if p["device_usage"] is None else [
                None if e is None else {"device": e["device"], "actions_count": e["actions_count"] or 0}
                for e in p["device_usage"]],
            "listings": p["listings"]})
    assert_same(spark_rows(exports.export_profile_documents(spark, root)), expected)
