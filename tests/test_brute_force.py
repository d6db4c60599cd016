"""Decoding jobs against a plain-Python decoder written from the rules,
over the landed (dirty) topic messages."""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from smogwatch import jobs

MEASURES = ("pm1", "pm10", "pm25", "rh", "temperature", "pm003")
LIMITS = {"pm1": 25, "pm10": 30, "pm25": 40, "rh": 95, "temperature": 50, "pm003": 5000}
ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?")


def _obj(raw):
    if raw is None:
        return None
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def _time(v):
    if not isinstance(v, str) or not ISO.fullmatch(v):
        return None
    try:
        return dt.datetime.fromisoformat(v)
    except ValueError:
        return None


def _int(v):
    ok = isinstance(v, int) and not isinstance(v, bool) and -2 ** 63 <= v < 2 ** 63
    return v if ok else None


def _num(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    v = float(v)
    return v if math.isfinite(v) else None


def decode(raw):
    obj = _obj(raw)
    if obj is None:
        return None, {"station_id": None, "measured_at": None, **{m: None for m in MEASURES}}
    return obj, {"station_id": _int(obj.get("station_id")), "measured_at": _time(obj.get("measured_at")),
                 **{m: _num(obj.get(m)) for m in MEASURES}}


def route(d):
    if any(d[m] is not None and d[m] >= LIMITS[m] for m in MEASURES):
        return "anomalies"
    return "processed" if all(d[m] is not None for m in MEASURES) else "incomplete"


def reason(obj, d):
    if obj is None:
        return "not_json"
    if d["measured_at"] is None:
        return "no_time"
    if d["station_id"] is None:
        return "no_station"
    if any(obj.get(m) is not None and d[m] is None for m in MEASURES):
        return "bad_measure"
    return None


def _messages(tables):
    t = pq.read_table(os.path.join(tables, "topic_messages.parquet")).to_pylist()
    return [r for r in t if r["topic"] == "raw_data"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_routing_matches_plain_python(spark, request, which):
    tables = request.getfixturevalue(which)
    want = {}
    reasons = {}
    for r in _messages(tables):
        obj, d = decode(r["value"])
        want[r["message_id"]] = (d["station_id"], d["measured_at"], *[d[m] for m in MEASURES], route(d))
        reasons[r["message_id"]] = reason(obj, d)
    got = {r["message_id"]: tuple(r)[1:] for r in jobs.route_raw_messages(spark, tables).collect()}
    assert got == want
    got_reasons = {r["message_id"]: r["reason"] for r in jobs.malformed_messages(spark, tables).collect()}
    assert got_reasons == {k: v for k, v in reasons.items() if v is not None}
    counts = {r["route"]: r["n_messages"] for r in jobs.flow_counts(spark, tables).collect()}
    assert counts["input"] == len(want)
    assert counts["undecodable"] == sum(v == "not_json" for v in reasons.values())
    for name in ("processed", "anomalies", "incomplete"):
        assert counts[name] == sum(v[-1] == name for v in want.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_late_and_latest_match_plain_python(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = []
    for r in _messages(tables):
        _, d = decode(r["value"])
        if d["station_id"] is not None and d["measured_at"] is not None:
            rows.append((r["msg_timestamp"], r["message_id"], d))
    rows.sort(key=lambda x: (x[0], x[1]))
    newest, late = {}, {}
    for _, mid, d in rows:
        before = newest.get(d["station_id"])
        if before is not None and before > d["measured_at"]:
            late[mid] = before
        newest[d["station_id"]] = max(before, d["measured_at"]) if before else d["measured_at"]
    got = {r["message_id"]: r["newest_before"] for r in jobs.late_messages(spark, tables).collect()}
    assert got == late
    best = {}
    for _, mid, d in rows:
        key = (d["measured_at"], mid)
        if d["station_id"] not in best or key > best[d["station_id"]][0]:
            best[d["station_id"]] = (key, mid)
    got_latest = {r["station_id"]: r["message_id"] for r in jobs.route_latest_message(spark, tables).collect()}
    assert got_latest == {s: v[1] for s, v in best.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_drain_matches_plain_python(spark, request, which):
    tables = request.getfixturevalue(which)
    t = pq.read_table(os.path.join(tables, "topic_messages.parquet")).to_pylist()
    targets = {"processed_data": "readings", "anomalies": "anomalies"}
    want = {}
    for r in t:
        if r["topic"] in targets:
            _, d = decode(r["value"])
            if d["measured_at"] is not None:
                want[r["message_id"]] = (targets[r["topic"]], d["station_id"], d["measured_at"],
                                         *[d[m] for m in MEASURES])
    got = {r["message_id"]: tuple(r)[1:] for r in jobs.drain_topics_to_tables(spark, tables).collect()}
    assert got == want


def _person(raw):
    obj = _obj(raw)
    if obj is None:
        return None, None, None
    name = obj.get("name") if isinstance(obj.get("name"), str) else None
    city = obj.get("city") if isinstance(obj.get("city"), str) else None
    age = obj.get("age")
    age = age if isinstance(age, int) and not isinstance(age, bool) and -2 ** 31 <= age < 2 ** 31 else None
    return name, age, city


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_people_filter_matches_plain_python(spark, request, which):
    tables = request.getfixturevalue(which)
    want = {}
    for r in pq.read_table(os.path.join(tables, "people_feed.parquet")).to_pylist():
        name, age, city = _person(r["value"])
        if age is not None and age >= 18:
            msg = None if name is None or city is None else f"{name} from {city} is an adult"
            want[r["message_id"]] = (name, age, city, msg)
    got = {r["message_id"]: tuple(r)[1:] for r in jobs.people_filter_enrich(spark, tables).collect()}
    assert got == want
