"""Whole-table checks of the change-record jobs against plain Python replays."""

import datetime as dt
import json
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from rillet.plans import changes
from rillet.streaming import upserts


def _messages(sf_dir):
    return pq.read_table(f"{sf_dir}/activity_messages.parquet").to_pylist()


def _fields(payload):
    """Top-level fields with numbers kept as written, or None when not a JSON object."""
    if payload is None:
        return None
    try:
        obj = json.loads(payload, parse_float=str, parse_int=str)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k, v in obj.items():
        if v is None or isinstance(v, str):
            out[k] = v
        elif isinstance(v, bool):
            out[k] = "true" if v else "false"
        else:
            out[k] = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_envelope_against_python_json(spark, base):
    sf_dir = base
    got = {(r.kafka_partition, r.msg_offset, r.original_json): r.fields for r in changes.change_envelope(spark, sf_dir).collect()}
    for m in _messages(sf_dir):
        want = _fields(m["payload"])
        have = got[(m["kafka_partition"], m["msg_offset"], m["payload"])]
        if want is None:
            assert have is None
            continue
        assert set(have) == set(want)
        for k, v in want.items():
            if v is not None and v[:1] in "[{":
                assert json.loads(have[k]) == json.loads(v)
            else:
                assert have[k] == v, (k, have[k], v)


def _number(text, kind):
    try:
        d = Decimal(text.strip())
    except (InvalidOperation, AttributeError):
        return "bad"
    if not d.is_finite():
        return "bad"
    if kind == "decimal":
        return d.quantize(Decimal("0.01"))
    return int(d)


TYPES = {"logTime": "int", "energy": "decimal", "age": "int"}
COLS = {"aid": "aid", "astyle": "astyle", "aname": "aname", "logTime": "log_time", "energy": "energy", "age": "age",
        "astatus": "astatus", "createTime": "create_time", "updateTime": "update_time"}


def _shanghai(text):
    try:
        local = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")
    except (TypeError, ValueError):
        return None
    return local - dt.timedelta(hours=8)


def test_upsert_against_python_replay(spark, base):
    sf_dir = base
    seen, valid = set(), []
    for m in sorted(_messages(sf_dir), key=lambda m: (m["ingest_ts"], m["kafka_partition"], m["msg_offset"])):
        ident = (m["kafka_partition"], m["msg_offset"])
        if ident in seen:
            continue
        seen.add(ident)
        f = _fields(m["payload"])
        if f is None or not isinstance(f.get("aid"), str) or f.get("aid") == "" or '"aid"' not in m["payload"]:
            continue
        if not json.loads(m["payload"]).get("aid") or not isinstance(json.loads(m["payload"])["aid"], str):
            continue
        typed, ok = {}, True
        for k, v in f.items():
            if k in TYPES and v is not None:
                v = _number(v, TYPES[k])
                ok = ok and v != "bad"
            typed[k] = v
        if ok:
            valid.append(typed)
    table = {}
    for t in valid:
        key = (t.get("aid"), t.get("astyle"), t.get("astatus"), _shanghai(t.get("createTime")))
        row = table.setdefault(key, {})
        for k in COLS:
            if k in t:
                row[COLS[k]] = t[k]
    got = upserts.activity_upsert(spark, sf_dir).collect()
    assert len(got) == len(table)
    for r in got:
        key = (r.aid, r.astyle, r.astatus, r.ts_create_time)
        want = table[key]
        for c in ("aname", "log_time", "energy", "age", "create_time", "update_time"):
            assert getattr(r, c) == want.get(c), (key, c, getattr(r, c), want.get(c))
