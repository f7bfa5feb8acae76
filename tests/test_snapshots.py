"""Snapshot files, routing and the verified refresh on hand-built files."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pricewatch.sources import snapshots as S
from pricewatch.sources.tables import PRODUCT_LINES, SNAPSHOT_FILES

ROW = {"yid": 21, "oid1": 1, "oid2": 80, "oid3": 1, "oid4": 1, "shape": 4, "size": "7550", "color": 40,
       "path": "0", "is_variable": False, "pid": 238, "weight": 0, "day": 3, "set": 100, "List_price": 1000,
       "campaign_price": 1000, "Actual_price": 1000, "start_date": "2026-09-01"}


def files(spark, items):
    ts = dt.datetime(2026, 9, 1, 12)
    rows = [(k, "bucket", lm or ts, len(c.encode()), c) for k, c, lm in items]
    return spark.createDataFrame(rows, SNAPSHOT_FILES)


def lines(spark):
    return spark.createDataFrame([
        (1, "a-seal", "seal", "a", "u", "t_seal", True, dt.date(2026, 1, 1)),
        (2, "a-sticker", "sticker", "a", "u", None, True, dt.date(2026, 1, 1)),
    ], PRODUCT_LINES)


def test_well_formed_and_typing(spark):
    # Snapshot contents made up for the test, several deliberately malformed.
    odd = dict(ROW, yid="21", size=7550, start_date=20260901, pid=None)
    odd.pop("weight")
    content = json.dumps({"1": ROW, "2": odd, "x": ROW})
    f = S.with_entries(files(spark, [
        ("k1", content, None), ("k2", "", None), ("k3", "{}", None), ("k4", '{"1":{},,"2":{}}', None),
        ("k5", '{"1":{"yid":1}', None), ("k6", '{"1": 5}', None)]))
    state = {r["file_key"]: (r["well_formed"], r["n_entries"]) for r in f.collect()}
    assert state == {"k1": (True, 3), "k2": (False, None), "k3": (True, 0), "k4": (False, None),
                     "k5": (False, None), "k6": (False, None)}
    rows = {r["pos"]: r for r in S.scan_rows(f).collect()}
    assert rows[1]["yid"] == 21 and rows[1]["size"] == "7550" and rows[1]["start_date"] == dt.date(2026, 9, 1)
    assert rows[2]["yid"] is None and rows[2]["size"] is None and rows[2]["start_date"] is None
    assert rows[2]["weight"] is None and rows[2]["pid"] is None and rows[2]["day"] == 3
    assert rows[3]["idx"] is None
    actions = {r["file_key"]: r["action"] for r in S.load_action(f).collect()}
    assert actions == {"k1": "load", "k2": "skip", "k3": "skip", "k4": "reject", "k5": "reject", "k6": "reject"}


def test_head_records_stop_at_first_large_index(spark):
    content = json.dumps({"1": ROW, "2": ROW, "11": ROW, "3": ROW})
    f = S.with_entries(files(spark, [("k", content, None)]))
    assert [r["idx"] for r in S.head_rows(f, 10).orderBy("pos").collect()] == [1, 2]


def test_routing_and_stamps(spark):
    keys = ["landing/0/a-seal_2026-09-01-12-30-00.json", "landing/0/a-seal_2026-09-01-123000.json",
            "landing/0/a-seal_2026-09-01-12-30-00.json.tmp", "landing/0/a_seal_2026-09-01-12-30-00.json",
            "landing/0/a-sticker_2026-09-01-12-30-00.json", "landing/0/noprefix.json",
            "landing/0/a-seal_bad stamp.json"]
    r = {x["file_key"]: x for x in S.route(files(spark, [(k, "{}", None) for k in keys]), lines(spark)).collect()}
    assert r[keys[0]]["reason"] is None and r[keys[0]]["target_table"] == "t_seal"
    assert r[keys[0]]["stamp"] == r[keys[1]]["stamp"] == dt.datetime(2026, 9, 1, 12, 30)
    assert r[keys[2]]["reason"] == "not_json"
    assert r[keys[3]]["reason"] == "unknown_prefix"
    assert r[keys[4]]["reason"] == "no_target"
    assert r[keys[5]]["prefix"] is None and r[keys[5]]["reason"] == "unknown_prefix"
    assert r[keys[6]]["reason"] is None and r[keys[6]]["stamp"] is None


def test_scanning_parses_each_file_once(spark):
    # Snapshot contents made up for the test, some deliberately malformed.
    content = json.dumps({"1": ROW, "2": ROW})
    f = S.with_entries(files(spark, [("good", content, None), ("cut", content[:-1], None), ("text", '{"1": "a"}', None), ("empty", "{}", None)]))
    rows = S.scan_rows(f)
    assert [(r["file_key"], r["pos"], r["idx"]) for r in rows.orderBy("pos").collect()] == [("good", 1, 1), ("good", 2, 2)]
    # One parse tells whether every row is an object, the other takes the rows' texts.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(ArrayType") == 2


def test_stamps_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        f = files(spark, [("l/a-seal_2026-03-08-02-30-00.json", "{}", None),
                          ("l/a-seal_2026-03-08-023000.json", "{}", None),
                          ("l/a-seal_2026-13-01-00-00-00.json", "{}", None)])
        got = [r["stamp"] for r in S.route(f, lines(spark)).orderBy("file_key").collect()]
        assert got == [dt.datetime(2026, 3, 8, 2, 30), dt.datetime(2026, 3, 8, 2, 30), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
