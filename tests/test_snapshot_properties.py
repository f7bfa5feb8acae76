"""Randomly generated snapshot files (made up for the test, some deliberately
malformed): strict typing of every field agrees with a Python model."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pricewatch.sources import snapshots as S
from pricewatch.sources.tables import PRICE_ROW_COLUMNS, SNAPSHOT_FILES

INTS = {"yid", "oid1", "oid2", "oid3", "oid4", "shape", "color", "pid", "weight", "day", "set", "List_price",
        "campaign_price", "Actual_price"}
VALUES = ["21", '"21"', "21.0", "true", "null", '"7550"', '"2026-09-01"', '"2026-13-01"', '"2026-9-1"', "-4",
          '"０"']


def model_field(name, present, text):
    if not present:
        return None
    v = json.loads(text)
    if name in INTS:
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    if name == "is_variable":
        return v if isinstance(v, bool) else None
    if name == "start_date":
        if isinstance(v, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
            try:
                return dt.date.fromisoformat(v)
            except ValueError:
                return None
        return None
    return v if isinstance(v, str) else None


row = st.fixed_dictionaries({c: st.one_of(st.none(), st.sampled_from(VALUES + (["false"] if c == "is_variable" else [])))
                             for c in PRICE_ROW_COLUMNS})


@st.composite
def snapshot(draw):
    rows = draw(st.lists(row, max_size=4))
    parts = []
    for i, r in enumerate(rows, 1):
        body = ",".join(f'"{k}":{v}' for k, v in r.items() if v is not None)
        parts.append(f'"{i}":{{{body}}}')
    text = "{" + ",".join(parts) + "}"
    damage = draw(st.sampled_from(["none", "none", "none", "cut", "comma", "empty"]))
    if damage == "cut":
        text = text[:-1]
    elif damage == "comma" and len(parts) > 1:
        text = text.replace("},", "},,", 1)
    elif damage == "empty":
        text = ""
    return rows, text


@settings(max_examples=25, deadline=None)
@given(st.lists(snapshot(), min_size=1, max_size=6))
def test_scan_matches_model(spark, files):
    rows = [(f"k{i}", "b", dt.datetime(2026, 9, 1), len(t), t) for i, (_, t) in enumerate(files)]
    scanned = S.scan_rows(S.with_entries(spark.createDataFrame(rows, SNAPSHOT_FILES))).collect()
    got = sorted((r["file_key"], r["idx"], tuple(r[c] for c in PRICE_ROW_COLUMNS)) for r in scanned)
    want = []
    for i, (rs, text) in enumerate(files):
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        for j, r in enumerate(rs, 1):
            want.append((f"k{i}", j, tuple(model_field(c, r[c] is not None, r[c] or "null") for c in PRICE_ROW_COLUMNS)))
        assert isinstance(obj, dict)
    assert got == sorted(want)
