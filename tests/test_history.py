"""Day diff, alerts, digests and history storage on hand-built histories."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from pricewatch.operators import history as H
from pricewatch.operators.identity import identity_groups
from pricewatch.plans import history as HS
from pricewatch.plans.crawl import CrawlInputs
from pricewatch.sources.tables import HISTORY_COLUMNS, PRICE_HISTORY, Tables
from tests.conftest import rows_of

D = dt.date(2026, 9, 10)


def hist_row(spec, day, price, create=None, line=1001, shape="S", qty=10, lead=3, **kw):
    row = dict(line_id=line, yid=21, oid1=1, oid2=80, oid3=1, oid4=1, shape=shape, size="x", color=40, path=1,
               is_variable=True, pid=99, weight=0, day=lead, set=qty, List_price=price, campaign_price=price,
               Actual_price=price, start_date=day, end_date=dt.date(2300, 12, 31), create_at=create or day,
               org_spec_id=spec)
    row.update(kw)
    return tuple(row[c] for c in HISTORY_COLUMNS)


def golden(spark):
    d1, d2 = D - dt.timedelta(days=1), D - dt.timedelta(days=2)
    rows = [
        hist_row("changed", d1, 100, shape="changed"), hist_row("changed", D, 120, shape="changed"),
        hist_row("same", d1, 100), hist_row("same", D, 100),
        hist_row("new", D, 90, shape="new"),
        hist_row("gap", d2, 80, shape="gap"), hist_row("gap", D, 80, shape="gap"),
        hist_row("removed", d1, 70),
        hist_row("free", D, 0),
        hist_row("unpriced", d1, 50, shape="unpriced"), hist_row("unpriced", D, None, shape="unpriced"),
        # a later load of the same spec-day wins; an exact repeat counts once
        hist_row("reloaded", D, 10, create=D), hist_row("reloaded", D, 11, create=D + dt.timedelta(days=2)),
        hist_row("reloaded", D, 11, create=D + dt.timedelta(days=2)),
        hist_row(None, D, 5),
    ]
    return spark.createDataFrame(rows, PRICE_HISTORY)


def test_golden_day_diff_and_alerts(spark):
    h = golden(spark)
    alerts = {r["org_spec_id"]: r["alert_line"] for r in H.alerts(H.day_diff(h, D)).collect()}
    assert alerts == {"changed": "changed-10-3 : 100 -> 120", "new": "new-10-3 : 0 -> 90",
                      "gap": "gap-10-3 : 0 -> 80", "unpriced": "unpriced-10-3 : 50 -> None",
                      "reloaded": "S-10-3 : 0 -> 11"}
    diff = {r["org_spec_id"]: r["prev_price"] for r in H.day_diff(h, D).collect()}
    assert "removed" not in diff and diff["gap"] is None and diff["same"] == 100


def test_digest(spark):
    d = H.digest(H.alerts(H.day_diff(golden(spark), D))).collect()
    assert len(d) == 1 and d[0]["n_lines"] == 5
    assert d[0]["text"].startswith("価格変更がありました。\n\n") and d[0]["text"].endswith("\n")
    assert d[0]["lines"] == sorted(d[0]["lines"])


def test_disappeared_and_periods(spark):
    h = golden(spark)
    gone = {r["org_spec_id"] for r in H.disappeared(h, D).collect()}
    assert gone == {"removed"}
    periods = {(r["org_spec_id"], r["valid_from"], r["n_days"]) for r in H.periods(h).collect()
               if r["org_spec_id"] in ("gap", "same")}
    assert periods == {("gap", D - dt.timedelta(days=2), 1), ("gap", D, 1), ("same", D - dt.timedelta(days=1), 2)}


def test_identity_groups_match_union_find(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    h = spark.read.schema(PRICE_HISTORY).parquet(f"{folder}/price_history.parquet")
    got = {r["org_spec_id"]: (r["group_id"], r["group_size"]) for r in identity_groups(h).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for r in h.collect():
        if r["org_spec_id"] is None:
            continue
        find(r["org_spec_id"])
        by_key[tuple(r[c] for c in ["line_id"] + H.ATTRIBUTE_KEY)].append(r["org_spec_id"])
    for specs in by_key.values():
        for s in specs[1:]:
            a, b = find(specs[0]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for s in parent:
        members[find(s)].append(s)
    want = {s: (min(m), len(m)) for m in members.values() for s in m}
    assert got == want


def test_append_replaces_its_days_and_is_idempotent(spark):
    name = "appended_history"
    base = golden(spark).filter("org_spec_id is not null")
    assert HS.append_history(base, name)
    new = spark.createDataFrame([hist_row("changed", D, 999)], PRICE_HISTORY)
    assert HS.append_history(new, name) and HS.append_history(new, name)
    after = HS.read_history(spark, name)
    day_rows = after.filter(f"line_id = 1001 and start_date = '{D}'").collect()
    assert [r["Actual_price"] for r in day_rows] == [999]
    assert after.count() == base.filter(f"start_date <> '{D}'").count() + 1


def test_daily_change_job_expires_and_rewrites_its_day(spark):
    from pricewatch.plans.changes import alerts_for_day, run_daily_changes

    out, name = tempfile.mkdtemp(prefix="pw-alerts-"), "daily_history"
    h = golden(spark).filter("org_spec_id is not null")
    HS.append_history(h, name)
    stored_days = lambda: {f.split("start_date=")[1][:10] for f in HS.read_history(spark, name).inputFiles()}
    before, folder = stored_days(), spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first().data_type
    assert min(before) < str(D - dt.timedelta(days=1))
    first = run_daily_changes(spark, name, D, out)
    assert first["expired"] and first["alerts"] == 5
    assert spark.table(name).filter(f"start_date < '{D - dt.timedelta(days=1)}'").count() == 0
    # The files of expired days are gone too.
    assert stored_days() == {d for d in before if d >= str(D - dt.timedelta(days=1))}
    assert {p.name[11:] for p in Path(folder.removeprefix("file:")).glob("line_id=*/start_date=*")} == stored_days()
    again = run_daily_changes(spark, name, D, out)
    assert again["alerts"] == 5
    stored = spark.read.parquet(f"{out}/alerts")
    assert stored.count() == 5
    assert spark.read.parquet(f"{out}/digests").count() == 1
    assert sorted(r["alert_line"] for r in stored.collect()) == sorted(
        r["alert_line"] for r in alerts_for_day(h, D).collect())


def test_failed_append_is_reported(spark, caplog):
    rows = golden(spark).withColumn("boom", F.raise_error(F.lit("no disk"))).withColumn("shape", F.coalesce("boom", "shape"))
    assert not HS.append_history(rows, "broken_history")
    assert "append to broken_history failed" in caplog.text


def test_fixed_crawl_is_stored(spark, tmp_path):
    ci = CrawlInputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    expected = rows_of(ci.fixed_seal_rows(), HISTORY_COLUMNS)
    for _ in range(2):
        assert HS.store_fixed_crawl(ci, "fixed_history", str(tmp_path))
        assert rows_of(HS.read_history(spark, "fixed_history"), HISTORY_COLUMNS) == expected
    files = [json.loads(p.read_text()) for p in (tmp_path / "landing").glob("*.json")]
    assert len(files) == ci.fixed_seal_rows().select("run_id").distinct().count()
    assert all(list(f) == [str(i) for i in range(1, len(f) + 1)] for f in files)
    assert sum(map(len, files)) == expected.total()
    assert set(next(iter(files[0].values()))) == set(HISTORY_COLUMNS) - {"line_id"}
    reasons = spark.read.schema("response_id long, reason string, run_id long").parquet(str(tmp_path / "rejects"))
    assert reasons.count() == ci.counted.where("product = 'seal_fixed' and not accepted").count()


def test_rebuilt_history_and_ambiguous_keys_are_stored(spark, tmp_path):
    tables = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    rows = HS.rebuild_history(tables.snapshot_files, tables.product_lines)
    for _ in range(2):
        HS.store_rebuilt_history(tables.snapshot_files, tables.product_lines, str(tmp_path))
    assert rows_of(spark.read.parquet(str(tmp_path / "history")), rows.columns) == rows_of(rows)
    assert spark.read.schema(rows.schema).parquet(str(tmp_path / "ambiguous")).count() == rows.where("ambiguous").count()


def test_identity_groups_settle_on_a_long_chain(spark):
    """150 specs chained through shared quantities, least id at the far end,
    plus a separate pair: every spec of the chain gets the least id."""
    n = 150
    cols = ["line_id"] + H.ATTRIBUTE_KEY
    base = {c: 1 for c in cols} | {"shape": "4", "size": "75", "path": 0, "is_variable": False}

    def spec_row(spec, qty):
        r = dict(base, set=qty)
        return tuple(r[c] for c in cols) + (spec, D)

    ids = [f"s{n - i:04d}" for i in range(n)]
    data = [spec_row(s, q) for i, s in enumerate(ids) for q in (i, i + 1)]
    data += [spec_row("p1", 10_000), spec_row("p2", 10_000)]
    schema = ", ".join(f"`{c}` {PRICE_HISTORY[c].dataType.simpleString()}" for c in cols)
    h = spark.createDataFrame(data, f"{schema}, org_spec_id string, start_date date")
    got = {r["org_spec_id"]: (r["group_id"], r["group_size"]) for r in identity_groups(h).collect()}
    want = {s: ("s0001", n) for s in ids} | {"p1": ("p1", 2), "p2": ("p1", 2)}
    assert got == want
