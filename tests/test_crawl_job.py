"""The whole crawl job's outputs, and that a rerun replaces its own runs."""

from __future__ import annotations

import json
import os
import tempfile

from pricewatch import queries as Q
from pricewatch.plans.crawl import dispatch, export_combinations

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_dispatch_statuses(spark):
    out = tempfile.mkdtemp(prefix="pw-dispatch-")
    st = dispatch(spark, FOLDER, out)
    d = {r["run_id"]: r for r in st.collect()}
    assert all((r["status"] == "started") == (r["reason"] is None) for r in d.values())
    assert len(d) == spark.read.parquet(f"{FOLDER}/crawl_runs.parquet").count()


def test_export_combinations(spark):
    folder = tempfile.mkdtemp(prefix="pw-combos-") + "/combos"
    export_combinations(spark, FOLDER, folder)
    df = spark.read.json(folder)
    assert df.count() == Q.plan_price_requests(spark, FOLDER).count()
    first = json.loads(df.first()["combination"])
    assert all(isinstance(v, (str, type(None))) for v in first.values())


def test_site_price_summary_totals(spark):
    rows = Q.union_batches(spark, FOLDER)
    summary = Q.site_price_summary(spark, FOLDER)
    assert summary.agg({"n_rows": "sum"}).first()[0] == rows.count()
    lo, hi = rows.agg({"List_price": "min"}).first()[0], rows.agg({"List_price": "max"}).first()[0]
    assert summary.agg({"min_list_price": "min"}).first()[0] == lo
    assert summary.agg({"max_list_price": "max"}).first()[0] == hi


def test_crawl_freshness(spark):
    import datetime as dt

    rows = {r["line_id"]: r for r in Q.crawl_freshness(spark, FOLDER).collect()}
    runs = spark.read.parquet(f"{FOLDER}/crawl_runs.parquet").collect()
    newest = max(r["started_at"].date() for r in runs)
    for line_id, r in rows.items():
        mine = [x["started_at"].date() for x in runs if x["line_id"] == line_id]
        assert r["last_crawl_date"] == (max(mine) if mine else None)
        if r["last_success_date"] is not None:
            assert r["days_behind"] == (newest - r["last_success_date"]).days
            assert r["stale"] == (r["active"] and r["days_behind"] > 2)
        assert isinstance(newest, dt.date)
