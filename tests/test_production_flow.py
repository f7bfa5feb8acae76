"""Jobs that chain a whole crawl: publishing, recrawl plans, price tracking and the
comparison of competitors."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricewatch import queries as Q
from pricewatch.plans.crawl import CrawlInputs
from pricewatch.plans.tracking import daily_prices, digests, track_prices, with_last_price
from tests import brute
from tests.conftest import rows_of

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def day(n: int) -> dt.date:
    return dt.date(2026, 9, n)


def at(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 9, n, hour)


def test_every_planned_request_is_answered_or_listed(spark):
    planned = {(r.run_id, r.form_body): r.page_id for r in Q.plan_price_requests(spark, FOLDER).collect()}
    answers = {(r["run_id"], r["request_body"]): r["reason"] for r in brute.counted(brute.classify(FOLDER))}
    lines = {r["run_id"]: r["line_id"] for r in brute.table(FOLDER, "crawl_runs")}
    expected = {(run, body, lines[run], page, answers.get((run, body), "missing")) for (run, body), page in planned.items()
                if answers.get((run, body), "missing") is not None}
    found = Q.plan_recrawl(spark, FOLDER).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert {r.reason for r in found} > {"missing"}


TRACKED = ("line_id long, request_body string, set long, day long, crawl_ts timestamp_ntz, response_id long, idx long, shape long, "
           "start_date date, List_price long, campaign_price long, Actual_price long")


def test_prices_are_compared_with_the_last_priced_day(spark):
    def row(n, price, hour=0, response=1, idx=1, body="a", shape=3):
        return 7, body, 100, 2, at(n, hour), response, idx, shape, day(n), price, price, price

    rows = [row(1, 500), row(9, 500), row(4, 450), row(4, 999, idx=0), row(4, 470, hour=1, response=0), row(4, 460, hour=1, response=2),
            row(20, 0), row(21, 30), row(2, 0, body="b", shape=None)]
    found = with_last_price(daily_prices(spark.createDataFrame(rows, TRACKED)))
    got = {(r.request_body, r.start_date.day): (r.Actual_price, r.prev_date and r.prev_date.day, r.prev_price, r.changed, r.alert_line)
           for r in found.collect()}
    assert got == {
        ("a", 1): (500, None, None, True, "3-100-2 : 0 -> 500"), ("a", 4): (460, 1, 500, True, "3-100-2 : 500 -> 460"),
        ("a", 9): (500, 4, 460, True, "3-100-2 : 460 -> 500"), ("a", 20): (0, 9, 500, True, "3-100-2 : 500 -> 0"),
        ("a", 21): (30, 20, 0, True, "3-100-2 : 0 -> 30"), ("b", 2): (0, None, None, False, None)}
    assert {(r.start_date.day, r.message, r.changes) for r in digests(found.where("start_date < '2026-09-05'")).collect()} == {
        (1, "3-100-2 : 0 -> 500", 1), (4, "3-100-2 : 500 -> 460", 1)}


def test_late_days_revise_the_history_and_reruns_add_nothing(spark, tmp_path):
    ci = CrawlInputs(spark, FOLDER)
    whole = rows_of(track_prices(ci, str(tmp_path / "whole")))
    late = F.col("started_at") < F.lit("2026-10-01").cast("timestamp_ntz")
    for part in (~late, late, late):
        found = track_prices(ci.of_runs(ci.runs.where(part)), str(tmp_path / "parts"))
    assert rows_of(found, sorted(found.columns)) == rows_of(track_prices(ci, str(tmp_path / "whole")), sorted(found.columns))
    assert whole.total() == found.count()
    by_spec = defaultdict(list)
    for r in found.collect():
        by_spec[r.line_id, r.request_body, r.set, r.day].append(r)
    assert any(len(x) > 1 for x in by_spec.values())
    for rows in by_spec.values():
        rows.sort(key=lambda r: r.start_date)
        assert [r.prev_price for r in rows] == [None, *(r.Actual_price for r in rows[:-1])]


TYPES = {"product": "string", "size": "string", "path": "string", "is_variable": "boolean"}


@pytest.mark.parametrize("name", ["plan_recrawl", "track_production_prices"])
def test_flows_run_over_odd_tables(spark, name):
    assert getattr(Q, name)(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).count() > 0


def test_price_rows_read_only_their_fields_of_a_cell(spark):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    try:
        spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
        plan = CrawlInputs(spark, FOLDER).union_batches()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "price2_n:bigint" in plan and "irokazu_id" not in plan
