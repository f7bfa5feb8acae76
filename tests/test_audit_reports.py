"""Crawl traces, table versions, format changes, price levels and surcharges against
plain-Python versions or rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from pricewatch import queries as Q
from pricewatch.operators.formats import format_changes
from pricewatch.operators.indices import OPTIONS, option_surcharges, price_index
from pricewatch.sources.tables import PRICE_RESPONSES
from tests import brute

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 9, day, hour)


def test_format_changes_between_crawl_days(spark):
    def body(cell, more=None):
        return json.dumps({"tbody": {"body": {"10": {"3": cell, "5": cell}, "20": []}}} | (more or {}))

    bodies = [(1, 200, body({"p": 1})), (1, 200, body({"p": 1, "q": None})), (1, 500, body({"z": 1})), (1, 200, "[1]"), (1, 200, "<html>"),
              (2, 500, body({"p": 1})), (4, 200, body({"p": "1"}, {"list": [1, {"a": True}, []]})), (6, 200, "{}"), (9, 200, body({"p": 1}))]
    rows = [(i, 1, 7, None, "", at(day), status, text) for i, (day, status, text) in enumerate(bodies)]
    found = {(r.crawl_date.day, r.prev_date.day, r.path, r.json_type, r.change, r.n_responses)
             for r in format_changes(spark.createDataFrame(rows, PRICE_RESPONSES)).collect()}
    grid = [("tbody", "object"), ("tbody.body", "object"), ("tbody.body.*", "object"), ("tbody.body.*", "array"), ("tbody.body.*.*", "object")]
    lists = [("list", "array"), ("list[]", "number"), ("list[]", "object"), ("list[]", "array"), ("list[].a", "boolean")]
    assert found == {
        (4, 1, "tbody.body.*.*.p", "number", "removed", 2), (4, 1, "tbody.body.*.*.q", "null", "removed", 1),
        (4, 1, "tbody.body.*.*.p", "string", "added", 1), *((4, 1, *x, "added", 1) for x in lists),
        *((6, 4, *x, "removed", 1) for x in [*grid, *lists, ("tbody.body.*.*.p", "string")]),
        *((9, 6, *x, "added", 1) for x in [*grid, ("tbody.body.*.*.p", "number")])}


def test_price_levels_follow_like_specs(spark):
    rows = [("a", 1, 100, 100), ("b", 1, 200, 100), ("a", 2, 110, 100), ("c", 2, 999, 999), ("a", 5, 110, 50), ("b", 5, 400, 100), ("d", 5, 0, 7), ("e", 6, 5, 5)]
    prices = spark.createDataFrame([(7, s, at(d).date(), p, o) for s, d, p, o in rows],
                                   "line_id long, org_spec_id string, start_date date, Actual_price long, campaign_price long")
    found = {r.start_date.day: tuple(r)[2:] for r in price_index(prices).collect()}
    assert found == {1: (2, 0, 100.0, 100.0), 2: (2, 1, pytest.approx(110), pytest.approx(100)),
                     5: (2, 2, pytest.approx(110 * math.sqrt(2)), pytest.approx(100 * math.sqrt(0.5))),
                     6: (1, 0, pytest.approx(110 * math.sqrt(2)), pytest.approx(100 * math.sqrt(0.5)))}


def test_surcharges_equal_those_of_all_pairs(spark):
    responses = {r["response_id"]: r for r in brute.classify(FOLDER)}
    lines = {r["run_id"]: r["line_id"] for r in brute.table(FOLDER, "crawl_runs")}
    groups, rows = defaultdict(list), []
    for r in Q.union_batches(spark, FOLDER).collect():
        options = tuple(responses[r.response_id][o] for o in OPTIONS)
        groups[r.run_id, r.set, r.day].append((options, r.Actual_price))
        rows.append((lines[r.run_id], r.run_id, r.set, r.day, r.Actual_price, *options))
    pairs, logs, runs = Counter(), Counter(), defaultdict(set)
    for (run, _, _), members in groups.items():
        for (x, p), (y, q) in combinations(members, 2):
            differ = [i for i in range(len(OPTIONS)) if x[i] != y[i]]
            if len(differ) == 1 and None not in (x[differ[0]], y[differ[0]]) and p > 0 and q > 0:
                (a, p), (b, q) = sorted([(x[differ[0]], p), (y[differ[0]], q)])
                key = lines[run], OPTIONS[differ[0]], a, b
                pairs[key] += 1
                logs[key] += math.log(q / p)
                runs[key].add(run)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in Q.option_surcharges(spark, FOLDER).collect()}
    assert found == {k: (n, len(runs[k]), pytest.approx(math.exp(logs[k] / n))) for k, n in pairs.items()} != {}
    none = spark.createDataFrame(rows, "line_id long, run_id long, set long, day long, Actual_price long, " + ", ".join(f"{o} string" for o in OPTIONS)).limit(0)
    assert option_surcharges(none).collect() == []


def test_surcharges_of_repeated_and_odd_rows(spark):
    schema = "line_id long, run_id long, set long, day long, Actual_price long, " + ", ".join(f"{o} string" for o in OPTIONS)

    def row(size, finish, price, day=1):
        return 7, 1, 100, day, price, size, "p", None, None, finish, None

    rows = [row("a", "x", 100), row("a", "x", 400), row("b", "x", 800), row("c", "x", 1600), row("b", None, 50), row(None, "x", 60),
            row("b", "y", 800), row("c", "x", 0), row("d", "x", None), row("a", "x", 100, None), row("b", "x", 300, None)]
    result = option_surcharges(spark.createDataFrame(rows, schema))
    found = {tuple(r)[1:4]: (r.n_pairs, r.n_runs, r.price_ratio) for r in result.collect()}
    assert found == {("size_id", "a", "b"): (3, 1, pytest.approx((8 * 2 * 3) ** (1 / 3))), ("size_id", "a", "c"): (2, 1, pytest.approx(8)),
                     ("size_id", "b", "c"): (1, 1, pytest.approx(2)), ("finish_id", "x", "y"): (1, 1, pytest.approx(1))}
    # The options that meet are gathered in one sort, not by a grouping that sorts every row twice.
    assert "ObjectHashAggregate" not in result._jdf.queryExecution().executedPlan().toString()


def test_surcharges_parse_responses_once(spark):
    assert "MapInArrow" not in Q.option_surcharges(spark, FOLDER)._jdf.queryExecution().executedPlan().toString()
