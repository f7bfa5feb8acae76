"""The Spark crawl path against the plain-Python model in tests/brute.py, on
the smallest tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from pricewatch import queries as Q
from tests import brute


def folders():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, "sf0.001"), os.path.join(base, "odd")]


@pytest.fixture(scope="module", params=folders(), ids=["sf0.001", "odd"])
def case(request, spark):
    folder = request.param
    return folder, brute.classify(folder)


def test_quarantine_matches_model(spark, case):
    folder, model = case
    got = {r["response_id"]: (r["accepted"], r["reason"], r["n_cells"])
           for r in Q.quarantine_responses(spark, folder).collect()}
    want = {r["response_id"]: (r["reason"] is None, r["reason"], len(r["cells"]) if r["reason"] is None else 0)
            for r in model}
    assert got == want


def test_accepted_plus_rejected_is_everything(spark, case):
    folder, model = case
    q = Q.quarantine_responses(spark, folder)
    assert q.count() == len(model) == q.select("response_id").distinct().count()


@pytest.mark.parametrize("product", ["seal", "sticker", "multi"])
def test_crawl_rows_match_model(spark, case, product):
    folder, model = case
    df = getattr(Q, f"crawl_{product}_prices")(spark, folder)
    got = Counter(tuple(r) for r in df.select("run_id", "response_id", "idx", "set", "day", "List_price",
                                              "campaign_price").collect())
    assert got == Counter(brute.crawl_rows(model, product))


def test_idx_has_no_gaps(spark, case):
    folder, _ = case
    df = Q.union_batches(spark, folder)
    for run_id, idxs in _group(df.select("run_id", "idx").collect()).items():
        assert sorted(idxs) == list(range(1, len(idxs) + 1)), run_id


def _group(rows):
    out = {}
    for run_id, idx in rows:
        out.setdefault(run_id, []).append(idx)
    return out


def test_flatten_seal_matches_model(spark, case):
    folder, model = case
    got = Counter(tuple(r) for r in Q.flatten_price_grid(spark, folder).select(
        "response_id", "qty_key", "lead_key", "q_pos", "l_pos", "price").collect())
    want = Counter((r["response_id"], c["qty_key"], c["lead_key"], c["q_pos"], c["l_pos"], c["price"])
                   for r in model if r["product"] in ("seal", "seal_fixed") and r["status"] == 200
                   and r["kind"] == "object" for c in r["cells"] if c["is_obj"])
    assert got == want


def test_wrapped_cells_match_model(spark, case):
    folder, model = case
    got = Counter(tuple(r) for r in Q.flatten_wrapped_grid(spark, folder).select(
        "response_id", "qty_key", "lead_key", "has_one", "price", "price2").collect())
    want = Counter((r["response_id"], c["qty_key"], c["lead_key"], c["has_one"], c["price"], c["price2"])
                   for r in model if r["product"] in ("sticker", "multi") and r["status"] == 200
                   and r["kind"] == "object" for c in r["cells"])
    assert got == want
