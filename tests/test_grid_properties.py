"""Randomly generated, deliberately dirty response bodies (made up for the
test): Spark's grid parsing and quarantine agree with the Python model."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from pricewatch.operators.responses import classify_responses
from pricewatch.sources.pages import PAGE_OPTION_SCHEMA
from pricewatch.sources.tables import PRICE_RESPONSES, PRODUCT_LINES
from tests import brute

STICKER_REQUEST = "c_id=28&fix_size_w=10&fix_size_h=120&size=69&kakou1=115&kami_mei=402&houhou=2&irokazu=1&tax_flag=False"
FIXED_REQUEST = "category_id=47&size_id=9001&paper_arr%5B%5D=152&kakou=1&tax_flag=true"


def obj(pairs):
    """JSON object text from (key, value text) pairs, repeats allowed."""
    return "{" + ",".join(json.dumps(k) + ":" + v for k, v in pairs) + "}"


price = st.sampled_from(['"1750"', "1200", '"１２００"', '"abc"', "null", '" 12 "', "1.5", '"1,200"', "-3"])
keys = st.sampled_from(["10", "20", "x", "１０", "3"])


@st.composite
def leaf(draw):
    pairs = [("s_id", '"S1"'), ("price", draw(price))]
    p2 = draw(st.sampled_from(["absent", "null", "value"]))
    if p2 == "null":
        pairs.append(("price2", "null"))
    elif p2 == "value":
        pairs.append(("price2", draw(price)))
    if draw(st.booleans()):
        pairs.append(("price", draw(price)))
    return obj(pairs)


@st.composite
def body(draw, wrapped):
    def lead_value():
        kind = draw(st.sampled_from(["cell", "cell", "cell", "number", "other"]))
        if kind == "number":
            return "5"
        if wrapped:
            inner = draw(leaf())
            return obj([(draw(st.sampled_from(["1", "1", "2"])), inner)]) if kind == "cell" else obj([("2", inner)])
        return draw(leaf()) if kind == "cell" else '"text"'

    def qty_value():
        kind = draw(st.sampled_from(["map", "map", "map", "array", "number"]))
        if kind == "array":
            return "[]"
        if kind == "number":
            return "7"
        return obj([(draw(keys), lead_value()) for _ in range(draw(st.integers(0, 3)))])

    shape = draw(st.sampled_from(["grid", "grid", "grid", "grid", "array", "no_tbody", "broken", "html"]))
    if shape == "html":
        return "<html>error</html>"
    if shape == "no_tbody":
        return '{"thead":{}}'
    grid = "[]" if shape == "array" else obj([(draw(keys), qty_value()) for _ in range(draw(st.integers(0, 3)))])
    text = '{"tbody":{"body":' + grid + "}}"
    return text[:-3] if shape == "broken" else text


cases = st.lists(st.tuples(st.booleans(), st.sampled_from([200, 200, 200, 500])).flatmap(
    lambda t: st.tuples(st.just(t[0]), st.just(t[1]), body(t[0]))), min_size=1, max_size=25)


@settings(max_examples=25, deadline=None)
@given(cases)
def test_grid_quarantine_matches_model(spark, items):
    lines = spark.createDataFrame([(1, "a-sticker", "sticker", "a", "u", "t", True, dt.date(2026, 1, 1)),
                                   (2, "a-fix", "seal_fixed", "a", "u", "t", True, dt.date(2026, 1, 1))],
                                  PRODUCT_LINES)
    rows = [(i, 1, 1 if wrapped else 2, None, STICKER_REQUEST if wrapped else FIXED_REQUEST,
             dt.datetime(2026, 9, 1), status, text) for i, (wrapped, status, text) in enumerate(items)]
    df = classify_responses(spark.createDataFrame(rows, PRICE_RESPONSES), lines,
                            spark.createDataFrame([], PAGE_OPTION_SCHEMA))
    got = {r["response_id"]: (r["reason"], r["n_cells"]) for r in df.select("response_id", "reason", "n_cells").collect()}
    want = {i: brute.grid_verdict(status, text, wrapped) for i, (wrapped, status, text) in enumerate(items)}
    assert got == want, [(i, items[i], got[i], want[i]) for i in want if got[i] != want[i]][:3]
