"""Text that is not exactly one JSON object, in responses and snapshot files,
and outputs that a later retry empties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricewatch.functions.text import parse_object
from pricewatch.operators.grids import flatten_seal, parse_grids, response_grid_summary
from pricewatch.sources.snapshots import scan_rows, with_entries

# Made-up texts: what follows or breaks the object differs.
ONE = ['{"1": {}}', '{"1": {}}\n', ' {"1": {"size": "a", "size": "b"}}\t\n']
NOT_ONE = ['{"1":{}} {"2":{}}', '{"1":{}}}', "{'1':{}}", '{"1":{}', '', 'null', '[]', '{"1":{}},{"2":{}}']


@pytest.mark.parametrize("kind", ["response", "snapshot"])
def test_only_one_whole_object_is_read(spark, kind):
    df = spark.createDataFrame([(t,) for t in ONE + NOT_ONE + ['{"1": null}']], "content string")
    if kind == "response":
        good = {r.content for r in df.where(parse_object(F.col("content")).isNotNull()).collect()}
        assert good == {*ONE, '{"1": null}'}
    else:
        assert {r.content for r in with_entries(df).where("well_formed").collect()} == set(ONE)


def test_a_repeated_field_keeps_its_last_text(spark):
    df = spark.createDataFrame([("k", ONE[2])], "file_key string, content string")
    assert scan_rows(with_entries(df)).first()["size"] == "b"


def test_grids_keep_types_and_numerals(spark):
    """Made-up bodies: a grid inside a string, odd quantity keys, and long numbers."""
    cell = '{"s_id":7,"price":1.50,"price2":12345678901234567890.10,"irokazu_id":"a"}'
    bodies = ['{"tbody":{"body":"{\\"1\\":{}}"}}', '{"tbody":{"body":{"abc":[]}}}', '{"tbody":{"body":{"abc":{}}}}',
              '{"tbody":{"body":{"10":{"3":%s}}}}' % cell, '{"tbody":{"body":{"10":[]," 20 ":{}}}}', '{"tbody":{"body":NaN}}',
              '{"tbody":{"body":{"10":{"3":{"price":"\\ud800","price2":null}}}}}', None, "[" * 100_000]
    df = spark.createDataFrame([(i, b, "seal_fixed", 200) for i, b in enumerate(bodies)], "response_id long, body string, product string, status int")
    rows = {r.response_id: r for r in response_grid_summary(df).collect()}
    assert [rows[i].grid_kind for i in range(9)] == ["other", *["object"] * 4, "missing", "object", "missing", "missing"]
    assert [(rows[i].json_ok, rows[i].n_quantities, rows[i].n_cells) for i in (0, 3, 4, 5, 8)] == [
        (True, 0, 0), (True, 1, 1), (True, 2, 0), (False, 0, 0), (False, 0, 0)]
    parsed = parse_grids(df)
    assert {r.response_id: r.keys_ok for r in parsed.collect()} == {i: i not in (1, 2) for i in range(9)}
    flat = {r.response_id: r for r in flatten_seal(parsed).collect()}
    assert flat[3][5:] == ("7", "1.50", "12345678901234567890.10", "a")
    assert flat[6].price == "?"
