"""Property tests: integer reading against Python's own rules, and results
that do not depend on how the data is partitioned."""

from __future__ import annotations

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewatch import queries as Q
from pricewatch.functions.text import read_integer
from tests.conftest import rows_of

PIECES = st.lists(st.sampled_from(list("0123456789０１２３٣٤+-_, .x　\t")), max_size=8)


def python_int(text: str):
    if not re.fullmatch(r"\s*[+-]?\d+\s*", text):
        return None
    v = int(text)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


@settings(max_examples=30, deadline=None)
@given(st.lists(PIECES.map("".join), min_size=1, max_size=40))
def test_read_integer_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(read_integer(F.col("s"))).collect()]
    assert got == [python_int(t) for t in texts]


def test_results_do_not_depend_on_partitioning(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(Q.union_batches(spark, folder))
        b = rows_of(Q.price_periods(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert rows_of(Q.union_batches(spark, folder)) == a
        assert rows_of(Q.price_periods(spark, folder)) == b
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
