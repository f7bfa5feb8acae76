"""Hard negatives against a plain-Python search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewatch.llm import negatives
from pricewatch.llm.negatives import mine_hard_negatives, packed_products

SCHEMA = "vec_id long, label int, embedding array<double>, rank string, anchor string"


def mined(rows: list[tuple]) -> list[tuple]:
    """The expected rows, with anchors at every tenth id."""
    whole = {}
    for i, label, v in sorted(rows, key=lambda r: (r[0] or 0, r[1] or 0, str(r[2]))):
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v):
            whole.setdefault(i, (label, [math.floor(256 * x) for x in v]))
    found = []
    for a, (label, v) in whole.items():
        if a % 10:
            continue
        scores = {i: sum(x * y for x, y in zip(v, w, strict=True)) for i, (_, w) in whole.items() if len(w) == len(v) and i != a}
        order = sorted((i for i in scores if abs(scores[i]) < 1 << 63), key=lambda i: (-scores[i], i))
        for p in [i for i in order if whole[i][0] == label][:5]:
            kept = [i for i in order if whole[i][0] != label and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(kept[:3], 1)]
    return sorted(found)


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(negatives, "TILE", 500)  # several tiles each way
    monkeypatch.setattr(negatives, "HELD", 300)
    rng = np.random.default_rng(1)
    centre = rng.standard_normal(12)
    rows = [(i, int(rng.integers(3)), (centre + rng.standard_normal(12)).tolist()) for i in range(200)]
    rows += [(i, i % 2, rows[20][2]) for i in range(200, 230)]  # copies: equal scores
    odd = [(240, None, rows[0][2]), (250, 1, None), (260, 1, [math.nan] * 12), (261, 1, [math.inf] * 12), (270, 1, [None] * 12),
           (280, 1, []), (281, 2, []), (290, 1, [1.0, 2.0]), (291, 1, [1.0, 2.5]), (292, 0, [1.0, 1.5]), (None, 1, rows[0][2])]
    rows += [*odd, rows[10], rows[10]]
    found = mine_hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == mined(rows) != []
    assert mine_hard_negatives(table(spark, odd[:5]), F.lit(True)).collect() == []


def test_large_components_keep_exact_scores(spark):
    rng = np.random.default_rng(2)
    rows = [(i, i % 2, (rng.random(4) * 3e6).tolist()) for i in range(40)] + [(40, 1, [1e300] * 4)]
    found = mine_hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == mined(rows) != []


@pytest.mark.parametrize("size", [1, 200, 1 << 30])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(3)
    left, right = (rng.integers(-size, size, (n, 9), endpoint=True) for n in (5, 17))
    expected = [[sum(x * y for x, y in zip(a, b, strict=True)) for b in right.tolist()] for a in left.tolist()]
    assert packed_products(left, right).tolist() == expected
