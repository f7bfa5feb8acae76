"""Every query with a reference SQL statement returns exactly the rows DuckDB
computes from the same tables."""

from __future__ import annotations

import pytest

from pricewatch import queries as Q
from pricewatch.reference_sql import reference_sql
from tests.conftest import duck, duck_rows, rows_of

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("sf", ["sf0.01"])
def test_matches_reference_sql(spark, name, sf):
    import os

    path = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    df = getattr(Q, name)(spark, path)
    expected = duck_rows(duck(path), reference_sql()[name], df.columns)
    got = rows_of(df)
    assert got == expected, (name, list((got - expected).items())[:5], list((expected - got).items())[:5])
