"""Physical plan shapes that the design relies on."""

from __future__ import annotations

import os

from pricewatch import queries as Q
from pricewatch.operators import history as H
from pricewatch.plans import history as HS
from pricewatch.sources.tables import  read_table

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_pages_and_grids_are_parsed_in_python(spark):
    p = plan(Q.union_batches(spark, FOLDER)) + plan(Q.quarantine_responses(spark, FOLDER))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    from pricewatch.sources.pages import page_options

    q = plan(page_options(read_table(spark, FOLDER, "option_pages"), read_table(spark, FOLDER, "product_lines")))
    assert q.count("MapInPandas") == 1


def test_day_diff_shuffles_once_and_pushes_the_days_down(spark):
    p = plan(Q.day_diff(spark, FOLDER))
    assert p.count("Exchange hashpartitioning(org_spec_id") == 1
    assert "GreaterThanOrEqual(start_date" in p and "LessThanOrEqual(start_date" in p
    assert "ReadSchema: struct<line_id:bigint,shape:string,day:bigint,set:bigint,campaign_price" in p


def test_stored_history_prunes_day_partitions(spark):
    HS.append_history(read_table(spark, FOLDER, "price_history"), "pruned_history")
    hist = HS.read_history(spark, "pruned_history")
    d = Q.latest_price_day(hist)
    p = plan(H.day_diff(hist, d))
    assert "PartitionFilters: [isnotnull(start_date" in p and "start_date#" in p


def test_code_tables_need_no_join(spark):
    df = Q.normalize_seal(spark, FOLDER)
    assert "BroadcastNestedLoopJoin" not in plan(df) and "CartesianProduct" not in plan(df)
