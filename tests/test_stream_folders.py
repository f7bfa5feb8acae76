"""Streams over tables that are folders of part files, as Spark writes them."""

from __future__ import annotations

import datetime as dt

import pytest

from pricewatch.sources.tables import  PRICE_HISTORY
from pricewatch.streaming.alerts import read_alerts, stream_alerts
from tests.test_history import D, hist_row

# Responses and prices are made up for the test.
TS = dt.datetime(2026, 9, 1, 5)
REQUEST = "c_id=28&fix_size_w=10&fix_size_h=120&size=69&kakou1=115&kami_mei=402&houhou=2&irokazu=1&tax_flag=False"
BODY = '{"tbody":{"body":{"100":{"3":{"1":{"s_id":"S","t_id":"1","price":"1750","price2":"2650"}}}}}}'


def test_alerts_of_a_table_in_parts(spark, tmp_path):
    days = [hist_row("a", D, 500), hist_row("a", D + dt.timedelta(days=1), 450)]
    spark.createDataFrame(days, PRICE_HISTORY).repartition(2, "start_date").write.parquet(f"{tmp_path}/in/price_history.parquet")
    found = read_alerts(spark, stream_alerts(spark, f"{tmp_path}/in", f"{tmp_path}/out")).collect()
    assert [(r.alert_date, r.org_spec_id, r.Actual_price, r.prev_price) for r in found] == [(D + dt.timedelta(days=1), "a", 450, 500)]
