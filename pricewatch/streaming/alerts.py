"""Streaming change alerts: as price-history rows arrive, keep each day's alert
lines current, including revisions caused by late loads.

Per micro-batch: the arriving rows are appended to the history store
(partitioned by line and day, under the batch id), then every day whose alerts
can change -- each arriving day D and D+1 -- is recomputed from the whole store
and its alert folder overwritten.  Nothing is expired while it can still be
needed by a comparison."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.operators import history as H
from pricewatch.sources.tables import HISTORY_COLUMNS, PRICE_HISTORY
from pricewatch.streaming.common import date_list, read_stored, run_to_end, table_stream

ALERT_COLUMNS = ["line_id", "org_spec_id", "item_name", "Actual_price", "prev_price", "alert_line"]


def _read_history(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(PRICE_HISTORY).option("basePath", root).parquet(root).select(*HISTORY_COLUMNS)


def alerts_of_days(hist: DataFrame, days: list[dt.date], first_day: dt.date) -> DataFrame:
    """Alerts of the given days (tagged alert_date) from a whole history."""
    wanted = [d for d in days if d > first_day]
    if not wanted:
        return None
    lookback = sorted({d - dt.timedelta(days=1) for d in wanted} | set(wanted))
    diffs = H.with_previous(H.dedupe(hist.filter(F.col("start_date").isin(lookback)), H.REPORT_TIE_BREAK))
    rows = diffs.filter(F.col("start_date").isin(wanted)).filter(H.changed())
    return rows.select(F.col("start_date").alias("alert_date"), "line_id", "org_spec_id",
                       H.item_name().alias("item_name"), "Actual_price", "prev_price",
                       H.alert_line(H.item_name()).alias("alert_line"))


def stream_alerts(spark: SparkSession, source_folder: str, out_dir: str, max_files: int | None = None) -> str:
    """Runs the stream over ``price_history`` files landing in ``source_folder``.
    Returns the alerts folder (partitioned by alert_date)."""
    hist_root = f"{out_dir}/history"
    alerts_root = f"{out_dir}/alerts"

    state = {"first": None}

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*HISTORY_COLUMNS)
        # Large days are split over several tasks, small ones share one.
        (rows.hint("rebalance", "line_id", "start_date").write.mode("overwrite")
         .partitionBy("line_id", "start_date")
         .parquet(f"{hist_root}/batch={batch_id}"))
        arrived = date_list(rows, "start_date")
        if not arrived:
            return
        hist = _read_history(spark, hist_root)
        first_day = hist.agg(F.min("start_date")).first()[0]
        days = set(arrived) | {d + dt.timedelta(days=1) for d in arrived}
        # A day that was the first day before this batch, and no longer is,
        # gains alerts now.
        earlier_first = state["first"] or hist.filter(~F.col("start_date").isin(arrived)).agg(
            F.min("start_date")).first()[0]
        if earlier_first is not None and earlier_first > first_day:
            days.add(earlier_first)
        state["first"] = first_day
        days = sorted(days)
        out = alerts_of_days(hist, days, first_day)
        if out is None:
            return
        out = out.cache()
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("alert_date").parquet(alerts_root))
        # Days whose alerts all disappeared get an empty folder in place of the
        # old one.
        with_rows = set(date_list(out, "alert_date"))
        empty = out.limit(0).drop("alert_date")
        for d in days:
            if d > first_day and d not in with_rows:
                empty.write.mode("overwrite").parquet(f"{alerts_root}/alert_date={d.isoformat()}")
        out.unpersist()

    run_to_end(table_stream(spark, source_folder, "price_history", max_files), handle, f"{out_dir}/checkpoint")
    return alerts_root


def read_alerts(spark: SparkSession, alerts_root: str) -> DataFrame:
    schema = ("line_id bigint, org_spec_id string, item_name string, Actual_price bigint, prev_price bigint, "
              "alert_line string, alert_date date")
    return read_stored(spark, alerts_root, schema).select("alert_date", *ALERT_COLUMNS)
