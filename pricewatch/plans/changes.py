"""The daily change job: expire old history, diff the target day against the
day before, and write alert lines and one digest per line for that day.

Alerts and digests are stored partitioned by day, and each run overwrites its
own day's folder, so a rerun replaces rather than adds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricewatch.operators import history as H
from pricewatch.plans import history as HS


def alerts_for_day(hist: DataFrame, d: dt.date) -> DataFrame:
    return H.alerts(H.day_diff(hist, d)).select(
        "line_id", "org_spec_id", "item_name", "start_date", "Actual_price", "prev_price", "alert_line")


def write_day(df: DataFrame, folder: str, d: dt.date) -> None:
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/alert_date={d.isoformat()}")


def run_daily_changes(spark: SparkSession, history_table: str, d: dt.date, out_dir: str) -> dict:
    """Runs the job for day ``d`` over a registered history table.  Returns a
    status dictionary (expired, alerts, digests)."""
    expired = HS.expire_partitions(spark, history_table, d - dt.timedelta(days=1))
    hist = spark.table(history_table)
    alerts = alerts_for_day(hist, d).cache()
    try:
        write_day(alerts, f"{out_dir}/alerts", d)
        write_day(H.digest(alerts), f"{out_dir}/digests", d)
        n = alerts.count()
    finally:
        alerts.unpersist()
    return {"expired": expired, "alerts": n}
