"""Price tracking of production crawls: what each requested combination cost on every
day it was priced, against the last time before, with alerts and digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.plans.crawl import CrawlInputs

SPEC = ["line_id", "request_body", "set", "day"]
PRICES = ["List_price", "campaign_price", "Actual_price"]


def daily_prices(rows: DataFrame) -> DataFrame:
    """One row per spec and price day: the latest captured response counts (ties: the
    greatest response_id, then idx).  rows: SPEC, crawl_ts, response_id, idx, shape,
    start_date and PRICES; extra columns are dropped."""
    latest = F.max(F.struct("crawl_ts", "response_id", "idx", "shape", *PRICES)).alias("latest")
    # Dealt by spec, so that the comparison with earlier days needs no second shuffle.
    return rows.repartition(*SPEC).groupBy(*SPEC, "start_date").agg(latest).select(*SPEC, "start_date", "latest.*")


def with_last_price(prices: DataFrame) -> DataFrame:
    """Adds prev_date and prev_price, the spec's nearest earlier price day however long
    ago, whether the price changed (a first price counts as a change from 0), and the
    alert line of changed ones."""
    earlier = Window.partitionBy(*SPEC).orderBy("start_date")
    price, before = F.col("Actual_price"), F.coalesce("prev_price", F.lit(0))
    text = F.concat(F.coalesce(F.col("shape").cast("string"), F.lit("")), F.lit("-"), F.col("set").cast("string"), F.lit("-"),
                    F.col("day").cast("string"), F.lit(" : "), before.cast("string"), F.lit(" -> "), price.cast("string"))
    return (prices.withColumns({"prev_date": F.lag("start_date").over(earlier), "prev_price": F.lag("Actual_price").over(earlier)})
            .withColumn("changed", ~price.eqNullSafe(before))
            .withColumn("alert_line", F.when(F.col("changed"), text)))


def digests(tracked: DataFrame) -> DataFrame:
    """One message per line and day with changes: its alert lines in order."""
    lines = F.array_sort(F.collect_list("alert_line"))
    return tracked.filter("changed").groupBy("line_id", "start_date").agg(F.array_join(lines, "\n").alias("message"), F.count("*").alias("changes"))


def crawled_prices(ci: CrawlInputs) -> DataFrame:
    """The price rows of a crawl with the combination each was requested for."""
    rows = ci.union_batches(keep=("request_body", "crawl_ts"))
    return rows.join(ci.runs.select("run_id", "line_id"), "run_id")


def track_prices(ci: CrawlInputs, out_dir: str) -> DataFrame:
    """Adds a crawl to the price history kept under ``out_dir`` and returns the whole
    history: history/ holds a row per spec and day, digests/ the messages, both by line
    and day.

    Runs may arrive in any order and more than once: rows already stored take part in
    choosing a day's price, and the days of the crawled lines are compared anew, so a
    late day also changes what the next priced day is compared with."""
    from pricewatch.plans.publish import _path_exists

    spark, keys = ci.spark, ["line_id", "start_date"]
    columns = [*SPEC, "start_date", "crawl_ts", "response_id", "idx", "shape", *PRICES]
    rows, history = crawled_prices(ci).select(*columns), f"{out_dir}/history"
    if _path_exists(spark, history):
        stored = spark.read.parquet(history)
        touched = rows.select("line_id").distinct()
        rows = rows.unionByName(stored.select(*columns).join(touched, "line_id", "left_semi"))
    tracked = ci.kept(with_last_price(daily_prices(rows)), "tracked")
    for df, folder in ((tracked, history), (digests(tracked), f"{out_dir}/digests")):
        (df.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(folder))
    return spark.read.parquet(history)
