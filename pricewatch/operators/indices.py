"""Price levels and option surcharges, from like compared with like."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPTIONS = ("size_id", "paper_id", "material_id", "color_id", "finish_id", "half_cut_id")


def price_index(prices: DataFrame) -> DataFrame:
    """Per line and price day the price level, 100 on the line's first day: each day
    multiplies it by the geometric mean of the price changes of the specs that were
    priced before, however long ago.  offer_index does the same for campaign prices.
    prices: one row per line_id, org_spec_id and start_date; rows with a price that is
    null or not positive don't count."""
    priced = prices.filter((F.col("Actual_price") > 0) & (F.col("campaign_price") > 0))
    spec = Window.partitionBy("line_id", "org_spec_id").orderBy("start_date")
    changes = {name: F.log(F.col(price) / F.lag(price).over(spec)) for name, price in (("price", "Actual_price"), ("offer", "campaign_price"))}
    links = priced.select("line_id", "start_date", *[change.alias(name) for name, change in changes.items()]).groupBy("line_id", "start_date").agg(
        F.count("*").alias("n_specs"), F.count("price").alias("n_matched"), *[F.coalesce(F.avg(n), F.lit(0.0)).alias(n) for n in changes])
    line = Window.partitionBy("line_id").orderBy("start_date")
    return links.select("line_id", "start_date", "n_specs", "n_matched", *[(100 * F.exp(F.sum(n).over(line))).alias(f"{n}_index") for n in changes])


def option_surcharges(rows: DataFrame) -> DataFrame:
    """What an option costs against another: the geometric mean of the price ratios of all
    rows of one run, quantity and lead time that differ in that option alone.
    rows: line_id, run_id, set, day, Actual_price and OPTIONS."""
    cell = ["line_id", "run_id", "set", "day"]
    # Rows of equal options are summed up first; what meets then is bounded by a page's options.
    prices = rows.filter("Actual_price > 0").groupBy(*cell, *OPTIONS).agg(F.count("*").alias("n"), F.sum(F.log("Actual_price")).alias("total"))
    cases = [F.struct(F.lit(name).alias("dimension"), F.col(name).alias("option"),
                      F.struct(*[F.col(o) for o in OPTIONS if o != name]).cast(_REST).alias("rest")) for name in OPTIONS]
    each = prices.select(*cell, "n", "total", F.explode(F.array(*cases)).alias("c")).select(*cell, "n", "total", "c.*").filter("option is not null")
    # Each option meets the lesser ones in a single sort; collecting the options of a group
    # would sort all rows twice, before and after they are dealt out.
    lesser = Window.partitionBy(*cell, "dimension", "rest").orderBy("option").rowsBetween(Window.unboundedPreceding, -1)
    met = each.withColumn("lesser", F.collect_list(F.struct("option", "n", "total")).over(lesser))
    pairs = met.select("line_id", "run_id", "dimension", F.struct("option", "n", "total").alias("b"), F.explode("lesser").alias("a"))
    count, ratio = F.col("a.n") * F.col("b.n"), F.col("a.n") * F.col("b.total") - F.col("b.n") * F.col("a.total")
    return pairs.groupBy("line_id", "dimension", F.col("a.option").alias("option_a"), F.col("b.option").alias("option_b")).agg(
        F.sum(count).alias("n_pairs"), F.count_distinct("run_id").alias("n_runs"), F.exp(F.sum(ratio) / F.sum(count)).alias("price_ratio"))


_REST = "struct<a: string, b: string, c: string, d: string, e: string>"
