"""Daily price history analytics: one row per spec and day, day-over-day
diffs, change alerts and digests, price periods and approximate statistics.

Every per-spec step shares one hash partitioning on ``org_spec_id``: the history
is shuffled once, and the de-duplication window (spec, day) and the lag window
(spec, ordered by day) both run inside that partitioning.  Day filters are
plain predicates on ``start_date``, so they reach the Parquet scan, and prune
partitions when the history is stored partitioned by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.functions import codes
from pricewatch.sources.tables import HISTORY_COLUMNS

ATTRIBUTE_KEY = ["yid", "oid1", "oid2", "oid3", "oid4", "shape", "size", "color", "path", "is_variable", "pid",
                 "weight", "day", "set"]


def as_date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def item_name(shape="shape", set_="set", day="day") -> Column:
    """shape-set-day; null when any part is null."""
    return F.concat(F.col(shape).cast("string"), F.lit("-"), F.col(set_).cast("string"), F.lit("-"),
                    F.col(day).cast("string"))


# Columns the day-diff reports output besides the price; ties between loads of
# the same spec and day that agree on create_at and Actual_price are broken on
# these only, so a scan reads just the columns a report needs.
REPORT_TIE_BREAK = ["line_id", "shape", "set", "day", "campaign_price"]


def _latest_load_order(tie_break: list[str] | None = None) -> list[Column]:
    # Latest load first, then the greater actual price (nulls last); the
    # remaining columns only make the choice among tied rows deterministic.
    if tie_break is None:
        tie_break = [c for c in HISTORY_COLUMNS if c not in ("org_spec_id", "start_date", "create_at", "Actual_price")]
    return ([F.col("create_at").desc_nulls_last(), F.col("Actual_price").desc_nulls_last()]
            + [F.col(c).desc_nulls_last() for c in tie_break])


def by_spec(hist: DataFrame) -> DataFrame:
    """Rows with a spec id, hash-partitioned by it (the one shuffle of the
    per-spec analytics)."""
    return hist.filter(F.col("org_spec_id").isNotNull()).repartition("org_spec_id")


def dedupe(hist: DataFrame, tie_break: list[str] | None = None) -> DataFrame:
    """One row per (org_spec_id, start_date): the latest load.  ``tie_break``
    limits the columns that order otherwise tied loads (all by default)."""
    w = Window.partitionBy("org_spec_id", "start_date").orderBy(*_latest_load_order(tie_break))
    return by_spec(hist).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def with_previous(deduped: DataFrame, price: str = "Actual_price", prev: str = "prev_price") -> DataFrame:
    """Adds the spec's ``price`` on the calendar day before (null on a gap)."""
    w = Window.partitionBy("org_spec_id").orderBy("start_date")
    prev_day = F.lag("start_date").over(w)
    prev_val = F.lag(price).over(w)
    return deduped.withColumn(prev, F.when(prev_day == F.date_sub("start_date", 1), prev_val))


def day_diff(hist: DataFrame, d) -> DataFrame:
    """Specs priced on D with their price on D-1: org_spec_id, line_id,
    item_name, start_date, Actual_price, prev_price."""
    day = as_date(d)
    two_days = hist.filter(F.col("start_date").between(F.date_sub(day, 1), day))
    diff = with_previous(dedupe(two_days, REPORT_TIE_BREAK)).filter(F.col("start_date") == day)
    return diff.select("org_spec_id", "line_id", item_name().alias("item_name"), "start_date", "Actual_price",
                       "prev_price")


def changed(price: str = "Actual_price", prev: str = "prev_price") -> Column:
    """The price differs null-safely from the previous one, a missing previous
    price counting as 0."""
    return ~F.col(price).eqNullSafe(F.coalesce(F.col(prev), F.lit(0)))


def price_changes(diff: DataFrame) -> DataFrame:
    return diff.filter(changed())


def alert_line(name: Column | None = None) -> Column:
    """item : previous -> price, with 0 for a missing previous price and 'None'
    for a missing price or item name."""
    name = F.col("item_name") if name is None else name
    return F.concat(F.coalesce(name, F.lit("None")), F.lit(" : "),
                    F.coalesce(F.col("prev_price"), F.lit(0)).cast("string"), F.lit(" -> "),
                    F.coalesce(F.col("Actual_price").cast("string"), F.lit("None")))


def alerts(diff: DataFrame) -> DataFrame:
    return price_changes(diff).withColumn("alert_line", alert_line())


def digest(alert_rows: DataFrame, keys=("line_id",)) -> DataFrame:
    """One message per line: header, blank line, then each alert line."""
    g = alert_rows.groupBy(*keys).agg(F.sort_array(F.collect_list("alert_line")).alias("lines"))
    text = F.concat(F.lit(codes.DIGEST_HEADER), F.lit("\n\n"),
                    F.array_join(F.transform("lines", lambda x: F.concat(x, F.lit("\n"))), ""))
    return g.select(*keys, F.size("lines").cast("long").alias("n_lines"), "lines", text.alias("text")).withColumn(
        "payload", F.to_json(F.struct("text")))


def all_day_diffs(hist: DataFrame, price: str = "Actual_price", prev: str = "prev_price") -> DataFrame:
    """The day diff of every day at once: each counted row with its previous
    day's price."""
    return with_previous(dedupe(hist, REPORT_TIE_BREAK), price, prev)


def change_rates(hist: DataFrame) -> DataFrame:
    """Per line and day after the first: specs priced, changed, new, rate."""
    first = hist.agg(F.min("start_date").alias("d0"))
    diffs = all_day_diffs(hist).join(F.broadcast(first), F.col("start_date") > F.col("d0"))
    return (diffs.groupBy("line_id", "start_date")
            .agg(F.count(F.lit(1)).alias("n_specs"), F.count_if(changed()).alias("n_changed"),
                 F.count_if(F.col("prev_price").isNull()).alias("n_new"))
            .withColumn("change_rate", F.col("n_changed") / F.col("n_specs")))


def campaign_share(hist: DataFrame) -> DataFrame:
    """Per line and price day, over the latest load of each spec: specs
    priced, specs on campaign (a campaign price below the list price), their
    share and the mean relative discount of those on campaign."""
    tie_break = REPORT_TIE_BREAK + ["List_price"]
    rows = dedupe(hist.select("org_spec_id", "start_date", "create_at", "Actual_price", *tie_break), tie_break)
    on_campaign = F.col("campaign_price") < F.col("List_price")
    discount = (F.col("List_price") - F.col("campaign_price")) / F.col("List_price")
    return (rows.groupBy("line_id", "start_date")
            .agg(F.count(F.lit(1)).alias("n_specs"), F.count_if(on_campaign).alias("n_campaign"),
                 F.avg(F.when(on_campaign, discount)).alias("mean_discount"))
            .withColumn("campaign_share", F.col("n_campaign") / F.col("n_specs"))
            .select("line_id", "start_date", "n_specs", "n_campaign", "campaign_share", "mean_discount"))


def campaign_changes(hist: DataFrame, d) -> DataFrame:
    day = as_date(d)
    two_days = hist.filter(F.col("start_date").between(F.date_sub(day, 1), day))
    diff = (with_previous(dedupe(two_days, REPORT_TIE_BREAK), "campaign_price", "prev_campaign_price")
            .filter(F.col("start_date") == day))
    return (diff.filter(changed("campaign_price", "prev_campaign_price"))
            .select("org_spec_id", "line_id", item_name().alias("item_name"), "start_date", "campaign_price",
                    "prev_campaign_price"))


def disappeared(hist: DataFrame, d) -> DataFrame:
    """Specs counted on D-1 with no row on D."""
    day = as_date(d)
    two_days = dedupe(hist.filter(F.col("start_date").between(F.date_sub(day, 1), day)), REPORT_TIE_BREAK)
    w = Window.partitionBy("org_spec_id")
    has_today = F.max((F.col("start_date") == day).cast("int")).over(w)
    return (two_days.withColumn("_today", has_today)
            .filter((F.col("start_date") == F.date_sub(day, 1)) & (F.col("_today") == 0))
            .select("org_spec_id", "line_id", item_name().alias("item_name"), F.col("Actual_price").alias("last_price")))


def periods(hist: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days with an equal price, per spec."""
    d = dedupe(hist, REPORT_TIE_BREAK)
    w = Window.partitionBy("org_spec_id").orderBy("start_date")
    new_period = (F.lag("start_date").over(w).isNull()
                  | (F.lag("start_date").over(w) != F.date_sub("start_date", 1))
                  | ~F.lag("Actual_price").over(w).eqNullSafe(F.col("Actual_price")))
    marked = d.withColumn("_new", new_period.cast("int"))
    numbered = marked.withColumn("_pid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("org_spec_id", "_pid")
            .agg(F.min("start_date").alias("valid_from"), F.max("start_date").alias("valid_to"),
                 F.min_by("line_id", "start_date").alias("line_id"),
                 F.min_by("Actual_price", "start_date").alias("Actual_price"))
            .select("org_spec_id", "valid_from", "valid_to", "line_id", "Actual_price",
                    (F.datediff("valid_to", "valid_from") + 1).cast("long").alias("n_days")))


def ambiguous_keys(hist: DataFrame) -> DataFrame:
    """Spec-days whose rows hold more than one distinct Actual_price (null
    counts as a value)."""
    g = (hist.filter(F.col("org_spec_id").isNotNull())
         .groupBy("org_spec_id", "start_date")
         .agg(F.count(F.lit(1)).alias("n_rows"),
              (F.count_distinct("Actual_price") + F.max(F.col("Actual_price").isNull().cast("int"))).alias("n_prices"),
              F.min("Actual_price").alias("min_price"), F.max("Actual_price").alias("max_price")))
    return g.filter(F.col("n_prices") > 1).withColumn("n_prices", F.col("n_prices").cast("long"))


def approx_quantiles(hist: DataFrame, accuracy: int = 10000) -> DataFrame:
    d = dedupe(hist, REPORT_TIE_BREAK).filter(F.col("Actual_price").isNotNull())
    q = F.percentile_approx("Actual_price", [0.5, 0.9], accuracy)
    return (d.groupBy("line_id", "start_date")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("line_id", "start_date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_distinct_specs(hist: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (hist.filter(F.col("org_spec_id").isNotNull())
            .groupBy("line_id", "start_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("org_spec_id", rsd).alias("approx_specs")))


def expire(hist: DataFrame, cutoff) -> DataFrame:
    return hist.filter(F.col("start_date") >= as_date(cutoff))
