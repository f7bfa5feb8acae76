"""Price history storage: a table of the catalog, partitioned by line and price day.

Appending a crawl's rows replaces exactly the lines and days they cover, so a rerun
changes nothing.  Expiry drops whole day partitions, and since the catalog owns the
table, their files go with them.  Neither raises when it fails: the calling job goes on,
and the cause is logged.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.operators import history as H
from pricewatch.operators import normalize as N
from pricewatch.plans.crawl import CrawlInputs
from pricewatch.plans.snapshots import snapshot_entries, write_snapshot_entries
from pricewatch.sources import snapshots as S
from pricewatch.sources.tables import HISTORY_COLUMNS, PRICE_HISTORY
from pricewatch.streaming.common import overwrite_partitions, without

PARTITION_COLUMNS = ["line_id", "start_date"]
_LOG = logging.getLogger(__name__)


def ensure_history_table(spark: SparkSession, name: str) -> None:
    """Creates the history table if the catalog has none of that name."""
    own = [f for f in PRICE_HISTORY.fields if f.name not in PARTITION_COLUMNS]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*own, *(PRICE_HISTORY[c] for c in PARTITION_COLUMNS)])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(PARTITION_COLUMNS)})")


def append_history(new_rows: DataFrame, name: str) -> bool:
    """Writes ``new_rows`` (the 22 history columns) into the history table, replacing
    exactly the (line, day) partitions they cover.  Returns success."""
    spark = new_rows.sparkSession
    order = [*(c for c in HISTORY_COLUMNS if c not in PARTITION_COLUMNS), *PARTITION_COLUMNS]
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    try:
        ensure_history_table(spark, name)
        spark.conf.set(mode, "dynamic")
        # Large days are split over several tasks, small ones share one.
        new_rows.select(*order).hint("rebalance", *PARTITION_COLUMNS).write.insertInto(name, overwrite=True)
        return True
    except Exception:
        _LOG.exception("append to %s failed", name)
        return False
    finally:
        spark.conf.set(mode, before)


def read_history(spark: SparkSession, name: str) -> DataFrame:
    """The stored history in the 22 history columns; day filters prune partitions."""
    return spark.table(name).select(*HISTORY_COLUMNS)


def expire_partitions(spark: SparkSession, name: str, cutoff: dt.date) -> bool:
    """Drops every day partition before ``cutoff`` from the history table, with its
    files.  Returns success."""
    try:
        days = [dict(kv.split("=", 1) for kv in p[0].split("/")) for p in spark.sql(f"SHOW PARTITIONS {name}").collect()]
        old = [f"PARTITION (line_id={int(s['line_id'])}, start_date='{s['start_date']}')" for s in days
               if dt.date.fromisoformat(s["start_date"]) < cutoff]
        for i in range(0, len(old), 500):
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(old[i:i + 500])}")
        return True
    except Exception:
        _LOG.exception("expiry of %s failed", name)
        return False


def store_fixed_crawl(ci: CrawlInputs, table: str, out_dir: str) -> bool:
    """The whole fixed-option seal crawl: appends its rows to the history table, writes
    one keyed JSON snapshot per run into ``out_dir``/landing and the responses it set
    aside, with their reason, into ``out_dir``/rejects.  Returns whether the history was
    appended."""
    rows = ci.kept(N.numbered_history(ci.counted), "fixed-rows")
    entries = snapshot_entries(rows, ci.runs, ci.lines, [c for c in HISTORY_COLUMNS if c != "line_id"])
    write_snapshot_entries(entries, f"{out_dir}/landing")
    rejects = ci.counted.filter("product = 'seal_fixed' and reason is not null")
    overwrite_partitions(rejects.select("response_id", "line_id", "reason", "run_id"), f"{out_dir}/rejects", ["run_id"],
                         without(ci.runs, rejects, "run_id"))
    return append_history(rows, table)


def rebuild_history(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Daily prices from snapshot files: per line, attribute key and day the prices of the
    newest file of each line and stamp day.  Keys whose rows disagree are ambiguous and
    have no prices."""
    found = S.candidates(files, lines).withColumn("stamp_date", F.to_date("stamp"))
    rows = S.scan_rows(S.pick_newest(found, ["line_id", "stamp_date"]), keep=("line_id",))
    names = ("List_price", "campaign_price", "Actual_price")
    grouped = (rows.groupBy("line_id", *H.ATTRIBUTE_KEY, "start_date")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.min(F.struct(*names)).alias("lo"), F.max(F.struct(*names)).alias("hi")))
    ambiguous = ~F.col("lo").eqNullSafe(F.col("hi"))
    return grouped.select("line_id", *H.ATTRIBUTE_KEY, "start_date", "n_rows", ambiguous.alias("ambiguous"),
                          *[F.when(~ambiguous, F.col("lo")[c]).alias(c) for c in names])


def store_rebuilt_history(files: DataFrame, lines: DataFrame, out_dir: str) -> None:
    """Writes the rebuilt history to ``out_dir``/history and its ambiguous keys to
    ``out_dir``/ambiguous, both by line and day; rebuilt days are replaced."""
    rows = rebuild_history(files, lines).persist()
    try:
        overwrite_partitions(rows, f"{out_dir}/history", PARTITION_COLUMNS)
        overwrite_partitions(rows.filter("ambiguous"), f"{out_dir}/ambiguous", PARTITION_COLUMNS)
    finally:
        rows.unpersist()
