"""The crawl side: from captured option pages and price responses to coded
price rows, rejects, per-run totals and snapshot files.

``CrawlInputs`` builds the shared intermediate frames once per folder of
input tables; every crawl query is a projection of them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.functions.text import last_value, parse_object
from pricewatch.operators import combinations as C
from pricewatch.operators import normalize as N
from pricewatch.operators import responses as R
from pricewatch.sources.pages import page_options
from pricewatch.session import new_job_dir
from pricewatch.sources.tables import Tables


class CrawlInputs:
    """Input tables of one folder and the frames derived from them."""

    def __init__(self, spark: SparkSession, base_dir: str, materialize: bool = True, compat: bool = False):
        """``compat`` reproduces historical coding quirks (see codes and
        quarantine_reason) instead of the intended codes."""
        self.spark = spark
        self.t = Tables(spark, base_dir)
        self.materialize = materialize
        self.compat = compat

    def kept(self, df: DataFrame, name: str) -> DataFrame:
        """Writes an intermediate once, as a Parquet table in the shared work
        folder, so the several outputs built on it read it instead of
        re-parsing, and a lost executor costs a re-read rather than a re-parse.
        Parquet stores the nested cell arrays column by column, far cheaper
        than serialising rows into an RDD checkpoint."""
        if not self.materialize:
            return df
        path = new_job_dir(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def lines(self) -> DataFrame:
        return self.t.product_lines

    @cached_property
    def runs(self) -> DataFrame:
        return self.t.crawl_runs

    @cached_property
    def pages(self) -> DataFrame:
        return self.t.option_pages

    @cached_property
    def responses(self) -> DataFrame:
        return self.t.price_responses

    @cached_property
    def opts(self) -> DataFrame:
        """Parsed options of every status-200 page of seal, sticker and multi
        lines, parsed once per job and shared by every step that needs them."""
        return self.kept(page_options(self.pages, self.lines), "page-options")

    @cached_property
    def classified(self) -> DataFrame:
        """Every response, classified (each report reads it once, so it is not
        materialised)."""
        return R.classify_responses(self.responses, self.lines, self.opts, self.compat)

    @cached_property
    def counted(self) -> DataFrame:
        """Counted responses only (one per run and request), classified."""
        return self.kept(R.classify_responses(R.counted(self.responses), self.lines, self.opts, self.compat),
                          "counted-responses")

    def counted_once(self) -> DataFrame:
        """Counted, classified responses for a consumer that reads them once:
        the written copy when a previous step made one, else the plan itself
        (writing it would cost more than it saves)."""
        if "counted" in self.__dict__:
            return self.counted
        return R.classify_responses(R.counted(self.responses), self.lines, self.opts, self.compat)

    def crawl_prices(self, product: str) -> DataFrame:
        return N.crawl_prices(self.counted, product, self.compat)

    def of_runs(self, run_ids: DataFrame) -> CrawlInputs:
        """The same inputs, limited to the runs in run_ids."""
        ids = run_ids.select("run_id").distinct()
        other = CrawlInputs(self.spark, self.t.base_dir, self.materialize, self.compat)
        other.lines = self.lines
        other.runs, other.pages, other.responses = (t.join(ids, "run_id", "left_semi") for t in (self.runs, self.pages, self.responses))
        return other

    def union_batches(self, keep: tuple = ()) -> DataFrame:
        """Price rows of all production products with their product, after the columns
        of the response named in `keep`."""
        return N.crawl_prices(self.counted, compat=self.compat, keep=keep)

    def fixed_seal_rows(self) -> DataFrame:
        """Counted fixed-option seal cells as history rows, with line and run."""
        return N.normalize_history(self.counted, keep=("line_id", "run_id", "response_id"))

    def crawl_summary(self) -> DataFrame:
        return N.crawl_summary(self.runs, self.responses.select("run_id", "request_body"), self.counted_once())

    def planned_requests(self) -> DataFrame:
        return C.planned_requests(self.runs, self.pages, self.lines, self.opts)


def crawl_job(ci: CrawlInputs, out_dir: str, landing: str | None = None) -> dict:
    """The whole crawl job over captured pages and responses.

    Writes, under ``out_dir``, partitioned by run so that rerunning a run
    replaces exactly its own outputs:
      prices/         numbered coded price rows with their product
      rejects/        every counted response set aside, with its reason
      unknown_groups/ seal paper groups on option pages that have no codes
      summary/        per-run totals (requests, successes, percentage, rows)
    and one keyed JSON snapshot per run with at least one row into ``landing``
    (default ``out_dir/landing``).  Snapshots of runs that have lost all their rows
    hold an empty object afterwards.  Returns the folders written."""
    from pricewatch.plans.snapshots import empty_snapshots, snapshot_entries, write_snapshot_entries
    from pricewatch.streaming.common import overwrite_partitions, without

    spark = ci.spark
    outs = {name: f"{out_dir}/{name}" for name in ("prices", "rejects", "unknown_groups", "summary")}
    outs["landing"] = landing or f"{out_dir}/landing"
    prices = ci.union_batches()
    accepted = ci.counted.filter("reason is null and n_cells > 0")
    empty = without(ci.runs, accepted, "run_id")
    overwrite_partitions(prices, outs["prices"], ["run_id"], empty)
    rejects = ci.counted.select("run_id", "response_id", "line_id", "product", "reason").filter(
        F.col("reason").isNotNull())
    overwrite_partitions(rejects, outs["rejects"], ["run_id"], without(ci.runs, rejects, "run_id"))
    unknown = C.seal_combinations(ci.opts)[1].join(ci.opts.select("page_id", "run_id").distinct(), "page_id")
    overwrite_partitions(unknown, outs["unknown_groups"], ["run_id"], without(ci.runs, unknown, "run_id"))
    overwrite_partitions(ci.crawl_summary().join(ci.runs.select("run_id", "started_at"), "run_id"), outs["summary"], ["run_id"])
    stored = spark.read.parquet(outs["prices"]).join(ci.runs.select("run_id"), "run_id", "left_semi")
    write_snapshot_entries(snapshot_entries(stored, ci.runs, ci.lines), outs["landing"])
    empty_snapshots(ci.runs.join(empty, "run_id", "left_semi"), ci.lines, outs["landing"])
    return outs


def run_crawl_job(spark: SparkSession, base_dir: str, out_dir: str, run_ids: DataFrame | None = None,
                  landing: str | None = None) -> dict:
    """crawl_job over a folder of input tables; ``run_ids`` (a frame with run_id)
    limits it to some runs."""
    ci = CrawlInputs(spark, base_dir)
    return crawl_job(ci if run_ids is None else ci.of_runs(run_ids), out_dir, landing)


def resolve_triggers(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Each crawl trigger with the product line it starts, or the reason it starts none:
    run_id, target_read, line_id, product, reason."""
    target = last_value(parse_object(F.col("trigger")), "TARGET")
    known = lines.select(F.col("prefix").alias("target_read"), "line_id", "product")
    found = runs.select("run_id", target.alias("target_read")).join(known, "target_read", "left")
    reason = (F.when(F.col("target_read").isNull(), F.lit("no_target"))
              .when(F.col("line_id").isNull(), F.lit("unknown_target")))
    return found.select("run_id", "target_read", "line_id", "product", reason.alias("reason"))


def dispatch(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Resolves every crawl trigger, starts the crawl job for the matched runs and
    records a status per trigger: 'started', or 'failed' with the reason.  Returns the
    status rows."""
    ci = CrawlInputs(spark, base_dir)
    resolved = ci.kept(resolve_triggers(ci.runs, ci.lines), "triggers")
    crawl_job(ci.of_runs(resolved.filter(F.col("reason").isNull())), f"{out_dir}/crawl")
    status = resolved.withColumn("status", F.when(F.col("reason").isNull(), F.lit("started")).otherwise(F.lit("failed")))
    status.write.mode("overwrite").parquet(f"{out_dir}/dispatch")
    return spark.read.parquet(f"{out_dir}/dispatch")


def export_combinations(spark: SparkSession, base_dir: str, folder: str) -> None:
    """Saves each run's enumerated combinations as JSON lines, one folder per run."""
    planned = CrawlInputs(spark, base_dir).planned_requests()
    (planned.select("run_id", "form_body", "combination")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").json(folder))
