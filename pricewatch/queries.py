"""The catalogue of jobs and reports, each a function of (spark, base_dir)
that reads the input tables under ``base_dir`` and returns its result as a
DataFrame.  Functions with side effects (writing snapshots, tables or alerts)
live in ``pricewatch.plans`` and ``pricewatch.streaming``; the functions here
return what those jobs compute.

Date-parameterised reports take the target day as an argument; when it is not
given they use the latest price day present in the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.functions import codes
from pricewatch.functions.text import encode_pairs, form_pairs
from pricewatch.operators import combinations as C
from pricewatch.operators import grids as G
from pricewatch.operators import history as H
from pricewatch.operators import indices as I
from pricewatch.operators import normalize as N
from pricewatch.operators import options as O
from pricewatch.operators import responses as R
from pricewatch.operators.formats import format_changes
from pricewatch.operators.identity import identity_groups
from pricewatch.plans.crawl import CrawlInputs, resolve_triggers
from pricewatch.plans.history import rebuild_history
from pricewatch.plans.tracking import track_prices
from pricewatch.session import new_job_dir
from pricewatch.sources import snapshots as S
from pricewatch.sources.tables import HISTORY_COLUMNS, PRICE_ROW_COLUMNS, Tables, read_table


def latest_price_day(hist: DataFrame) -> dt.date:
    """The latest start_date in a history (one scalar aggregate)."""
    return hist.agg(F.max("start_date")).first()[0]


def _history(spark, base_dir):
    return read_table(spark, base_dir, "price_history")


def _day(spark, base_dir, d):
    return d if d is not None else latest_price_day(_history(spark, base_dir))


# -- crawl jobs -------------------------------------------------------------------
def crawl_seal_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coded seal price rows of every counted, accepted seal response."""
    return CrawlInputs(spark, base_dir).crawl_prices("seal")


def crawl_sticker_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return CrawlInputs(spark, base_dir).crawl_prices("sticker")


def crawl_multi_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return CrawlInputs(spark, base_dir).crawl_prices("multi")


def crawl_fixed_seal_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return CrawlInputs(spark, base_dir).fixed_seal_rows()


def union_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return CrawlInputs(spark, base_dir).union_batches()


def number_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return union_batches(spark, base_dir).select("run_id", "response_id", "set", "day", "idx")


def crawl_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return CrawlInputs(spark, base_dir).crawl_summary()


def plan_recrawl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned price requests without usable prices, with the reason."""
    ci = CrawlInputs(spark, base_dir)
    return R.unanswered_requests(ci.planned_requests(), ci.counted_once(), ci.runs)


def track_production_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every combination's price on each day, compared with the last time it was priced."""
    tracked = track_prices(CrawlInputs(spark, base_dir), new_job_dir(spark, "tracking"))
    return tracked.select("line_id", "request_body", "set", "day", "start_date", "List_price", "campaign_price", "Actual_price",
                          "prev_date", "prev_price", "changed", "alert_line")


def reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    ci = CrawlInputs(spark, base_dir)
    return N.reject_report(ci.runs, ci.counted_once())


def dispatch_crawl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each crawl trigger resolved to the product line it starts."""
    t = Tables(spark, base_dir)
    return resolve_triggers(t.crawl_runs, t.product_lines)


def form_and_variability(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table(spark, base_dir, "product_lines")
    return lines.select("line_id", "product", codes.form_code(F.col("product")).alias("oid2"),
                        codes.is_variable_size(F.col("product")).alias("is_variable"))


# -- option pages ---------------------------------------------------------------------
def _opts(spark, base_dir):
    return CrawlInputs(spark, base_dir).opts


def extract_size_options(spark, base_dir):
    return O.size_options(_opts(spark, base_dir))


def extract_paper_options(spark, base_dir):
    return O.paper_options(_opts(spark, base_dir))


def extract_finish_labels(spark, base_dir):
    return O.finish_labels(_opts(spark, base_dir))


def extract_radio_options(spark, base_dir):
    return O.radio_options(_opts(spark, base_dir))


def option_ids(spark, base_dir):
    return O.option_ids(_opts(spark, base_dir))


def option_changes(spark, base_dir):
    return O.option_changes(_opts(spark, base_dir), read_table(spark, base_dir, "option_pages"))


def shape_code(spark, base_dir):
    return O.shape_codes(_opts(spark, base_dir))


def seal_size_code(spark, base_dir):
    return O.seal_size_codes(_opts(spark, base_dir))


def lookup_lamination(spark, base_dir):
    return O.lamination_codes(_opts(spark, base_dir))


def lookup_vendor_paper(spark, base_dir):
    return O.vendor_papers(_opts(spark, base_dir))


def seal_finishes(spark, base_dir):
    return C.seal_finishes(_opts(spark, base_dir))


def sticker_finishes(spark, base_dir):
    return C.sticker_finishes(_opts(spark, base_dir))


def multi_finishes(spark, base_dir):
    return C.multi_finishes(_opts(spark, base_dir))


def filter_halfcuts(spark, base_dir):
    return C.filter_halfcuts(_opts(spark, base_dir))


def seal_combinations(spark, base_dir):
    return C.seal_combinations(_opts(spark, base_dir))[0]


def unknown_seal_groups(spark, base_dir):
    """Seal paper groups on option pages that the seal paper table lacks."""
    return C.seal_combinations(_opts(spark, base_dir))[1]


def sticker_combinations(spark, base_dir):
    return C.sticker_combinations(_opts(spark, base_dir))


def multi_combinations(spark, base_dir):
    return C.multi_combinations(_opts(spark, base_dir))


def seal_requests(spark, base_dir):
    return C.seal_requests(seal_combinations(spark, base_dir))


def sticker_requests(spark, base_dir):
    return C.sticker_requests(sticker_combinations(spark, base_dir))


def multi_requests(spark, base_dir):
    return C.multi_requests(multi_combinations(spark, base_dir))


def lookup_sticker_finish_code(spark, base_dir):
    return C.sticker_finish_codes(sticker_combinations(spark, base_dir))


def lookup_multi_finish_code(spark, base_dir):
    return C.multi_finish_codes(multi_combinations(spark, base_dir))


def cross_options(spark, base_dir):
    return C.cross_options(read_table(spark, base_dir, "product_lines"))


def plan_price_requests(spark, base_dir):
    return CrawlInputs(spark, base_dir).planned_requests().select("run_id", "page_id", "product", "form_body")


def export_combinations(spark, base_dir):
    return CrawlInputs(spark, base_dir).planned_requests().select("run_id", "form_body", "combination")


# -- responses ------------------------------------------------------------------------
def _classified(spark, base_dir):
    return CrawlInputs(spark, base_dir).classified


def parse_responses(spark, base_dir):
    return G.response_grid_summary(read_table(spark, base_dir, "price_responses"))


def flatten_price_grid(spark, base_dir):
    return G.flatten_seal(_classified(spark, base_dir))


def flatten_wrapped_grid(spark, base_dir):
    return G.flatten_wrapped(_classified(spark, base_dir))


def cast_integers(spark, base_dir):
    return G.cast_integers(_classified(spark, base_dir))


def quarantine_responses(spark, base_dir):
    return _classified(spark, base_dir).select("response_id", "run_id", "accepted", "reason", "n_cells")


def resolve_prices(spark, base_dir):
    return N.resolve_prices(_classified(spark, base_dir))


def normalize_seal(spark, base_dir):
    return N.normalize(_classified(spark, base_dir), "seal")


def normalize_sticker(spark, base_dir):
    return N.normalize(_classified(spark, base_dir), "sticker")


def normalize_multi(spark, base_dir):
    return N.normalize(_classified(spark, base_dir), "multi")


def normalize_history(spark, base_dir):
    return N.normalize_history(_classified(spark, base_dir))


def _attached(spark, base_dir):
    ci = CrawlInputs(spark, base_dir)
    df = R.decode_request(R.with_product(ci.responses, ci.lines))
    return R.attach_labels(df, ci.opts)


def attach_combination(spark, base_dir):
    return R.attach_combination(_attached(spark, base_dir))


def lookup_seal_paper(spark, base_dir):
    df = _attached(spark, base_dir).filter(F.col("product") == "seal")
    pid = codes.seal_paper_pid(F.col("paper_id"))
    return df.select("response_id", "paper_id", codes.seal_paper_group(F.col("paper_id")).alias("group_id"),
                     pid.alias("pid"), codes.seal_paper_glue(F.col("paper_id")).alias("oid3"),
                     pid.isNotNull().alias("hit"))


def lookup_sticker_material(spark, base_dir):
    df = _attached(spark, base_dir).filter(F.col("product") == "sticker")
    pid = codes.sticker_material_pid(F.col("material_id"))
    return df.select("response_id", "material_id", pid.alias("pid"),
                     codes.sticker_material_glue(F.col("material_id")).alias("oid3"), pid.isNotNull().alias("hit"))


def lookup_multi_paper(spark, base_dir):
    df = _attached(spark, base_dir).filter(F.col("product") == "multi")
    pid = codes.multi_paper_pid(F.col("paper_id"))
    return df.select("response_id", "paper_id", pid.alias("pid"),
                     codes.multi_paper_glue(F.col("paper_id")).alias("oid3"), pid.isNotNull().alias("hit"))


def color_code(spark, base_dir):
    df = _attached(spark, base_dir).filter(F.col("product").isin("sticker", "multi"))
    return df.select("response_id", "color_id", codes.color_code(F.col("color_id")).alias("color"))


def halfcut_band(spark, base_dir):
    df = _attached(spark, base_dir).filter(F.col("product") == "multi")
    band = codes.halfcut_band(F.col("half_cut_id"))
    return df.select("response_id", "half_cut_id", band.alias("band"), band.isNotNull().alias("hit"))


def multi_size_code(spark, base_dir):
    df = _attached(spark, base_dir).filter(F.col("product") == "multi")
    return df.select("response_id", "size_id", codes.multi_size_code(F.col("size_id")).alias("size"))


def vendor_category(spark, base_dir):
    df = _attached(spark, base_dir).filter(F.col("product").isin("seal", "sticker", "multi"))
    p = F.col("product")
    expected = (F.when(p == "seal", codes.seal_category(F.col("finish_id")))
                .when(p == "sticker", codes.sticker_category(F.col("color_id")))
                .when(p == "multi", codes.multi_category(F.col("color_id"))))
    return df.select("response_id", expected.alias("expected"), F.col("sent_category").alias("sent"),
                     F.coalesce(expected == F.col("sent_category"), F.lit(False)).alias("same"))


def encode_request(spark, base_dir):
    r = read_table(spark, base_dir, "price_responses")
    pairs = form_pairs(F.col("request_body"))
    body = encode_pairs(pairs)
    return r.select("response_id", F.size(pairs).cast("int").alias("n_fields"), body.alias("form_body"),
                    F.coalesce(body == F.col("request_body"), F.lit(False)).alias("same"))


def crawl_dates(spark, base_dir):
    r = read_table(spark, base_dir, "price_responses")
    d = F.to_date("crawl_ts")
    return r.select("response_id", d.alias("crawl_date"), F.date_sub(d, 1).alias("prev_date"))


# -- snapshots and notifications ----------------------------------------------------------
def _files(spark, base_dir):
    return read_table(spark, base_dir, "snapshot_files")


def scan_snapshots(spark, base_dir):
    return S.scan_rows(S.with_entries(_files(spark, base_dir))).drop("pos")


def malformed_snapshots(spark, base_dir):
    """Landed snapshot files that are not one JSON object of row objects."""
    return S.malformed_files(S.with_entries(_files(spark, base_dir)))


def route_snapshots(spark, base_dir):
    lines = read_table(spark, base_dir, "product_lines")
    return S.route(_files(spark, base_dir), lines).select("file_key", "file_name", "prefix", "line_id", "product",
                                                          "target_table", "reason")


def snapshot_name(spark, base_dir):
    f = _files(spark, base_dir).withColumn("file_name", S.file_name(F.col("file_key")))
    return f.select("file_key", F.substring_index(F.col("file_name"), "_", 1).alias("prefix"),
                    S.stamp_of(F.col("file_name")).alias("stamp"))


def skip_empty_snapshots(spark, base_dir):
    return S.load_action(S.with_entries(_files(spark, base_dir))).select("file_key", "n_entries", "action")


def latest_snapshot_per_product(spark, base_dir):
    lines = read_table(spark, base_dir, "product_lines")
    best = S.pick_newest(S.candidates(_files(spark, base_dir), lines), ["target_table"])
    return best.select("target_table", "file_key", "stamp", "n_entries")


def register_snapshot(spark, base_dir):
    """Rows of the winning snapshot of every target table."""
    lines = read_table(spark, base_dir, "product_lines")
    best = S.pick_newest(S.candidates(_files(spark, base_dir), lines), ["target_table"])
    return S.scan_rows(best, keep=("target_table", "file_key")).drop("pos")


def head_records(spark, base_dir, n: int = 10):
    return S.head_rows(S.with_entries(_files(spark, base_dir)), n).drop("pos")


def rebuild_history_from_snapshots(spark, base_dir):
    return rebuild_history(_files(spark, base_dir), read_table(spark, base_dir, "product_lines"))


def parse_object_keys(spark, base_dir):
    ev = read_table(spark, base_dir, "file_events")
    return S.notification_records(ev).select("event_id", "pos", "bucket", "object_key", "file_name", "prefix")


def response_format_changes(spark, base_dir):
    """Fields and value types that appear in or vanish from a site's answers."""
    return format_changes(read_table(spark, base_dir, "price_responses"))


def price_index(spark, base_dir):
    """Each line's price level over time."""
    return I.price_index(H.dedupe(_history(spark, base_dir)))


def option_surcharges(spark, base_dir):
    """What each competitor charges for one option against another."""
    ci = CrawlInputs(spark, base_dir)
    # Numbering the rows reads the responses several times, so they are parsed and written once.
    counted = ci.kept(ci.counted_once(), "counted-responses")
    rows = N.crawl_prices(counted, keep=I.OPTIONS).join(ci.runs.select("run_id", "line_id"), "run_id")
    return I.option_surcharges(rows)


# -- price history ----------------------------------------------------------------------------
def item_name(spark, base_dir):
    return _history(spark, base_dir).select("org_spec_id", "start_date", H.item_name().alias("item_name"))


def dedupe_history(spark, base_dir):
    return H.dedupe(_history(spark, base_dir)).select(*HISTORY_COLUMNS)


def ambiguous_price_keys(spark, base_dir):
    return H.ambiguous_keys(_history(spark, base_dir))


def day_diff(spark, base_dir, d=None):
    return H.day_diff(_history(spark, base_dir), _day(spark, base_dir, d))


def price_changes(spark, base_dir, d=None):
    return H.price_changes(day_diff(spark, base_dir, d))


def alert_line(spark, base_dir, d=None):
    return H.alerts(day_diff(spark, base_dir, d)).select("org_spec_id", "line_id", "alert_line")


def alert_digest(spark, base_dir, d=None):
    return H.digest(H.alerts(day_diff(spark, base_dir, d)))


def detect_price_changes(spark, base_dir, d=None):
    return H.alerts(day_diff(spark, base_dir, d)).select(
        "line_id", "org_spec_id", "item_name", "start_date", "Actual_price", "prev_price", "alert_line")


def campaign_changes(spark, base_dir, d=None):
    return H.campaign_changes(_history(spark, base_dir), _day(spark, base_dir, d))


def campaign_share_by_line(spark, base_dir):
    """Per line and price day: specs priced, specs on campaign, their share and
    the mean discount, to track competitors' offers over time."""
    return H.campaign_share(_history(spark, base_dir))


def disappeared_specs(spark, base_dir, d=None):
    return H.disappeared(_history(spark, base_dir), _day(spark, base_dir, d))


def price_change_rates(spark, base_dir):
    return H.change_rates(_history(spark, base_dir))


def price_periods(spark, base_dir):
    return H.periods(_history(spark, base_dir))


def approx_price_quantiles(spark, base_dir):
    return H.approx_quantiles(_history(spark, base_dir))


def approx_distinct_specs(spark, base_dir):
    return H.approx_distinct_specs(_history(spark, base_dir))


def spec_identity_groups(spark, base_dir):
    from pricewatch.session import work_dir

    work_dir(spark)
    return identity_groups(_history(spark, base_dir))


def expire_history(spark, base_dir, cutoff=None):
    """History rows on or after the cutoff (default: the latest day minus one)."""
    hist = _history(spark, base_dir)
    if cutoff is None:
        cutoff = latest_price_day(hist) - dt.timedelta(days=1)
    return H.expire(hist, cutoff)


def alert_history(spark, base_dir):
    """The alerts of every day after the first, tagged with alert_date."""
    diffs = H.all_day_diffs(_history(spark, base_dir))
    first = _history(spark, base_dir).agg(F.min("start_date").alias("d0"))
    rows = diffs.join(F.broadcast(first), F.col("start_date") > F.col("d0")).filter(H.changed())
    return rows.select(F.col("start_date").alias("alert_date"), "line_id", "org_spec_id",
                       H.item_name().alias("item_name"), "Actual_price", "prev_price",
                       H.alert_line(H.item_name()).alias("alert_line"))


# -- ad-hoc SQL ---------------------------------------------------------------------------------
DEFAULT_REPORT_SQL = """
SELECT product, start_date, count(*) AS n_rows,
       min(Actual_price) AS min_price, max(Actual_price) AS max_price
FROM price_rows
GROUP BY product, start_date
"""


def register_price_tables(spark: SparkSession, base_dir: str) -> list[str]:
    """Registers the input tables and the coded price rows as temporary views."""
    names = []
    for name in ("product_lines", "crawl_runs", "option_pages", "price_responses", "snapshot_files",
                 "file_events", "price_history"):
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
        names.append(name)
    union_batches(spark, base_dir).createOrReplaceTempView("price_rows")
    names.append("price_rows")
    return names


def query_tables(spark: SparkSession, base_dir: str, sql: str = DEFAULT_REPORT_SQL, args: dict | None = None):
    """Runs a caller's SQL (with optional named parameters) over the price tables."""
    register_price_tables(spark, base_dir)
    return spark.sql(sql, args=args)


def append_history(spark, base_dir):
    """The history after appending the fixed-option crawl's rows: every
    (line, day) the crawl covers is replaced by the new rows."""
    new = CrawlInputs(spark, base_dir).fixed_seal_rows().select(*HISTORY_COLUMNS)
    keys = new.select("line_id", "start_date").distinct()
    kept = _history(spark, base_dir).join(keys, ["line_id", "start_date"], "left_anti").select(*HISTORY_COLUMNS)
    return kept.unionByName(new)


# -- streams -------------------------------------------------------------------------------------------
def stream_price_alerts(spark, base_dir):
    """Runs the streaming change job over the history table's files and returns
    the alerts it keeps, for every day after the first."""
    from pricewatch.streaming.alerts import read_alerts, stream_alerts

    out = stream_alerts(spark, base_dir, new_job_dir(spark, "stream-alerts"))
    return read_alerts(spark, out)


def site_price_summary(spark, base_dir):
    """Per competitor site, product and price day: coded price rows, the
    spread of list prices and the rows on campaign, to compare competitors
    side by side."""
    ci = CrawlInputs(spark, base_dir)
    rows = ci.union_batches()
    run_site = (ci.runs.select("run_id", "line_id")
                .join(ci.lines.select("line_id", "site"), "line_id"))
    return (rows.join(run_site, "run_id")
            .groupBy("site", "product", "start_date")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("List_price").alias("min_list_price"),
                 F.max("List_price").alias("max_list_price"),
                 F.round(F.avg("List_price"), 2).alias("avg_list_price"),
                 F.count_if(F.col("campaign_price") < F.col("List_price")).alias("n_campaign_rows")))


def crawl_freshness(spark, base_dir, stale_after_days: int = 2):
    """Per product line: its last crawl day, its last day with at least one
    accepted price response, how many days that lags the newest crawl day of
    any line, and whether it is stale (active and more than
    ``stale_after_days`` behind).  Lines never crawled have null days."""
    ci = CrawlInputs(spark, base_dir)
    summary = ci.crawl_summary()
    runs = ci.runs.select("run_id", F.to_date("started_at").alias("crawl_date"))
    per_line = (summary.join(runs, "run_id")
                .groupBy("line_id")
                .agg(F.max("crawl_date").alias("last_crawl_date"),
                     F.max(F.when(F.col("successes") > 0, F.col("crawl_date"))).alias("last_success_date")))
    lines = ci.lines.select("line_id", "prefix", "product", "active").join(per_line, "line_id", "left")
    # product_lines is a fixed table of a few dozen rows, so a window over all
    # of them is one small task.
    newest = F.max("last_crawl_date").over(Window.partitionBy())
    lag = F.datediff(newest, F.col("last_success_date"))
    return (lines
            .select("line_id", "prefix", "product", "active", "last_crawl_date", "last_success_date",
                    lag.cast("long").alias("days_behind"),
                    (F.col("active") & F.coalesce(lag > stale_after_days, F.lit(True))).alias("stale")))
