"""Valid option combinations per option page, and the price requests they
become.  Each page's option lists are joined on ``page_id`` (an equi-join, never
a cartesian product of tables); the fixed compatibility rules are literal maps.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.functions import codes
from pricewatch.functions.text import build_form
from pricewatch.operators import options as O


def _distinct_values(opts: DataFrame, product: str, group: str, alias: str) -> DataFrame:
    return (opts.filter((F.col("product") == product) & (F.col("dimension") == group) & F.col("id").isNotNull())
            .select("page_id", F.col("id").alias(alias)).distinct())


def seal_finishes(opts: DataFrame) -> DataFrame:
    """Allowed (page, paper group, finish) with the page's finish label."""
    groups = (O.paper_options(opts).filter(F.col("error").isNull() & F.col("id").isNotNull())
              .select("page_id", F.col("id").alias("group_id")).distinct())
    allowed = groups.select("page_id", "group_id", F.explode(codes.seal_finishes(F.col("group_id"))).alias("finish_id"))
    labels = O.finish_labels(opts).select("page_id", F.col("id").alias("fid"), F.col("name").alias("label"))
    return (allowed.join(labels, (allowed.page_id == labels.page_id) & (allowed.finish_id.cast("string") == labels.fid), "left")
            .select(allowed.page_id, "group_id", F.col("finish_id").cast("int").alias("finish_id"),
                    F.coalesce("label", F.lit("1")).alias("finish_name")))


def sticker_finishes(opts: DataFrame) -> DataFrame:
    mats = _distinct_values(opts, "sticker", "paper_material", "material_id")
    return (mats.select("page_id", "material_id", F.explode(codes.sticker_finishes(F.col("material_id"))).alias("finish_id"))
            .select("page_id", "material_id", F.col("finish_id").cast("int").alias("finish_id"),
                    codes.sticker_finish_name(F.col("finish_id")).alias("finish_name")))


def multi_finishes(opts: DataFrame) -> DataFrame:
    papers = _distinct_values(opts, "multi", "paper", "paper_id")
    return (papers.select("page_id", "paper_id", F.explode(codes.multi_finishes(F.col("paper_id"))).alias("finish_id"))
            .select("page_id", "paper_id", F.col("finish_id").cast("int").alias("finish_id"),
                    codes.multi_finish_name(F.col("finish_id")).alias("finish_name")))


def filter_halfcuts(opts: DataFrame) -> DataFrame:
    """(page, size, half cut) pairs a multi page permits."""
    sizes = _distinct_values(opts, "multi", "size", "size_id")
    cuts = _distinct_values(opts, "multi", "halfcat", "half_cut_id")
    banned = (F.col("size_id") == codes.POSTCARD_SIZE) & F.col("half_cut_id").isin(codes.POSTCARD_EXCLUDED_CUTS)
    return sizes.join(cuts, "page_id").filter(~banned)


def seal_combinations(opts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(combinations, rejects).  Size x paper group x allowed finish x the
    group's paper ids; groups missing from the paper table become rejects."""
    sizes = (O.size_options(opts).filter(F.col("id").isNotNull())
             .groupBy("page_id", F.col("id").alias("size_id"))
             .agg(F.min_by("name", "pos").alias("size_label")))
    groups = (O.paper_options(opts).filter(F.col("error").isNull() & F.col("id").isNotNull())
              .groupBy("page_id", F.col("id").alias("group_id"))
              .agg(F.min_by("name", "pos").alias("paper_name")))
    papers = groups.withColumn("paper_ids", codes.seal_group_papers(F.col("group_id")))
    rejects = (papers.filter(F.col("paper_ids").isNull())
               .select("page_id", "group_id", F.lit("unknown_group").alias("reason")))
    known = papers.filter(F.col("paper_ids").isNotNull())
    fin = seal_finishes(opts)
    combos = (sizes.join(known, "page_id")
              .join(fin, ["page_id", "group_id"])
              .select("page_id", "size_id", "size_label", "group_id",
                      F.explode("paper_ids").alias("paper_id"), "paper_name", "finish_id", "finish_name"))
    return combos, rejects


def sticker_combinations(opts: DataFrame) -> DataFrame:
    bands = F.explode(F.array(*[
        F.struct(F.lit(s).alias("size_id"), F.lit(r).alias("size_range"), F.lit(w).alias("width"), F.lit(h).alias("height"))
        for s, r, w, h in codes.STICKER_SIZE_BANDS]))
    pages = opts.filter(F.col("product") == "sticker").select("page_id").distinct()
    sized = pages.select("page_id", bands.alias("b")).select("page_id", "b.*")
    colours = _distinct_values(opts, "sticker", "print_color", "print_color_id")
    cuts = _distinct_values(opts, "sticker", "paper_halfcut", "half_cut_amount_id")
    fin = sticker_finishes(opts)
    return (sized.join(colours, "page_id").join(fin, "page_id").join(cuts, "page_id")
            .select("page_id", "size_id", "size_range", "width", "height", "print_color_id", "material_id",
                    F.col("finish_id").cast("string").alias("processing_opt_id"), "half_cut_amount_id",
                    F.col("finish_name").alias("processing_opt_name")))


def multi_combinations(opts: DataFrame) -> DataFrame:
    colours = _distinct_values(opts, "multi", "print_color", "print_color_id")
    fin = multi_finishes(opts)
    cuts = filter_halfcuts(opts)
    return (cuts.join(colours, "page_id").join(fin, "page_id")
            .select("page_id", "size_id", "print_color_id", "paper_id",
                    F.col("finish_id").cast("string").alias("processing_opt_id"),
                    F.col("finish_name").alias("processing_opt_name"),
                    F.col("half_cut_id").alias("half_cut_amount_id")))


def _literal_array(values) -> F.Column:
    return F.array(*[F.lit(v) for v in values])


def cross_options(lines: DataFrame) -> DataFrame:
    """The fixed-option seal crawl: every size x paper x finish, 8 per line."""
    return (lines.filter(F.col("product") == "seal_fixed")
            .select("line_id", F.explode(_literal_array(codes.FIXED_SEAL_SIZES)).alias("size_id"))
            .select("*", F.explode(_literal_array(codes.FIXED_SEAL_PAPERS)).alias("paper_id"))
            .select("*", F.explode(_literal_array(codes.FIXED_SEAL_FINISHES)).alias("finish_id"))
            .select("line_id", "size_id", "paper_id", "finish_id",
                    F.lit(codes.FIXED_SEAL_CATEGORY).alias("category_id"), F.lit("true").alias("tax_flag")))


def seal_requests(combos: DataFrame) -> DataFrame:
    finish = F.col("finish_id").cast("string")
    cat = codes.seal_category(finish)
    body = build_form([("category_id", cat), ("size_id", F.col("size_id")), ("paper_arr[]", F.col("paper_id")),
                       ("kakou", finish), ("tax_flag", F.lit("false"))])
    return combos.select("page_id", "size_id", "paper_id", finish.alias("finish_id"), cat.alias("category_id"),
                         F.lit("false").alias("tax_flag"), body.alias("form_body"))


def sticker_fields(c=F.col):
    """Sticker request fields in vendor order; null members mean no request."""
    return [
        ("c_id", codes.sticker_category(c("print_color_id"))),
        ("fix_size_w", F.lit("10")),
        ("fix_size_h", c("height")),
        ("size", c("size_id")),
        ("kakou1", codes.sticker_finish_code(c("processing_opt_id"), c("half_cut_amount_id"))),
        ("kami_mei", codes.vendor_paper(c("material_id"))),
        ("houhou", F.lit("2")),
        ("irokazu", F.lit("1")),
        ("tax_flag", F.lit("False")),
    ]


def multi_fields(c=F.col):
    return [
        ("c_id", codes.multi_category(c("print_color_id"))),
        ("size_id", c("size_id")),
        ("kakou1_id", codes.multi_finish_code(c("processing_opt_id"), c("half_cut_amount_id"))),
        ("kami_mei_id", c("paper_id")),
        ("houhou_id", F.lit("2")),
        ("irokazu_id", F.lit("1")),
        ("tax_flag", F.lit("False")),
    ]


def _requests(combos: DataFrame, fields) -> DataFrame:
    complete = F.lit(True)
    for _, col in fields:
        complete = complete & col.isNotNull()
    return combos.filter(complete).withColumn("form_body", build_form(fields))


def sticker_requests(combos: DataFrame) -> DataFrame:
    return _requests(combos, sticker_fields()).select(
        "page_id", "size_id", "print_color_id", "material_id", F.col("processing_opt_id").alias("finish_id"),
        F.col("half_cut_amount_id").alias("half_cut_id"), "form_body")


def multi_requests(combos: DataFrame) -> DataFrame:
    return _requests(combos, multi_fields()).select(
        "page_id", "size_id", "print_color_id", "paper_id", F.col("processing_opt_id").alias("finish_id"),
        F.col("half_cut_amount_id").alias("half_cut_id"), "form_body")


def sticker_finish_codes(combos: DataFrame) -> DataFrame:
    code = codes.sticker_finish_code(F.col("processing_opt_id"), F.col("half_cut_amount_id"))
    return combos.select("page_id", "size_id", "print_color_id", "material_id", "processing_opt_id",
                         "half_cut_amount_id", code.alias("kakou1"), code.isNotNull().alias("hit"))


def multi_finish_codes(combos: DataFrame) -> DataFrame:
    code = codes.multi_finish_code(F.col("processing_opt_id"), F.col("half_cut_amount_id"))
    return combos.select("page_id", "size_id", "print_color_id", "paper_id", "processing_opt_id",
                         "half_cut_amount_id", code.alias("kakou1_id"), code.isNotNull().alias("hit"))


def run_pages(runs: DataFrame, pages: DataFrame, lines: DataFrame) -> DataFrame:
    """The page a run enumerates from: its latest status-200 page (ties: the
    greater page_id).  Output: run_id, line_id, page_id, product."""
    ok = pages.filter(F.col("status") == 200).select("run_id", "page_id", "fetched_at")
    best = (ok.groupBy("run_id")
            .agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id")))
    return (runs.select("run_id", "line_id")
            .join(lines.select("line_id", "product"), "line_id")
            .filter(F.col("product").isin(*PAGE_PLANS))
            .join(best, "run_id"))


def _combination_json(cols: list[str]) -> F.Column:
    return F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in cols]), {"ignoreNullFields": "false"})


SEAL_COMBINATION_FIELDS = ["category_id", "size_id", "paper_arr", "kakou", "tax_flag", "paper_name",
                           "paper_group_id", "shape", "process"]
STICKER_COMBINATION_FIELDS = ["size_id", "size_range", "width", "height", "print_color_id", "material_id",
                              "processing_opt_id", "half_cut_amount_id", "processing_opt_name"]
MULTI_COMBINATION_FIELDS = ["size_id", "print_color_id", "paper_id", "processing_opt_id", "processing_opt_name",
                            "half_cut_amount_id"]


def _seal_plan(opts: DataFrame) -> DataFrame:
    combos, _ = seal_combinations(opts)
    planned = combos.withColumn("kakou", F.col("finish_id").cast("string"))
    planned = planned.withColumn("category_id", codes.seal_category(F.col("kakou")))
    body = build_form([("category_id", F.col("category_id")), ("size_id", F.col("size_id")), ("paper_arr[]", F.col("paper_id")),
                       ("kakou", F.col("kakou")), ("tax_flag", F.lit("false"))])
    named = planned.withColumns({"form_body": body, "paper_arr": F.col("paper_id"), "tax_flag": F.lit("false"),
                                 "paper_group_id": F.col("group_id"), "shape": F.col("size_label"), "process": F.col("finish_name")})
    return named.select("page_id", "form_body", _combination_json(SEAL_COMBINATION_FIELDS).alias("combination"))


def _sticker_plan(opts: DataFrame) -> DataFrame:
    return _requests(sticker_combinations(opts), sticker_fields()).select(
        "page_id", "form_body", _combination_json(STICKER_COMBINATION_FIELDS).alias("combination"))


def _multi_plan(opts: DataFrame) -> DataFrame:
    return _requests(multi_combinations(opts), multi_fields()).select(
        "page_id", "form_body", _combination_json(MULTI_COMBINATION_FIELDS).alias("combination"))


# Products whose combinations come from option pages: options -> page_id, form_body, combination.
PAGE_PLANS: dict[str, Callable[[DataFrame], DataFrame]] = {"seal": _seal_plan, "sticker": _sticker_plan, "multi": _multi_plan}
# Products with fixed combinations: their product_lines -> line_id and the request fields in order.
LINE_PLANS: dict[str, Callable[[DataFrame], DataFrame]] = {}


def planned_requests(runs: DataFrame, pages: DataFrame, lines: DataFrame, opts: DataFrame) -> DataFrame:
    """One row per (run_id, form_body): run_id, page_id (null without option page),
    product, form_body and the combination as a JSON record."""
    plans = [plan(opts).withColumn("product", F.lit(product)) for product, plan in PAGE_PLANS.items()]
    joined = run_pages(runs, pages, lines).join(reduce(DataFrame.unionByName, plans), ["page_id", "product"])
    planned = joined.select("run_id", "form_body", "page_id", "product", "combination")
    for product, plan in LINE_PLANS.items():
        fields = plan(lines.filter(F.col("product") == product))
        names = [c for c in fields.columns if c != "line_id"]
        requests = fields.select("line_id", build_form([(c, F.col(f"`{c}`")) for c in names]).alias("form_body"),
                                 F.to_json(F.struct(*[F.col(f"`{c}`") for c in names])).alias("combination"))
        planned = planned.union(runs.join(requests, "line_id").select(
            "run_id", "form_body", F.lit(None).cast("long"), F.lit(product), "combination"))
    return planned.groupBy("run_id", "form_body").agg(*[F.min(c).alias(c) for c in ("page_id", "product", "combination")])
