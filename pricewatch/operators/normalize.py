"""Accepted price cells -> coded price rows (18-field production row and the
21-field history row), record numbering and per-run totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.functions import codes
from pricewatch.sources.tables import PRICE_ROW, PRICE_ROW_COLUMNS

def _resolved():
    return [
        F.col("c.set").alias("set"), F.col("c.day").alias("day"),
        F.coalesce(F.col("c.price2_n"), F.col("c.price_n")).alias("List_price"),
        F.col("c.price_n").alias("campaign_price"),
        F.coalesce(F.col("c.price2_n"), F.col("c.price_n")).alias("Actual_price"),
    ]


def accepted_cells(classified: DataFrame, products) -> DataFrame:
    """One row per cell of accepted responses of the given products; the cell
    struct is ``c`` and its 1-based position in the response is ``cell_no``."""
    # The acceptance test goes into the generator rather than a filter: a
    # filter on it would be pushed below the projection that parses the grid
    # and repeat that parse.
    return (classified.filter(F.col("product").isin(*products))
            .select("*", F.posexplode(F.when(F.col("accepted"), F.col("cells"))).alias("cell_no", "c"))
            .withColumn("cell_no", F.col("cell_no") + 1)
            .drop("cells"))


def resolve_prices(classified: DataFrame) -> DataFrame:
    cells = accepted_cells(classified, ["seal", "sticker", "multi", "seal_fixed"])
    return cells.select("response_id", *_resolved(), F.col("c.price2_n").isNotNull().alias("has_campaign"))


def default_row() -> dict[str, Column]:
    """The 18 fields of a production row as name -> expression, as far as they don't
    depend on the product; the rest is null."""
    fields = {f.name: F.lit(None).cast(f.dataType) for f in PRICE_ROW.fields}
    return fields | {
        "yid": F.lit(21), "oid4": F.lit(1), "weight": F.lit(0), "day": F.col("c.day"), "set": F.col("c.set"),
        "List_price": F.coalesce(F.col("c.price2_n"), F.col("c.price_n")), "campaign_price": F.col("c.price_n"),
        "Actual_price": F.coalesce(F.col("c.price2_n"), F.col("c.price_n")), "start_date": F.to_date("crawl_ts"),
    }


def _row(oid1, oid2, oid3, shape, size, color, path, is_variable, pid) -> dict[str, Column]:
    return default_row() | {"oid1": oid1, "oid2": F.lit(oid2), "oid3": oid3, "shape": shape, "size": size, "color": color, "path": path,
                            "is_variable": F.lit(is_variable), "pid": pid}


def _named(row: dict) -> list:
    return [row[f.name].cast(f.dataType).alias(f.name) for f in PRICE_ROW.fields]


def seal_row(compat: bool = False):
    return _row(codes.lamination_code(F.col("finish_label"), compat), 80, codes.seal_paper_glue(F.col("paper_id")),
                codes.shape_code(F.col("size_label"), compat), codes.seal_size_code(F.col("size_label"), compat),
                F.lit(40), F.lit("0"), False, codes.seal_paper_pid(F.col("paper_id")))


def sticker_row(compat: bool = False):
    return _row(codes.lamination_code(codes.sticker_finish_name(F.col("finish_id")), compat), 82,
                codes.sticker_material_glue(F.col("material_id")), F.lit(6), codes.sticker_band(F.col("size_id")),
                codes.color_code(F.col("color_id")), F.col("half_cut_id"), True,
                codes.sticker_material_pid(F.col("material_id")))


def multi_row(compat: bool = False):
    return _row(codes.lamination_code(codes.multi_finish_name(F.col("finish_id")), compat), 80,
                codes.multi_paper_glue(F.col("paper_id")), F.lit(7), codes.multi_size_code(F.col("size_id")),
                codes.color_code(F.col("color_id")), codes.halfcut_band(F.col("half_cut_id")), False,
                codes.multi_paper_pid(F.col("paper_id")))


ROW_BUILDERS = {"seal": seal_row, "sticker": sticker_row, "multi": multi_row}
# The fields of a cell that these builders read; those of other products may read any.
ROW_CELL_FIELDS = ("set", "day", "price_n", "price2_n")
BUILT_IN = frozenset(ROW_BUILDERS)


def normalize(classified: DataFrame, product: str, keep=("response_id",), compat: bool = False) -> DataFrame:
    """Accepted cells of one production product -> the 18-field price row."""
    cells = accepted_cells(classified, [product])
    return cells.select(*keep, *_named(ROW_BUILDERS[product](compat)))


def normalize_history(classified: DataFrame, keep=("response_id",)) -> DataFrame:
    """Accepted fixed-option seal cells -> the 21-field history row."""
    cells = accepted_cells(classified, ["seal_fixed"])
    return cells.select(
        *keep,
        F.lit(21).cast("long").alias("yid"), F.lit(1).cast("long").alias("oid1"), F.lit(80).cast("long").alias("oid2"),
        F.lit(1).cast("long").alias("oid3"), F.lit(1).cast("long").alias("oid4"),
        F.col("size_id").alias("shape"), F.col("size_id").alias("size"), F.lit(40).cast("long").alias("color"),
        F.lit(1).cast("long").alias("path"), F.lit(True).alias("is_variable"), F.lit(99).cast("long").alias("pid"),
        F.lit(0).cast("long").alias("weight"), F.col("c.day").alias("day"), F.col("c.set").alias("set"),
        F.col("c.price_n").alias("List_price"), F.col("c.price_n").alias("campaign_price"),
        F.col("c.price_n").alias("Actual_price"), F.to_date("crawl_ts").alias("start_date"),
        F.lit(codes.OPEN_END_DATE).cast("date").alias("end_date"), F.to_date("crawl_ts").alias("create_at"),
        F.col("c.s_id").alias("org_spec_id"),
    )


def numbered_history(counted_classified: DataFrame) -> DataFrame:
    """The history rows of counted fixed-option responses, numbered per run as idx like
    production rows: line_id, run_id, response_id, idx and the 21 fields."""
    mine = counted_classified.filter(F.col("product") == "seal_fixed")
    number = (F.col("offset") + F.col("cell_no")).cast("long").alias("idx")
    return normalize_history(mine.join(response_offsets(mine), "response_id"), keep=("line_id", "run_id", "response_id", number))


def response_offsets(accepted: DataFrame) -> DataFrame:
    """Per accepted response of a run, the number of rows of the run that come
    before it (order: crawl_ts, response_id).

    Two-level prefix sum: rows per (run, crawl hour) are summed first and
    offset with a window over the run's hours, then responses are offset
    inside their hour.  No task ever sorts a whole run, so a huge run spreads
    over as many tasks as it has hours."""
    r = accepted.select("run_id", "response_id", "crawl_ts", "n_cells",
                        F.date_trunc("hour", "crawl_ts").alias("bucket"))
    totals = r.groupBy("run_id", "bucket").agg(F.sum("n_cells").alias("bucket_rows"))
    before = Window.partitionBy("run_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_off = totals.select("run_id", "bucket", F.coalesce(F.sum("bucket_rows").over(before), F.lit(0)).alias("b_off"))
    inside = (Window.partitionBy("run_id", "bucket").orderBy("crawl_ts", "response_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    within = r.withColumn("w_off", F.coalesce(F.sum("n_cells").over(inside), F.lit(0)))
    return (within.join(bucket_off, ["run_id", "bucket"])
            .select("response_id", (F.col("b_off") + F.col("w_off")).cast("long").alias("offset")))


def production_row(compat: bool = False) -> list[F.Column]:
    """The 18-field row of any production product, chosen by its product."""
    built = {p: f(compat) for p, f in ROW_BUILDERS.items()}
    row = {}
    for f in PRICE_ROW.fields:
        chosen = F.lit(None).cast(f.dataType)
        for product, fields in built.items():
            chosen = F.when(F.col("product") == product, fields[f.name].cast(f.dataType)).otherwise(chosen)
        row[f.name] = chosen
    return _named(row)


def crawl_prices(counted_classified: DataFrame, product: str | None = None, compat: bool = False, keep: tuple = ()) -> DataFrame:
    """Numbered price rows of the production products over counted responses:
    run_id, response_id, idx and the 18 fields (product kept when no single
    product is asked for), after the columns of the response named in `keep`.  All products go through one explode and one
    numbering; a run belongs to one line, so numbering per run is unaffected."""
    products = [product] if product else list(ROW_BUILDERS)
    mine = counted_classified.filter(F.col("product").isin(*products))
    # Offsets are joined per response, before the cells are exploded, so the
    # join moves one row per response rather than one per cell, and of its cells
    # only what the rows need.  Rejected responses carry n_cells = 0 and shift
    # nothing.
    cells = F.arrays_zip(*[F.col(f"cells.{name}") for name in ROW_CELL_FIELDS]) if BUILT_IN.issuperset(products) else F.col("cells")
    with_offset = mine.withColumn("cells", cells).join(response_offsets(mine), "response_id")
    cells = accepted_cells(with_offset, products)
    numbered = cells.select("product", *keep, "run_id", "response_id",
                            (F.col("offset") + F.col("cell_no")).cast("long").alias("idx"), *production_row(compat))
    return numbered.select(*([] if product else ["product"]), *keep, "run_id", "response_id", "idx", *PRICE_ROW_COLUMNS)


def crawl_summary(runs: DataFrame, all_classified: DataFrame, counted_classified: DataFrame) -> DataFrame:
    """Per crawl run: distinct requests, accepted counted ones, success
    percentage (two decimals, null for no requests) and price rows."""
    combos = all_classified.groupBy("run_id").agg(F.count_distinct("request_body").alias("combinations"))
    ok = (counted_classified.groupBy("run_id")
          .agg(F.count_if("accepted").alias("successes"), F.sum("n_cells").alias("cells")))
    return (runs.select("run_id", "line_id")
            .join(combos, "run_id", "left").join(ok, "run_id", "left")
            .select("run_id", "line_id",
                    F.coalesce("combinations", F.lit(0)).cast("long").alias("combinations"),
                    F.coalesce("successes", F.lit(0)).cast("long").alias("successes"),
                    F.when(F.coalesce("combinations", F.lit(0)) > 0,
                           F.bround(F.col("successes") * 100.0 / F.col("combinations"), 2)).alias("success_pct"),
                    F.coalesce("cells", F.lit(0)).cast("long").alias("cells")))


def reject_report(runs: DataFrame, counted_classified: DataFrame) -> DataFrame:
    rej = counted_classified.select("run_id", "reason")
    rejected = F.col("reason").isNotNull()
    g = (rej.join(runs.select("run_id", "line_id", F.to_date("started_at").alias("crawl_date")), "run_id")
         .groupBy("line_id", "crawl_date", "reason")
         .agg(F.count_if(rejected).alias("n"), F.count_distinct(F.when(rejected, F.col("run_id"))).alias("runs")))
    return g.filter(F.col("n") > 0)
