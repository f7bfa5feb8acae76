"""Captured price responses: the combination each was requested for, the
lookups it needs, and whether it is accepted as a whole.

``classify_responses`` is the shared core of the crawl jobs: one row per
response with its product, decoded request attributes, typed grid cells and
its quarantine reason.  All of it is computed row by row; the only joins are
to the small per-page label tables, which adaptive execution broadcasts while
they are small and shuffles when they are not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.functions import codes
from pricewatch.functions.text import form_field, form_pairs
from pricewatch.operators import options as O
from pricewatch.operators.grids import WRAPPED_PRODUCTS, parse_grids


def with_product(responses: DataFrame, lines: DataFrame) -> DataFrame:
    """Adds the line's product.  product_lines is a fixed routing table of a
    few dozen rows, so it is broadcast."""
    return responses.join(lines.select("line_id", "product"), "line_id", "left")


# What a request says about its combination; null where it doesn't apply.
ATTRIBUTES = ("size_id", "paper_id", "finish_id", "material_id", "color_id", "half_cut_id", "sent_category")


def _seal_request(field) -> dict[str, Column]:
    return {"size_id": field("size_id"), "paper_id": field("paper_arr[]"), "finish_id": field("kakou"),
            "sent_category": field("category_id")}


def _sticker_request(field) -> dict[str, Column]:
    finish, cut = codes.sticker_code_parts(field("kakou1"))
    return {"size_id": field("size"), "finish_id": finish, "material_id": codes.material_from_vendor_paper(field("kami_mei")),
            "color_id": codes.color_from_category(F.lit("sticker"), field("c_id")), "half_cut_id": cut, "sent_category": field("c_id")}


def _multi_request(field) -> dict[str, Column]:
    finish, cut = codes.multi_code_parts(field("kakou1_id"))
    return {"size_id": field("size_id"), "paper_id": field("kami_mei_id"), "finish_id": finish,
            "color_id": codes.color_from_category(F.lit("multi"), field("c_id")), "half_cut_id": cut, "sent_category": field("c_id")}


# Per product, the attributes read from a request's decoded fields.
REQUEST_READERS: dict[str, Callable[[Callable[[str], Column]], dict[str, Column]]] = {
    "seal": _seal_request, "seal_fixed": _seal_request, "sticker": _sticker_request, "multi": _multi_request}


def decode_request(df: DataFrame) -> DataFrame:
    """Decodes request_body into the combination it names: adds ATTRIBUTES, of which
    sent_category is the category field sent."""
    read = {product: reader(lambda name: form_field(F.col("_pairs"), name)) for product, reader in REQUEST_READERS.items()}

    def attribute(name: str) -> Column:
        found = F.lit(None).cast("string")
        for product, values in read.items():
            if name in values:
                found = F.when(F.col("product") == product, values[name]).otherwise(found)
        return found

    return df.withColumn("_pairs", form_pairs(F.col("request_body"))).withColumns({name: attribute(name) for name in ATTRIBUTES}).drop("_pairs")


def page_labels(opts: DataFrame) -> DataFrame:
    """One row per seal page: size id -> label (first element with the id) and
    finish value -> label (last duplicate) as maps.  Bounded by one page's
    options, so attaching both label sets is a single join on page_id."""
    sizes = (O.size_options(opts).filter(F.col("id").isNotNull())
             .groupBy("page_id", "id").agg(F.min_by("name", "pos").alias("name"))
             .groupBy("page_id").agg(F.map_from_entries(F.collect_list(F.struct("id", "name"))).alias("_sizes")))
    finishes = (O.finish_labels(opts)
                .groupBy("page_id").agg(F.map_from_entries(F.collect_list(F.struct("id", "name"))).alias("_finishes")))
    return sizes.join(finishes, "page_id", "full")


def attach_labels(df: DataFrame, opts: DataFrame) -> DataFrame:
    """Adds size_label and finish_label from the response's own option page
    (seal), and group_id from the seal paper table."""
    seal = F.col("product") == "seal"
    joined = df.join(page_labels(opts), "page_id", "left")
    return (joined.withColumns({
        "size_label": F.when(seal, F.try_element_at("_sizes", F.col("size_id"))),
        "finish_label": F.when(seal, F.coalesce(F.try_element_at("_finishes", F.col("finish_id")), F.lit("1"))),
        "group_id": F.when(seal, codes.seal_paper_group(F.col("paper_id"))),
    }).drop("_sizes", "_finishes"))


def _seal_miss() -> Column:
    return F.col("size_label").isNull() | codes.seal_paper_pid(F.col("paper_id")).isNull()


def _sticker_miss() -> Column:
    return (codes.sticker_band(F.col("size_id")).isNull() | codes.sticker_material_pid(F.col("material_id")).isNull()
            | F.col("finish_id").isNull() | F.col("half_cut_id").isNull())


def _multi_miss() -> Column:
    return (codes.multi_paper_pid(F.col("paper_id")).isNull() | F.col("finish_id").isNull()
            | codes.halfcut_band(F.col("half_cut_id")).isNull())


# Per product, whether an attribute or code that its rows need is missing.
MISSES: dict[str, Callable[[], Column]] = {"seal": _seal_miss, "sticker": _sticker_miss, "multi": _multi_miss}


def lookup_miss() -> Column:
    missing = F.lit(False)
    for product, miss in MISSES.items():
        missing = F.when(F.col("product") == product, miss()).otherwise(missing)
    return missing


def quarantine_reason(compat: bool = False):
    """The first failing check of a response, or null when it is accepted.
    In compatibility mode a sticker or multi cell with a null price2 fails the
    price check, as historical crawls dropped such combinations."""
    wrapped = F.col("product").isin(*WRAPPED_PRODUCTS)

    def bad_cell(c):
        bad = ~c["cell_ok"] | ~c["is_obj"] & ~wrapped
        return bad | (wrapped & c["price2"].isNull()) if compat else bad

    return (F.when(F.col("status") != 200, F.lit("status"))
            .when(~F.col("json_ok"), F.lit("json"))
            .when(~F.col("grid_kind").isin("object", "array"), F.lit("no_grid"))
            .when(wrapped & F.exists("cells", lambda c: ~c["has_one"]), F.lit("cell"))
            .when(~F.col("keys_ok") | F.exists("cells", bad_cell), F.lit("price"))
            .when(lookup_miss(), F.lit("lookup")))


def classify_responses(responses: DataFrame, lines: DataFrame, opts: DataFrame, compat: bool = False) -> DataFrame:
    """One row per response: ids, product, crawl attributes, cells, reason,
    accepted and n_cells.  Responses of unknown lines keep a null product and
    are rejected as 'lookup' when they parse."""
    # Grids are parsed before any shuffle, in the scan's own partitions, and
    # the raw body is dropped straight after: the label joins that follow move
    # parsed cells, never the JSON text.
    df = parse_grids(with_product(responses, lines))
    df = decode_request(df)
    df = attach_labels(df, opts)
    reason = quarantine_reason(compat)
    reason = F.when(F.col("product").isNull() & reason.isNull(), F.lit("lookup")).otherwise(reason)
    return (df.withColumn("reason", reason)
            .withColumns({"accepted": F.col("reason").isNull(),
                          "n_cells": F.when(F.col("reason").isNull(), F.size("cells")).otherwise(F.lit(0)).cast("long")}))


ATTACH_COLUMNS = ["response_id", "product", "size_id", "size_label", "paper_id", "group_id", "material_id",
                  "color_id", "finish_id", "finish_label", "half_cut_id"]


def attach_combination(classified: DataFrame) -> DataFrame:
    return classified.select(*ATTACH_COLUMNS)


def counted(responses: DataFrame) -> DataFrame:
    """Per run and distinct request_body, the response that counts: the latest
    crawl_ts, ties to the greatest response_id; retries and late copies drop out.

    Applied to the raw responses before any parsing, so only counted bodies are
    decoded.  The choice is made on the narrow key columns with a partially
    aggregated maximum (the key is fine-grained, so no task holds more than one
    combination's copies); the chosen ids are then semi-joined back, which
    adaptive execution broadcasts while the id set is small and sort-merges
    when it is not."""
    best = (responses.groupBy("run_id", "request_body")
            .agg(F.max(F.struct("crawl_ts", "response_id"))["response_id"].alias("response_id")))
    return responses.join(best.select("response_id"), "response_id", "left_semi")


def unanswered_requests(planned: DataFrame, counted_classified: DataFrame, runs: DataFrame) -> DataFrame:
    """Planned requests that brought no usable prices, to be sent again: run_id,
    form_body, line_id, page_id and reason, 'missing' where no response has exactly that
    body, else why the counted response was rejected.  An accepted empty grid is an
    answer."""
    answers = counted_classified.select("run_id", F.col("request_body").alias("form_body"), "accepted", F.col("reason").alias("_reason"))
    left = planned.select("run_id", "form_body", "page_id").join(answers, ["run_id", "form_body"], "left").filter(~F.coalesce("accepted", F.lit(False)))
    return left.join(runs.select("run_id", "line_id"), "run_id").select(
        "run_id", "form_body", "line_id", "page_id", F.coalesce("_reason", F.lit("missing")).alias("reason"))
