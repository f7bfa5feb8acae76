"""Option lists read from parsed option pages (see ``sources.pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.functions import codes


def size_options(opts: DataFrame) -> DataFrame:
    """Seal size elements: page_id, pos, id, name (the alt label), error."""
    return (opts.filter((F.col("product") == "seal") & (F.col("dimension") == "size"))
            .select("page_id", "pos", "id", "name", "error"))


def paper_options(opts: DataFrame) -> DataFrame:
    """Seal paper groups: page_id, pos, id, name, error ('no_paper_group')."""
    return (opts.filter((F.col("product") == "seal") & (F.col("dimension") == "paper_group"))
            .select("page_id", "pos", "id", "name", "error"))


def finish_labels(opts: DataFrame) -> DataFrame:
    """Seal finish value -> label per page; the last duplicate wins."""
    return (opts.filter((F.col("product") == "seal") & (F.col("dimension") == "kakou") & F.col("id").isNotNull())
            .groupBy("page_id", "id")
            .agg(F.max_by("name", "pos").alias("name")))


def radio_options(opts: DataFrame) -> DataFrame:
    """Sticker and multi radio inputs: page_id, pos, name (group), id."""
    return (opts.filter(F.col("product").isin("sticker", "multi"))
            .select("page_id", "pos", F.col("dimension").alias("name"), "id"))


def option_ids(opts: DataFrame) -> DataFrame:
    """Per page and dimension: ids in page order (duplicates kept) and the
    number of elements without an id."""
    kept = opts.filter(F.col("error").isNull() | (F.col("dimension") != "paper_group"))
    return (kept.groupBy("page_id", "dimension")
            .agg(F.sort_array(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("pos", "id")))).alias("s"),
                 F.count_if(F.col("id").isNull()).cast("int").alias("missing"))
            .select("page_id", "dimension", F.transform("s", lambda x: x["id"]).alias("ids"), "missing"))


def shape_codes(opts: DataFrame) -> DataFrame:
    return size_options(opts).select("page_id", "pos", "name", codes.shape_code(F.col("name")).alias("shape"))


def seal_size_codes(opts: DataFrame) -> DataFrame:
    return size_options(opts).select("page_id", "pos", "name", codes.seal_size_code(F.col("name")).alias("size"))


def lamination_codes(opts: DataFrame) -> DataFrame:
    return finish_labels(opts).select("page_id", "id", "name", codes.lamination_code(F.col("name")).alias("oid1"))


def vendor_papers(opts: DataFrame) -> DataFrame:
    """Sticker material values per page -> vendor paper code, default '0'."""
    return (radio_options(opts)
            .join(opts.select("page_id", "product").distinct(), "page_id")
            .filter((F.col("product") == "sticker") & (F.col("name") == "paper_material") & F.col("id").isNotNull())
            .select("page_id", F.col("id").alias("material_id")).distinct()
            .select("page_id", "material_id", codes.vendor_paper(F.col("material_id")).alias("kami_mei")))


def option_changes(opts: DataFrame, option_pages: DataFrame) -> DataFrame:
    """Options added or removed between consecutive status-200 pages of a line.
    A page without any options has lost all that the page before it had."""
    pages = option_pages.filter(F.col("status") == 200).select("line_id", "page_id", "fetched_at").distinct()
    w = Window.partitionBy("line_id").orderBy("fetched_at", "page_id")
    seq = pages.select("line_id", "page_id", F.lag("page_id").over(w).alias("prev_page_id"))
    pairs = (option_ids(opts)
             .select("page_id", "dimension", F.explode("ids").alias("id"))
             .distinct())
    cur = seq.filter(F.col("prev_page_id").isNotNull()).join(pairs, "page_id")
    prev = (seq.filter(F.col("prev_page_id").isNotNull())
            .join(pairs.withColumnRenamed("page_id", "prev_page_id"), "prev_page_id"))
    added = (cur.join(pairs.withColumnRenamed("page_id", "prev_page_id"),
                      ["prev_page_id", "dimension", "id"], "left_anti")
             .withColumn("change", F.lit("added")))
    removed = (prev.join(pairs, ["page_id", "dimension", "id"], "left_anti")
               .withColumn("change", F.lit("removed")))
    cols = ["line_id", "page_id", "prev_page_id", "dimension", "id", "change"]
    return added.select(cols).unionByName(removed.select(cols))
