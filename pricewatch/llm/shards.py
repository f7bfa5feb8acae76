"""Sharding by proportional stratified interleaving.

Rows are put in a seeded random order within their source; a row's fractional
rank is its place in that order over the size of the source.  Sorted by
fractional rank, every stretch of the corpus holds the sources in their overall
proportions, so cutting the order into equal runs gives shards that all match
the mixture and whose row counts differ by one at most.

Both rankings work by bins: rows are ranked inside narrow bins of a value that
is spread evenly, and a bin's offset comes from the summed counts of the bins
before it.  No source, however large, is ever sorted in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table

BINS = 1 << 12


def assign_shards(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """One row per input row: doc_id, size (UTF-8 bytes of the text plus 8),
    text_crc32, shard (0 to shards - 1) and slot (0, 1, ... within the shard).

    A null text has no bytes; rows without a source form a stratum of their
    own.  Repeated rows each get a slot.  An empty table gives no rows.  Other
    columns are ignored, whatever their names."""
    raw = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(raw) + F.lit(8)).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("stratum"),
    ).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))
    rows = rows.withColumn("bin", F.pmod("draw", F.lit(BINS)).cast("int"))

    # Rank within the source.
    counts = rows.groupBy("stratum", "bin").agg(F.count("*").alias("in_bin"))
    before = Window.partitionBy("stratum").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("stratum", "bin", F.coalesce(F.sum("in_bin").over(before), F.lit(0)).alias("before"),
                           F.sum("in_bin").over(Window.partitionBy("stratum")).alias("total"))
    order = Window.partitionBy("stratum", "bin").orderBy("draw", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("place", F.row_number().over(order)).join(counts, ["stratum", "bin"])

    # Twice the rank minus one over twice the total is the middle of the row's share of 0 to 1.
    odd = 2 * (F.col("before") + F.col("place")) - 1
    ranked = ranked.select("doc_id", "size", "text_crc32", "stratum", "draw", (odd / (2 * F.col("total"))).alias("share"),
                           F.expr(f"cast((2 * (before + place) - 1) * {BINS} div (2 * total) as int)").alias("part"))

    # Rank in the whole corpus; the table of bins has a fixed number of rows.
    parts = ranked.groupBy("part").agg(F.count("*").alias("in_part"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("earlier"),
                         F.sum("in_part").over(Window.partitionBy()).alias("rows"))
    order = Window.partitionBy("part").orderBy("share", "stratum", "draw", "doc_id", "text_crc32", "size")
    placed = ranked.withColumn("place", F.row_number().over(order)).join(parts, "part")
    placed = placed.withColumn("at", F.col("earlier") + F.col("place") - 1)
    placed = placed.withColumn("shard", F.expr(f"cast(at * {shards} div rows as int)"))
    # Shard s begins at the first place p with p * shards >= s * rows.
    begin = F.expr(f"(shard * rows + {shards - 1}) div {shards}")
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("at") - begin).alias("slot"))


def write_shards(docs: DataFrame, shards: int, path: str, seed: int = 0) -> None:
    """Writes documents with unique ids to one folder per shard, rows in slot
    order within each file."""
    placed = assign_shards(docs, shards, seed).select(F.col("doc_id").alias("_id"), F.col("shard"), F.col("slot"))
    rows = docs.drop("shard", "slot").join(placed, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
    rows.hint("rebalance", "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def corpus_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Puts all documents into 24 shards of equal row counts, each with the
    sources in their overall proportions."""
    placed = assign_shards(read_table(spark, base_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
