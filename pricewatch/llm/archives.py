"""Archiving crawled pages as WARC, each distinct payload once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.session import new_job_dir

from .common import read_table
from .warc import SCHEMA, WarcSource, payload_digest

PREFIX = "urn:page:"
FILTER_PUSHDOWN = "spark.sql.python.filterPushdown.enabled"


def archive_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """One WARC record per page, in the columns that the `warc` source writes.

    Of pages with equal payloads of at least `least_bytes`, the one with the
    largest page_id is a response and the others revisit it.  A null html is an
    empty payload.  Pages without an id, and repeated rows of the largest id,
    are responses.  Other columns than page_id, url and html are ignored."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("target_uri"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sum", F.sha1("payload"))
    facts = rows.where(F.octet_length("payload") >= least_bytes).select("page_id", "sum")
    # Only ids and checksums meet here; a payload that is everywhere is one row of `newest`.
    newest = facts.groupBy("sum").agg(F.max("page_id").alias("newest"), F.min("page_id").alias("oldest")).where(
        "newest > oldest").select("sum", "newest")
    revisits = facts.join(newest, "sum").where("page_id < newest").distinct()
    rows = rows.join(revisits, ["page_id", "sum"], "left")
    return rows.select(
        F.concat(F.lit(PREFIX), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(F.col("newest").isNull(), "response").otherwise("revisit").alias("record_type"), "target_uri",
        F.concat(F.lit(PREFIX), F.col("newest").cast("string")).alias("refers_to"),
        F.lit(None).cast("string").alias("payload_digest"), F.lit(None).cast("long").alias("payload_length"), "payload")


def write_archives(pages: DataFrame, path: str) -> None:
    pages.sparkSession.dataSource.register(WarcSource)
    archive_records(pages).write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of archives.  Tests of record_type and other
    headers reach the reader, which then skips the payloads they exclude."""
    spark.conf.set(FILTER_PUSHDOWN, "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(SCHEMA).load(path)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all pages to archives and reads them back: what kind of record
    each page became, and the length and digest of its payload."""
    path = f"{new_job_dir(spark, 'archives')}/warc"
    write_archives(read_table(spark, base_dir, "pages"), path)
    records = read_archives(spark, path).where(F.col("record_type").isin("response", "revisit"))
    page = lambda c: F.substring(c, len(PREFIX) + 1, 20).try_cast("long")
    return records.select(page(F.col("record_id")).alias("page_id"), F.col("payload_length").alias("payload_bytes"),
                          "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to"))
