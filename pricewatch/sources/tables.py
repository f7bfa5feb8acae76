"""Explicit schemas and readers for the tables the crawl, load and change jobs
receive.  Every reader names its schema, so nothing is inferred at run time and
a drifted file fails loudly instead of silently changing types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRODUCT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_on", T.DateType()),
])

CRAWL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("trigger", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

OPTION_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

PRICE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("request_body", T.StringType()),
    T.StructField("crawl_ts", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SNAPSHOT_FILES = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("last_modified", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.StringType()),
])

FILE_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

# The 18-field production price row.
PRICE_ROW_FIELDS = [
    ("yid", T.LongType()), ("oid1", T.LongType()), ("oid2", T.LongType()),
    ("oid3", T.LongType()), ("oid4", T.LongType()), ("shape", T.LongType()),
    ("size", T.StringType()), ("color", T.LongType()), ("path", T.StringType()),
    ("is_variable", T.BooleanType()), ("pid", T.LongType()), ("weight", T.LongType()),
    ("day", T.LongType()), ("set", T.LongType()), ("List_price", T.LongType()),
    ("campaign_price", T.LongType()), ("Actual_price", T.LongType()), ("start_date", T.DateType()),
]
PRICE_ROW = T.StructType([T.StructField(n, t) for n, t in PRICE_ROW_FIELDS])
PRICE_ROW_COLUMNS = [n for n, _ in PRICE_ROW_FIELDS]

# The 21-field history row (the fixed-option crawl's format), plus line_id.
HISTORY_FIELDS = [
    ("line_id", T.LongType()),
    ("yid", T.LongType()), ("oid1", T.LongType()), ("oid2", T.LongType()),
    ("oid3", T.LongType()), ("oid4", T.LongType()), ("shape", T.StringType()),
    ("size", T.StringType()), ("color", T.LongType()), ("path", T.LongType()),
    ("is_variable", T.BooleanType()), ("pid", T.LongType()), ("weight", T.LongType()),
    ("day", T.LongType()), ("set", T.LongType()), ("List_price", T.LongType()),
    ("campaign_price", T.LongType()), ("Actual_price", T.LongType()), ("start_date", T.DateType()),
    ("end_date", T.DateType()), ("create_at", T.DateType()), ("org_spec_id", T.StringType()),
]
PRICE_HISTORY = T.StructType([T.StructField(n, t) for n, t in HISTORY_FIELDS])
HISTORY_COLUMNS = [n for n, _ in HISTORY_FIELDS]

SCHEMAS = {
    "product_lines": PRODUCT_LINES,
    "crawl_runs": CRAWL_RUNS,
    "option_pages": OPTION_PAGES,
    "price_responses": PRICE_RESPONSES,
    "snapshot_files": SNAPSHOT_FILES,
    "file_events": FILE_EVENTS,
    "price_history": PRICE_HISTORY,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<base_dir>/<name>.parquet`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).price_responses``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
