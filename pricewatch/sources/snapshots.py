"""Keyed-JSON snapshot files (``{"1": row, "2": row, ...}``) and the storage
notifications that announce them.

A snapshot is one JSON object per file, so it cannot be split, and the work
spreads over files.  In the table of landed files each file is one value;
``scan_folder`` reads files in pieces instead, whatever their size.  Entries keep file
order (``from_json`` into a map keeps order and repeats), and each row's fields
are typed strictly: integer fields take JSON integers, booleans JSON booleans,
and text fields JSON strings, checked through a variant parse of the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewatch.functions.text import MAP_SS, let, parse_object
from pricewatch.sources.keyed_json import KeyedJsonSource
from pricewatch.sources.tables import PRICE_ROW_FIELDS

ROWS_OF_OBJECTS = T.MapType(T.StringType(), MAP_SS)

# Row fields typed as JSON scalars; size, path and start_date are read as text.
_TEXT_FIELDS = ("size", "path", "start_date")
_ROW_JSON = T.StructType([
    T.StructField(n, T.StringType() if n in _TEXT_FIELDS else t) for n, t in PRICE_ROW_FIELDS
])

# The two stamp spellings, yyyy-MM-dd-HH-mm-ss and yyyy-MM-dd-HHmmss, as
# patterns capturing year, month, day, hour, minute and second.
STAMP_PATTERNS = [r"^([0-9]{4})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})$",
                  r"^([0-9]{4})-([0-9]{2})-([0-9]{2})-([0-9]{2})([0-9]{2})([0-9]{2})$"]
WRITE_STAMP_FORMAT = "yyyy-MM-dd-HH-mm-ss"


# -- names --------------------------------------------------------------------
def file_name(key: Column) -> Column:
    return F.substring_index(key, "/", -1)


def name_prefix(name: Column) -> Column:
    """Text before the first '_'; null when there is none."""
    return F.when(F.instr(name, "_") > 0, F.substring_index(name, "_", 1))


def stamp_of(name: Column) -> Column:
    """The crawl timestamp between the first '_' and a final '.json', read in
    either spelling, as a zone-free timestamp; null when the name does not
    follow the convention or the date does not exist."""
    has = (F.instr(name, "_") > 0) & name.endswith(".json")
    after = F.substr(name, F.instr(name, "_") + 1)
    text = F.when(has, F.substr(after, F.lit(1), F.length(after) - 5))
    out = F.lit(None).cast("timestamp_ntz")
    for pattern in reversed(STAMP_PATTERNS):
        parts = [F.regexp_extract(text, pattern, i).cast("int") for i in range(1, 7)]
        out = F.when(text.rlike(pattern), F.try_make_timestamp_ntz(*parts)).otherwise(out)
    return out


def snapshot_file_name(prefix: Column, started_at: Column) -> Column:
    return F.concat(prefix, F.lit("_"), F.date_format(started_at, WRITE_STAMP_FORMAT), F.lit(".json"))


# -- content --------------------------------------------------------------------
def with_entries(files: DataFrame) -> DataFrame:
    """Adds well_formed, n_entries (null if malformed) and entries
    (array<struct<key, value>> of row texts in file order)."""
    strict = let(parse_object(F.col("content"), ROWS_OF_OBJECTS),
                 lambda rows: F.when(F.forall(F.map_values(rows), lambda row: row.isNotNull()), F.lit(True)))
    return (files
            .withColumn("_raw", parse_object(F.col("content")))
            .withColumn("well_formed", strict.isNotNull() & F.col("_raw").isNotNull())
            .withColumn("entries", F.when(F.col("well_formed"), F.map_entries("_raw")))
            .drop("_raw")
            .withColumn("n_entries", F.size("entries").cast("long")))


def _json_type(field: str) -> Column:
    """JSON type of a row field, from the variant parse ``_v`` of the row."""
    return F.expr(f"schema_of_variant(variant_get(_v, '$.{field}', 'variant'))")


def with_parsed_row(df: DataFrame, row_text: str) -> DataFrame:
    """Adds ``_r`` (typed struct parse) and ``_v`` (variant parse) of a row.  Of
    a repeated field both keep the last value."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn("_r", F.from_json(F.col(row_text), _ROW_JSON)).withColumn(
        "_v", F.try_parse_json(F.col(row_text)))


def typed_fields() -> list[Column]:
    """The 18 price fields from ``_r``/``_v``, strictly typed."""
    out = []
    for name, _ in PRICE_ROW_FIELDS:
        col = F.col("_r")[name]
        if name in _TEXT_FIELDS:
            col = F.when(_json_type(name) == "STRING", col)
        if name == "start_date":
            col = F.when(col.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd"))
        out.append(col.alias(name))
    return out


def entry_index(key: Column) -> Column:
    return F.when(key.rlike("^[+-]?[0-9]+$"), key.try_cast("long"))


def scan_rows(files_with_entries: DataFrame, keep=("file_key",)) -> DataFrame:
    """One row per entry of well-formed files: keep columns, pos (1-based file
    order), idx and the 18 typed fields."""
    # The test for well-formed files goes into the generator: as a filter it would be
    # pushed below the parse of the content and repeat it.
    e = (files_with_entries
         .select(*keep, F.posexplode(F.when(F.col("well_formed"), F.col("entries"))).alias("pos", "e"))
         .select(*keep, (F.col("pos") + 1).alias("pos"), entry_index(F.col("e.key")).alias("idx"),
                 F.col("e.value").alias("_row")))
    return with_parsed_row(e, "_row").select(*keep, "pos", "idx", *typed_fields())


def scan_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The rows of all snapshot files of a folder, whatever their size (file_key, pos, idx
    and the 18 typed fields), and the malformed files with their error."""
    spark.dataSource.register(KeyedJsonSource)
    entries = spark.read.format("keyed_json").load(folder)
    rows = entries.filter(F.col("error").isNull()).select("file_key", "pos", entry_index(F.col("key")).alias("idx"), "row")
    return (with_parsed_row(rows, "row").select("file_key", "pos", "idx", *typed_fields()),
            entries.filter(F.col("error").isNotNull()).select("file_key", "error"))


def malformed_files(files_with_entries: DataFrame) -> DataFrame:
    reason = (F.when(F.length("content") == 0, F.lit("empty"))
              .when(~F.col("content").rlike(r"\}\s*$"), F.lit("truncated"))
              .otherwise(F.lit("not_an_object_of_rows")))
    return files_with_entries.filter(~F.col("well_formed")).select("file_key", reason.alias("reason"))


def head_rows(files_with_entries: DataFrame, n: int = 10) -> DataFrame:
    """Leading entries of each well-formed file, stopping at the first whose
    index exceeds ``n``."""
    exceeds = F.transform("entries", lambda e: F.coalesce(entry_index(e["key"]) > F.lit(n), F.lit(False)))
    stop = F.array_position(exceeds, True)
    kept = F.when(stop > 0, F.slice("entries", F.lit(1), stop - 1)).otherwise(F.col("entries"))
    return scan_rows(files_with_entries.withColumn("entries", kept))


# -- routing ----------------------------------------------------------------------
def route(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Adds file_name, prefix, stamp, line_id, product, target_table and reason
    (not_json, unknown_prefix, no_target or null).  The lines are joined as
    their size allows."""
    named = (files.withColumn("file_name", file_name(F.col("file_key")))
             .withColumn("prefix", name_prefix(F.col("file_name")))
             .withColumn("stamp", stamp_of(F.col("file_name"))))
    lk = (lines.select(F.col("prefix").alias("_p"), F.col("line_id").alias("_line"),
                                  F.col("product").alias("_product"), F.col("target_table").alias("_target")))
    j = named.join(lk, named.prefix == lk._p, "left")
    reason = (F.when(~F.col("file_name").endswith(".json"), F.lit("not_json"))
              .when(F.col("_p").isNull(), F.lit("unknown_prefix"))
              .when(F.col("_target").isNull(), F.lit("no_target")))
    ok = reason.isNull()
    return (j.withColumn("reason", reason)
            .withColumn("line_id", F.when(ok, F.col("_line")))
            .withColumn("product", F.when(ok, F.col("_product")))
            .withColumn("target_table", F.when(ok, F.col("_target")))
            .drop("_p", "_line", "_product", "_target"))


def load_action(files_with_entries: DataFrame) -> DataFrame:
    """Adds action: 'skip' (empty or {}), 'reject' (malformed) or 'load'."""
    action = (F.when((F.length("content") == 0) | (F.col("well_formed") & (F.col("n_entries") == 0)), F.lit("skip"))
              .when(~F.col("well_formed"), F.lit("reject"))
              .otherwise(F.lit("load")))
    return files_with_entries.withColumn("action", action)


def candidates(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Routed, well-formed, non-empty files with their routing and entries."""
    return load_action(with_entries(route(files, lines))).filter(F.col("reason").isNull() & (F.col("action") == "load"))


def newest_key() -> Column:
    """A struct whose maximum is the newest file: stamped before unstamped,
    then stamp, last_modified and file_key."""
    return F.struct(F.col("stamp").isNotNull().alias("has_stamp"), F.col("stamp").alias("s"),
                    F.col("last_modified").alias("lm"), F.col("file_key").alias("fk"))


def pick_newest(df: DataFrame, keys: list[str]) -> DataFrame:
    """The newest file per key (stamp, then last_modified, then file_key).

    Chosen on narrow columns with a partially aggregated maximum, so a key with
    a great many files is still spread over tasks, then semi-joined back."""
    best = df.groupBy(*keys).agg(F.max(newest_key())["fk"].alias("_best"))
    b = best.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_best")
    cond = F.col("file_key") == F.col("_best")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    return df.join(b, cond, "left_semi")


# -- notifications ----------------------------------------------------------------
RECORDS = T.StructType([T.StructField("Records", T.ArrayType(T.StructType([
    T.StructField("eventTime", T.StringType()),
    T.StructField("s3", T.StructType([
        T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("object", T.StructType([T.StructField("key", T.StringType()),
                                              T.StructField("size", T.LongType())])),
    ])),
])))])


def notification_records(events: DataFrame) -> DataFrame:
    """One row per element of each payload's Records array: event_id,
    received_at, pos, bucket, object_key (form-decoded), file_name, prefix."""
    recs = events.select("event_id", "received_at",
                         F.posexplode(F.from_json("payload", RECORDS)["Records"]).alias("pos", "r"))
    raw_key = F.col("r.s3.object.key")
    key = F.coalesce(F.try_url_decode(raw_key), raw_key)
    return (recs.select("event_id", "received_at", F.col("pos").cast("int").alias("pos"),
                        F.col("r.s3.bucket.name").alias("bucket"), key.alias("object_key"))
            .withColumn("file_name", file_name(F.col("object_key")))
            .withColumn("prefix", F.substring_index(F.col("file_name"), "_", 1)))

