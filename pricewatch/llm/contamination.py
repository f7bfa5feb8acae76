"""Benchmark decontamination by winnowed fingerprints.

Of every 13 consecutive words the smallest hash of 7 consecutive words is kept
as their fingerprint, on both sides.  A passage of 13 words that a document
shares with a benchmark item therefore always shares its fingerprint.  Document
fingerprints that the benchmark cannot have are dropped in the scan by a bitmap
of fixed size; the rest are extended to their 13 words and joined."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import keyed, read_table, slices, text_bytes
from .words import ALPHANUMERIC, Words, read_words

SPAN = 13
GRAM = 7
# The bitmap has 2**24 bits, 2 MB, whatever the size of the benchmark.
SLOT_BITS = 24


def _windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, fingerprint and hash of every window of `width` words."""
    window, inside = words.grams(width)
    if width < GRAM + 1 or not len(window):
        mark = window
    else:
        mark = sliding_window_view(words.grams(GRAM)[0], width - GRAM + 1).min(axis=1)
    start = np.flatnonzero(inside)
    return start, mark[start], window[start]


def _benchmark_windows(batches):
    for batch in batches:
        texts = text_bytes(batch.column("text"))
        words = read_words(texts, ALPHANUMERIC, lower=True)
        for i, n in enumerate(words.counts()):
            if n:
                at = slice(words.offsets[i], words.offsets[i + 1])
                one = Words(b"", words.hashes[at], words.start[at], words.end[at], np.array([0, n]))
                width = min(int(n), SPAN)
                _, mark, window = _windows(one, width)
                ids = batch.column("doc_id").take(pa.array(np.full(len(mark), i)))
                yield pa.record_batch([ids, pa.array(np.full(len(mark), width, np.int32)), pa.array(mark.view(np.int64)),
                                       pa.array(window.view(np.int64))], ["doc_id", "width", "mark", "window"])


def _slot(mark: np.ndarray) -> np.ndarray:
    return (mark >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _document_windows(widths: list[int], bitmap: np.ndarray):
    """For each text its word count, once, and every distinct window whose
    fingerprint is in the bitmap, with its starts."""

    def run(batches):
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            for first, last in slices(texts):
                words = read_words(texts[first:last], ALPHANUMERIC, lower=True)
                counts = words.counts()
                owner = np.repeat(np.arange(last - first), counts)
                # One row without a window for every text; its random hash spreads these rows over the join.
                found = [(np.arange(last - first), np.zeros(last - first, int), np.zeros(last - first, np.int32),
                          np.arange(last - first).astype(np.uint64))]
                for width in widths:
                    start, mark, window = _windows(words, width)
                    slot = _slot(mark)
                    kept = (bitmap[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) == 1
                    start, window = start[kept], window[kept]
                    found.append((owner[start], start - words.offsets[owner[start]],
                                  np.full(len(start), width, np.int32), window))
                text, start, width, window = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.lexsort((start, window, width, text))
                text, start, width, window = text[order], start[order], width[order], window[order]
                new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(width, prepend=-1) != 0)
                                     | (np.diff(window, prepend=np.uint64(0)) != 0))
                starts = pa.ListArray.from_arrays(pa.array(np.append(new, len(text)).astype(np.int32)),
                                                  pa.array(start.astype(np.int32)))
                rows = pa.array(text[new] + first)
                yield pa.record_batch(
                    [batch.column("doc_id").take(rows), batch.column("tag").take(rows),
                     pa.array(counts[text[new]].astype(np.int32)), pa.array(width[new]),
                     pa.array(window[new].view(np.int64)), starts],
                    ["doc_id", "tag", "n_words", "width", "window", "starts"])

    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, tag (hash of its text), n_words, spans
    (start and end, in words, of every window shared with the benchmark), n_hit
    (words in any span) and items (ids of the matching items, as
    sorted strings).

    Words are runs of ASCII letters and digits and of characters outside ASCII,
    compared without ASCII case.  Items of fewer than 13 words match as a whole.
    Null and empty texts have no words and match nothing, nor do null items; an
    item without an id counts in the spans but cannot be listed.  Rows that
    repeat both id and text are one document.  An empty benchmark matches
    nothing.  Other columns are ignored, whatever their names."""
    spark = docs.sparkSession
    item_type = benchmark.schema[item_col].dataType.simpleString()
    item_windows = keyed(benchmark, item_col, item_text_col).mapInArrow(
        _benchmark_windows, f"doc_id {item_type}, width int, mark long, window long")
    bits = item_windows.select(F.shiftrightunsigned("mark", 64 - SLOT_BITS).alias("slot")).groupBy(
        F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    bitmap = np.zeros(1 << (SLOT_BITS - 6), np.uint64)
    for at, value in bits.collect():  # no more rows than the bitmap has places
        bitmap[at] = np.int64(value).astype(np.uint64)
    widths = sorted(r.width for r in item_windows.select("width").distinct().collect())

    id_type = docs.schema[id_col].dataType.simpleString()
    found = keyed(docs, id_col, text_col).mapInArrow(
        _document_windows(widths, bitmap),
        f"doc_id {id_type}, tag int, n_words int, width int, window long, starts array<int>")
    items = item_windows.groupBy("width", "window").agg(F.collect_set(F.col("doc_id").cast("string")).alias("items"))
    hits = found.join(items, ["width", "window"], "left")
    spans = F.when(F.col("items").isNotNull(),
                   F.transform("starts", lambda s: F.struct(s.alias("start"), (s + F.col("width")).alias("end"))))
    per_doc = hits.groupBy("doc_id", "tag").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list(spans))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    # The windows are sorted by start, so one pass counts the words in their union.
    hit = F.aggregate("spans", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), lambda n, s: F.struct(
        (n["words"] + F.greatest(s["end"] - F.greatest(s["start"], n["end"]), F.lit(0))).alias("words"),
        F.greatest(s["end"], n["end"]).alias("end")), lambda n: n["words"].cast("long"))
    return per_doc.select("doc_id", "tag", "n_words", "spans", hit.alias("n_hit"), "items")


def is_contaminated() -> Column:
    """A twentieth of the words or more come from the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without the contaminated ones, all columns unchanged."""
    bad = find_contamination(docs, benchmark).where(is_contaminated()).select(
        F.col("doc_id").alias("_bad_id"), F.col("tag").alias("_bad_tag"))
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_bad_id"]) & (F.hash(docs["text"]) == bad["_bad_tag"]), "left_anti")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
