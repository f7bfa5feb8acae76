"""Removal of long word sequences that occur more than once in a corpus.

Seed: of every window of 35 words the smallest hash of 8 consecutive words is
its anchor.  Equal windows have equal anchors, and neighbouring windows mostly
share one, so a document is a short list of anchors, each with the run of
windows around it.  Extend: where an anchor occurs again, whole runs are
compared first; only runs that agree in part are extended window by window.
Texts are never compared pair by pair, so a passage that a third of the corpus
repeats costs no more than a rare one."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import keyed, read_table, slices, stored, text_bytes, tidy, whole_row
from .words import NON_SPACE, mix, read_words

SPAN = 35
ANCHOR = 8


def _anchors(span: int):
    """Every run of windows with one anchor: hashes of the anchor and of the
    whole run, and its first and last window."""

    def run(batches):
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            for begin, end in slices(texts):
                words = read_words(texts[begin:end], NON_SPACE, lower=False)
                window, inside = words.grams(span)
                if not inside.any():
                    continue
                grams = words.grams(ANCHOR)[0]
                at = np.flatnonzero(inside)
                anchor = at + sliding_window_view(grams, span - ANCHOR + 1)[at].argmin(axis=1)
                new = np.flatnonzero(np.diff(anchor, prepend=-1))
                first, last, anchor = at[new], at[np.append(new[1:], len(at)) - 1], anchor[new]
                run_hash = mix(window[first] + mix(window[last] + (last - first).astype(np.uint64))
                               + (anchor - first).astype(np.uint64))
                text = np.searchsorted(words.offsets, first, side="right") - 1
                rows = pa.array(text + begin)
                yield pa.record_batch(
                    [batch.column("doc_id").take(rows), batch.column("tag").take(rows),
                     pa.array(grams[anchor].view(np.int64)), pa.array(run_hash.view(np.int64)),
                     pa.array((first - words.offsets[text]).astype(np.int32)),
                     pa.array((last - words.offsets[text]).astype(np.int32))],
                    ["doc_id", "tag", "anchor", "run", "first", "last"])

    return run


def _extend(span: int):
    """The single windows of the listed runs of each document."""

    def run(batches):
        for batch in batches:
            texts, runs = text_bytes(batch.column("text")), batch.column("runs").to_pylist()
            for begin, end in slices(texts):
                words = read_words(texts[begin:end], NON_SPACE, lower=False)
                window = words.grams(span)[0]
                text = np.repeat(np.arange(begin, end), [len(r) for r in runs[begin:end]])
                anchor, first, last = (np.array([r[k] for i in range(begin, end) for r in runs[i]]) for k in ("anchor", "first", "last"))
                n = last - first + 1
                at = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
                text, anchor = np.repeat(text, n), np.repeat(anchor, n)
                rows = pa.array(text)
                yield pa.record_batch(
                    [batch.column("doc_id").take(rows), batch.column("tag").take(rows), pa.array(anchor),
                     pa.array(window[at + words.offsets[text - begin]].view(np.int64)), pa.array(at.astype(np.int32))],
                    ["doc_id", "tag", "anchor", "window", "first"])

    return run


def find_repeats(docs: DataFrame, span: int = SPAN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The repeated passages of each document that has any: doc_id, tag (hash
    of its text) and spans, the first word and the word after the last of every
    repeated stretch (they may overlap)."""
    texts = keyed(docs, id_col, text_col)
    key = f"doc_id {docs.schema[id_col].dataType.simpleString()}, tag int"
    anchors = stored(texts.mapInArrow(tidy(_anchors(span)), f"{key}, anchor long, run long, first int, last int"), "anchors")

    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("run") != F.max("run")).alias("varied"))
    seeds = stored(anchors.join(shared.where("n > 1").drop("n"), "anchor"), "seeds")
    varied = seeds.where("varied").withColumn("place", F.xxhash64("doc_id", "tag", "first"))
    runs = varied.groupBy("anchor", "run").agg(F.count("*").alias("n"), F.min("place").alias("example"))
    varied = varied.join(runs, ["anchor", "run"])
    whole = seeds.where("not varied").select("doc_id", "tag", "first", "last").union(
        varied.where("n > 1").select("doc_id", "tag", "first", "last"))

    # One example of each run is enough to find what other runs share with it.
    open_runs = varied.where("n = 1 or place = example").groupBy("doc_id", "tag").agg(
        F.collect_list(F.struct("anchor", "first", "last")).alias("runs")).withColumnsRenamed({"doc_id": "_id", "tag": "_tag"})
    opened = texts.join(open_runs, texts["doc_id"].eqNullSafe(open_runs["_id"]) & (texts["tag"] == open_runs["_tag"]))
    windows = stored(opened.select("doc_id", "tag", "text", "runs").mapInArrow(
        tidy(_extend(span)), f"{key}, anchor long, window long, first int"), "windows")
    again = windows.groupBy("anchor", "window").count().where("count > 1").drop("count")
    partial = windows.join(again, ["anchor", "window"]).select("doc_id", "tag", "first", F.col("first").alias("last"))
    return whole.union(partial).groupBy("doc_id", "tag").agg(
        F.collect_list(F.struct("first", (F.col("last") + span).alias("end"))).alias("spans"))


def remove_repeats(docs: DataFrame, span: int = SPAN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every input row, whole, in the column `row`, with n_words, n_removed and
    kept, its text without repeats.

    A word goes if any window of `span` words around it also starts at another
    place, in this document or another; what counts is the input, not what is
    left.  Words are runs of other bytes than ASCII white space; kept words are
    joined by one space.  Null and short texts lose nothing, unless as part of
    no window at all; null gives an empty text.  Rows that repeat id and text
    repeat each other, so their long passages all go."""
    found = find_repeats(docs, span, id_col, text_col).withColumnsRenamed({"doc_id": "_id", "tag": "_tag"})
    rows = docs.select(whole_row(docs), F.col(id_col).alias("_doc"), F.hash(F.col(text_col)).alias("_text"))
    rows = rows.join(found, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_tag")), "left")

    def cut(batches):
        for batch in batches:
            kept, total, removed = [], [], []
            for text, spans in zip(text_bytes(batch.column("row").field(text_col)), batch.column("spans").to_pylist(), strict=True):
                words = text.split()  # of bytes: by ASCII white space only
                edges = np.zeros(len(words) + 1, np.int32)
                if spans:
                    np.add.at(edges, [s["first"] for s in spans], 1)
                    np.add.at(edges, [s["end"] for s in spans], -1)
                keep = np.cumsum(edges[:-1]) == 0
                kept.append(b" ".join(compress(words, keep)))
                total.append(len(words))
                removed.append(len(words) - int(keep.sum()))
            yield pa.record_batch([batch.column("row"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())], ["row", "n_words", "n_removed", "kept"])

    row_type = rows.schema["row"].dataType.simpleString()
    return rows.select("row", "spans").mapInArrow(tidy(cut), f"row {row_type}, n_words long, n_removed long, kept string")


def strip_repeats(docs: DataFrame) -> DataFrame:
    """The documents with their repeated passages cut out; those of which
    nothing is left go.  All columns stay; n_chars, if there is one, follows the text.  Untouched
    texts keep their white space."""
    cut = remove_repeats(docs).where("n_removed = 0 or kept <> ''")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document are repeats, and a checksum of the rest."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("row.doc_id", "n_words", "n_removed",
                                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
