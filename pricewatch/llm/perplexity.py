"""Language-model scores of documents by prediction by partial matching.

The byte contexts of the whole training corpus are counted; the code length of
every distinct gram is computed once, with escapes and exclusion, and summed
over each document.  A word-frequency score is given for comparison."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunks import answer, ask, pack
from .common import keyed, read_table, slices, stored, text_bytes
from .language import held_out
from .ppm import Trie, read_grams, sums
from .words import NON_SPACE, Lookup, read_words

ORDER = 5
WORD, BYTES = 0, 1
# Larger chunks than elsewhere, as most contexts of a chunk are in every other one too.
CHUNK_BYTES = 32 << 20
# Larger slices than elsewhere, as each makes a list of distinct keys.
COUNT_BYTES = 1 << 19
# Keys of slices that wait to be merged.  A chunk's slices have several times as many keys
# as the chunk has distinct ones.
WAITING = 1 << 20
# Stands for the end of a text among the word hashes.
END = np.uint64(0)


def _keys(texts: list[bytes], kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes or byte grams of all texts, each text with its end."""
    if kind == BYTES:
        return read_grams(texts, ORDER)
    words = read_words(texts, NON_SPACE, lower=True)
    return np.insert(words.hashes, words.offsets[1:], END), words.offsets + np.arange(len(texts) + 1)


def _distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct keys.  Sorting is several times faster here than the hash table
    that np.unique uses when nothing else is asked of it."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]


def _merge(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all parts and their total counts.  parts: distinct keys and
    the count of each, or one for all."""
    keys = _distinct(np.concatenate([np.zeros(0, np.uint64), *(part for part, _ in parts)]))
    counts = np.zeros(len(keys), np.int64)
    for part, n in parts:
        if np.ndim(n) or n:
            counts[np.searchsorted(keys, part)] += n
    return keys, counts


def _merged(parts: Iterator[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """What _merge gives for all parts, holding only some at a time."""
    held, waiting = [], 0
    for part in parts:
        held.append(part)
        waiting += len(part[0])
        if waiting > WAITING:
            held, waiting = [_merge(held)], 0
    return _merge(held)


def _count(batch):
    """Every distinct key of a chunk and how often it is in training texts."""
    texts, learn = text_bytes(batch.column("text")), batch.column("learn").to_numpy(zero_copy_only=False)

    def parts(kind: int) -> Iterator[tuple]:
        for first, last in slices(texts, COUNT_BYTES):
            keys, offsets = _keys(texts[first:last], kind)
            learned = np.repeat(learn[first:last], np.diff(offsets))
            yield np.unique(keys[learned], return_counts=True)
            yield _distinct(keys[~learned]), 0

    for kind in (WORD, BYTES):
        keys, counts = _merged(parts(kind))
        yield {"kind": pa.array(np.full(len(keys), kind, np.int8)), "key": pa.array(keys.view(np.int64)), "n": pa.array(counts)}


def _ask(batch):
    """Every distinct key of a chunk."""
    texts = text_bytes(batch.column("text"))
    for kind in (WORD, BYTES):
        keys, _ = _merged((_distinct(_keys(texts[first:last], kind)[0]), 0) for first, last in slices(texts, COUNT_BYTES))
        yield {"kind": pa.array(np.full(len(keys), kind, np.int8)), "key": pa.array(keys.view(np.int64))}


def _score(batch, answers):
    """Adds up the values of each document's keys."""
    texts = text_bytes(batch.column("text"))
    kinds, keys = answers.column("kind").to_numpy(), answers.column("key").to_numpy().view(np.uint64)
    values, known = answers.column("value").to_numpy(), answers.column("known").to_numpy()
    out = {"n_tokens": [], "n_known": [], "base_score": [], "score": []}
    tables = {}
    for kind in (WORD, BYTES):
        own = np.flatnonzero(kinds == kind)
        tables[kind] = Lookup(keys[own]), values[own], known[own]
    for first, last in slices(texts):
        words, offsets = _keys(texts[first:last], WORD)
        at, _ = tables[WORD][0].find(words)
        out["n_tokens"].append(np.diff(offsets))
        out["n_known"].append(sums(tables[WORD][2][at], offsets).round().astype(np.int64))
        out["base_score"].append(sums(tables[WORD][1][at], offsets))
        grams, offsets = _keys(texts[first:last], BYTES)
        out["score"].append(sums(tables[BYTES][1][tables[BYTES][0].find(grams)[0]], offsets))
    return pa.table({"doc_id": batch.column("doc_id"), "learn": batch.column("learn")}
                    | {k: pa.array(np.concatenate(v)) for k, v in out.items()})


def score_documents(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, learn, n_tokens, n_known, train_tokens,
    base_score and score.

    The model learns from the rows for which `learn` (an expression over
    doc_id) is true, and scores all.  score is the log10 probability of the
    text and its end, byte by byte; base_score adds log10((c + 1) / (N + V +
    1)) over the words and one end, where c is the token's count in training,
    N the count of all tokens there and V that of distinct ones; n_known counts
    tokens with c > 0.  A-Z read as a-z.  Null reads as empty: the end alone is
    scored.  With nothing to learn from, every byte is equally likely.  Other
    columns are ignored, whatever their names."""
    chunks = pack(keyed(docs, id_col, text_col).withColumn("learn", F.coalesce(learn, F.lit(False))), CHUNK_BYTES)
    counts = ask(chunks, _count, "kind byte, key long, n long")
    totals = stored(counts.groupBy("kind", "key").agg(F.sum("n").alias("n")), "corpus-counts")

    tokens, kinds = totals.where((F.col("kind") == WORD) & (F.col("n") > 0)).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = totals.where(F.col("kind") == WORD).select(
        "kind", "key", (F.log10(F.col("n") + 1) - math.log10(tokens + kinds + 1)).alias("value"), (F.col("n") > 0).alias("known"))

    grams = totals.where(F.col("kind") == BYTES)
    pairs = grams.groupBy(F.expr("key & 65535").alias("pair")).agg(F.sum("n").alias("n")).where("n > 0").orderBy("pair").collect()
    pairs = np.array([r.pair for r in pairs], np.uint64), np.array([r.n for r in pairs], np.float64)  # 65,536 at most

    def code_lengths(group: pa.Table) -> pa.Table:
        key, n = group.column("key").to_numpy(), group.column("n").to_numpy()
        bits = Trie(key.view(np.uint64), n, ORDER, pairs, "D").log2(key.view(np.uint64))
        return pa.table({"kind": pa.array(np.full(len(key), BYTES, np.int8)), "key": pa.array(key),
                         "value": pa.array(bits * math.log10(2)), "known": pa.array(n > 0)})

    context = F.expr("shiftrightunsigned(key, 8) & 65535").alias("context")
    grams = grams.groupBy(context).applyInArrow(code_lengths, "kind byte, key long, value double, known boolean")
    priced = ask(chunks, _ask, "kind byte, key long").join(words.unionByName(grams), ["kind", "key"])
    id_type = docs.schema[id_col].dataType.simpleString()
    scored = answer(chunks, priced, _score, f"doc_id {id_type}, learn boolean, n_tokens long, n_known long, "
                                            "base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores all documents by a model of six sevenths of them."""
    scored = score_documents(read_table(spark, base_dir, "documents"), ~held_out("doc_id", 7, 2))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
