"""Language identification by prediction by partial matching.

Every language has a byte context trie with frozen statistics; the language
whose trie gives a text the shortest code is predicted."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, slices, text_bytes, whole_row
from .ppm import Trie, read_grams
from .words import Lookup

ORDER = 3
# Whole training texts taken per language.  More do not change the statistics
# of byte contexts this short.
TEXTS_PER_LANGUAGE = 500
UNKNOWN = "und"
_ASCII_LETTER, _LETTER = regex.compile(rb"[A-Za-z]"), regex.compile(r"\p{L}")


def held_out(id_col: str | Column, parts: int, part: int) -> Column:
    """Rows that no model may learn from, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary") if isinstance(id_col, str) else id_col) % parts == part


class LanguageModel:
    """A trie per language, and for every gram that any of them has seen its
    code length in all of them."""

    def __init__(self, languages: list[str], tries: list[Trie]):
        self.languages, self.tries = languages, tries
        seen = [t.levels[0].grams for t in tries]
        grams = np.unique(np.concatenate(seen)) if seen else np.zeros(0, np.uint64)
        self.grams = Lookup(grams)
        self.table = np.stack([t.log2(grams) for t in tries], axis=1) if tries else np.zeros((0, 0))

    def log2(self, texts: list[bytes]) -> np.ndarray:
        """log2 probability of each text (row) in each language (column)."""
        grams, offsets = read_grams(texts, ORDER)
        at, known = self.grams.find(grams)
        values = self.table[at]
        if not known.all():
            new, back = np.unique(grams[~known], return_inverse=True)
            values[~known] = np.stack([t.log2(new) for t in self.tries], axis=1)[back]
        return np.add.reduceat(values, offsets[:-1], axis=0)  # every text has the gram of its end


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fits the tries on at most `texts_per_language` whole texts of each
    language, picked by a hash of the id.  `labelled` has doc_id, text and
    lang; rows without text or language are left out."""
    rows = labelled.where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = rows.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= texts_per_language).select("doc_id").distinct()
    # No more ids than texts_per_language for each language.
    sample = rows.join(F.broadcast(picked), "doc_id", "left_semi").select("lang", "text")

    def count(batches):
        for batch in batches:
            texts, langs = text_bytes(batch.column("text")), np.array(batch.column("lang").to_pylist(), object)
            for lang in np.unique(langs):
                own = [t for t, x in zip(texts, langs, strict=True) if x == lang]
                for first, last in slices(own):
                    grams, n = np.unique(read_grams(own[first:last], ORDER)[0], return_counts=True)
                    yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)),
                                           pa.array(n)], ["lang", "gram", "n"])

    grams = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(grams["lang"].unique())
    tries = []
    for lang in languages:
        own = grams[grams["lang"] == lang]
        tries.append(Trie(own["gram"].to_numpy(np.int64).view(np.uint64), own["n"].to_numpy(), ORDER))
    return LanguageModel(languages, tries)


def _has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text) or _LETTER.search(text.decode()))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Every input row, whole, in the column `row`, with lang_pred and score.

    score is the probability of the predicted language if all were equally
    likely beforehand.  Null texts and texts without any letter get `und` and
    score 0, as does every text if the model has learned no language.  Texts
    are scored whole; repeated rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            model = shared.value
            texts = text_bytes(batch.column("row").field(text_col))
            names, scores = [], []
            for first, last in slices(texts):
                if not model.languages:
                    names += [UNKNOWN] * (last - first)
                    scores += [0.0] * (last - first)
                    continue
                bits = model.log2(texts[first:last])
                best = bits.argmax(axis=1)
                chance = 1 / np.exp2(np.maximum(bits - bits.max(axis=1, keepdims=True), -1000)).sum(axis=1)
                names += [model.languages[i] for i in best]
                scores += chance.tolist()
            letters = [_has_letter(t) for t in texts]
            yield pa.record_batch(
                [batch.column("row"), pa.array([n if a else UNKNOWN for n, a in zip(names, letters, strict=True)], pa.string()),
                 pa.array([s if a else 0.0 for s, a in zip(scores, letters, strict=True)], pa.float64())],
                ["row", "lang_pred", "score"])

    rows = docs.select(whole_row(docs))
    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {row_type}, lang_pred string, score double")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents in which a language was found, all columns unchanged.  The
    tries are fitted on the labelled part of the same documents.  Where none is
    labelled, every text with a letter stays."""
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_languages(docs, model).where(F.col("lang_pred") != UNKNOWN).select("row.*")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by tries fitted on four fifths of the
    labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    model = learn_languages(docs.where(~held_out("doc_id", 5, 0)))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", held_out("row.doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
