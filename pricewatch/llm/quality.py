"""Quality scores by attention-based multiple-instance learning.

A document is a bag of passages.  Every passage is encoded from its characters
and repetitions; gated attention, learned from the labels of whole documents,
weighs the passages, and the weighted sum is scored.  So a document may be
marked down for one bad stretch, without labels for passages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import keyed, read_table, slices, text_bytes
from .language import held_out
from .words import NON_SPACE, read_words

PASSAGE_WORDS = 100
# The classifier is fitted on at most this many labelled documents.
SAMPLE = 6000
HIDDEN = 24
THRESHOLD = 0.3
FEATURES = 256 + 4


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of about 100 words, and where each text's
    passages begin.  A text without words has one empty passage."""
    words = read_words(texts, NON_SPACE, lower=False)
    counts = words.counts()
    passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    begins = np.concatenate([[0], np.cumsum(passages)])
    place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], counts)
    passage = np.repeat(begins[:-1], counts) + place // PASSAGE_WORDS
    total, lengths = begins[-1], words.end - words.start
    raw = np.frombuffer(words.data, np.uint8)
    letters = np.bincount(np.repeat(passage, lengths) * 256 + raw[NON_SPACE[raw]], minlength=total * 256).reshape(total, 256)
    n = np.bincount(passage, minlength=total)
    order = np.lexsort((words.hashes, passage))
    distinct = (np.diff(passage[order], prepend=-1) != 0) | (np.diff(words.hashes[order], prepend=np.uint64(0)) != 0)
    twice = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (passage[1:] == passage[:-1]))[:len(passage)]
    some = np.maximum(n, 1)
    more = [np.bincount(passage[order], distinct, total) / some, np.bincount(passage, twice, total) / some,
            letters.sum(axis=1) / some / 10, np.log1p(n) / 5]
    return np.column_stack([np.sqrt(letters / np.maximum(letters.sum(axis=1, keepdims=True), 1)), *more]).astype(np.float32), begins


class AttentionClassifier:
    """Gated attention over encoded passages, trained by Adam on log loss."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        shape = {"E": (FEATURES, HIDDEN), "e": (HIDDEN,), "V": (HIDDEN, HIDDEN), "U": (HIDDEN, HIDDEN), "w": (HIDDEN,),
                 "c": (HIDDEN,), "b": (1,)}
        self.p = {k: rng.standard_normal(s) / np.sqrt(s[0]) * (len(s) > 1 or k in "wc") for k, s in shape.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, begins: np.ndarray):
        p, first, bag = self.p, begins[:-1], np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        h = np.tanh(x @ p["E"] + p["e"])
        v, u = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-h @ p["U"]))
        s = (v * u) @ p["w"]
        a = np.exp(s - np.maximum.reduceat(s, first)[bag])
        a /= np.add.reduceat(a, first)[bag]
        z = np.add.reduceat(a[:, None] * h, first)
        return bag, h, v, u, a, z, 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["b"], -500, 500)))

    def predict(self, x: np.ndarray, begins: np.ndarray) -> np.ndarray:
        return self._forward((x - self.mean) / self.scale, begins)[-1]

    def _gradients(self, x, begins, y):
        p = self.p
        bag, h, v, u, a, z, out = self._forward(x, begins)
        d = (out - y) / len(y)
        dz = d[:, None] * p["c"]
        da = (h * dz[bag]).sum(axis=1)
        ds = a * (da - np.add.reduceat(a * da, begins[:-1])[bag])
        dv, du = ds[:, None] * p["w"] * u * (1 - v**2), ds[:, None] * p["w"] * v * u * (1 - u)
        dh = (a[:, None] * dz[bag] + dv @ p["V"].T + du @ p["U"].T) * (1 - h**2)
        return {"E": x.T @ dh, "e": dh.sum(axis=0), "V": h.T @ dv, "U": h.T @ du, "w": (v * u).T @ ds, "c": z.T @ d,
                "b": d.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], y: np.ndarray, epochs: int = 25, batch: int = 64, rate: float = 0.004, seed: int = 0):
        rows = np.concatenate(bags)
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 0.01
        rng, t = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for i in range(0, len(order), batch):
                picked = order[i:i + batch]
                x = (np.concatenate([bags[j] for j in picked]) - self.mean) / self.scale
                begins = np.concatenate([[0], np.cumsum([len(bags[j]) for j in picked])])
                t += 1
                for k, g in self._gradients(x, begins, y[picked]).items():
                    g = g + 1e-4 * self.p[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g**2
                    self.p[k] -= rate * first[k] / (1 - 0.9**t) / (np.sqrt(second[k] / (1 - 0.999**t)) + 1e-8)
        return self


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AttentionClassifier:
    """Fits a classifier on at most `sample` whole documents with a label in
    labels.quality, picked by a hash of the id.  Without any it stays as it
    began, and its scores mean nothing."""
    labels = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def encode(batches):
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            for first, last in slices(texts):
                x, begins = encode_passages(texts[first:last])
                yield pa.record_batch([pa.array([x[a:b].tobytes() for a, b in zip(begins, begins[1:])], pa.binary()),
                                       batch.column("quality").slice(first, last - first)], ["bag", "quality"])

    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("text", F.col("quality").cast("int"))
    rows = rows.mapInArrow(encode, "bag binary, quality int").toPandas()
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows["bag"]]
    model = AttentionClassifier()
    return model.fit(bags, rows["quality"].to_numpy(float)) if bags else model


def score_quality(docs: DataFrame, model: AttentionClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id and score, 0 to 1, the higher the likelier
    label 1.  All passages of a text count.  Null and empty texts are scored as
    one empty passage.  Other columns are ignored, whatever their names."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            scores = [shared.value.predict(*encode_passages(texts[a:b])) for a, b in slices(texts)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return keyed(docs, id_col, text_col).mapInArrow(run, f"doc_id {id_type}, score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores all documents by a classifier fitted on four fifths of the labels."""
    docs, out = read_table(spark, base_dir, "documents"), held_out("doc_id", 5, 0)
    model = learn_quality(docs, read_table(spark, base_dir, "labels").where(~out))
    return score_quality(docs, model).select("doc_id", out.alias("held_out"), "score",
                                             (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
