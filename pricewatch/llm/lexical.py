"""Ranked lexical search: the documents whose terms answer a query best.

Documents become sparse vectors of term impacts, held some thousands at a time.
There, every term's posting list is cut into blocks of documents that resemble
each other, and a block is summed up by the largest impact of each term among its
documents.  What a query would score on that summary no document of the block can
exceed, so a block is passed over only when this bound lies below the query's worst
kept score."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import keyed, read_table, slices, stored, text_bytes
from .words import ALPHANUMERIC, Lookup, read_words

# Bytes of query text answered in one pass over the documents.
QUERY_BYTES = 4 << 20
# Impacts held at once: documents times the terms that queries ask for.
HELD = 1 << 24
# Documents in a block, on average.
BLOCK = 32


class Queries:
    """Queries as counts of numbered terms."""

    def __init__(self, ids: list, texts: list[bytes]):
        words = read_words(texts, ALPHANUMERIC, lower=True)
        self.ids = ids
        self.terms, numbers = np.unique(words.hashes, return_inverse=True)
        pairs, self.counts = np.unique(np.repeat(np.arange(len(texts)), words.counts()) * max(1, len(self.terms)) + numbers,
                                       return_counts=True)
        self.owner, self.term = np.divmod(pairs, max(1, len(self.terms)))

    def weigh(self, n_docs: int, found_in: np.ndarray) -> None:
        """Sets what one unit of impact is worth, given how many documents have each term."""
        worth = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in found_in.tolist()], float)
        self.worth = worth
        self.weight = self.counts * worth[self.term]
        first = np.searchsorted(self.owner, np.arange(len(self.ids) + 1))
        self.parts = [slice(a, b) for a, b in zip(first, first[1:])]
        # For each term, the queries that ask for it and all terms that these ask for.
        self.asked = []
        order = np.argsort(self.term, kind="stable")
        for own in np.split(self.owner[order], np.searchsorted(self.term[order], np.arange(1, len(self.terms)))) if len(order) else []:
            entries = np.concatenate([np.arange(self.parts[q].start, self.parts[q].stop) for q in own.tolist()])
            terms, column = np.unique(self.term[entries], return_inverse=True)
            weights = np.zeros((len(terms), len(own)))
            weights[column, np.searchsorted(own, self.owner[entries])] = self.weight[entries]
            self.asked.append((own, terms, weights))


def _count_terms(terms: np.ndarray):
    """Documents as counts of the terms asked for, with the number of all their terms."""
    known = Lookup(terms)

    def run(batches):
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            for first, last in slices(texts):
                words = read_words(texts[first:last], ALPHANUMERIC, lower=True)
                place, there = known.find(words.hashes)
                owner = np.repeat(np.arange(last - first), words.counts())
                pairs, counts = np.unique(owner[there] * max(1, len(terms)) + place[there], return_counts=True)
                owner, term = np.divmod(pairs, max(1, len(terms)))
                ends = pa.array(np.searchsorted(owner, np.arange(last - first + 1)).astype(np.int32))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, last - first), "n": pa.array(words.counts()),
                    "terms": pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))),
                    "counts": pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))})

    return run


def _found_in(n_terms: int):
    """How many documents of a task have each term."""

    def run(batches):
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten(), minlength=n_terms)
        term = np.flatnonzero(total)
        yield pa.record_batch([pa.array(term), pa.array(total[term])], ["term", "df"])

    return run


class Best:
    """The k best documents of each query so far."""

    def __init__(self, n: int, k: int):
        self.k, self.scores, self.docs = k, [np.zeros(0)] * n, [np.zeros(0, np.int64)] * n
        self.least = np.ones(n)  # scores start at 1

    def add(self, query: int, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.least[query]
        scores, docs = np.concatenate([self.scores[query], scores[good]]), np.concatenate([self.docs[query], docs[good]])
        order = np.lexsort((docs, -scores))[:self.k]
        self.scores[query], self.docs[query] = scores[order], docs[order]
        if len(order) == self.k:
            self.least[query] = max(1, scores[order[-1]])


def _blocks(impacts: np.ndarray, worth: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The posting list of each term, documents that resemble each other side by
    side, and where its blocks begin."""
    chosen = np.random.default_rng(0).choice(len(impacts), -(-len(impacts) // BLOCK), replace=False)
    centres = impacts[chosen] * worth.astype(np.float32)
    centres *= worth.astype(np.float32) / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1)
    nearest = np.argmax(impacts @ centres.T, axis=1)
    order = np.argsort(nearest, kind="stable")
    term, place = np.nonzero(impacts[order].T)
    doc = order[place]
    ends = np.searchsorted(term, np.arange(impacts.shape[1] + 1))
    for t in np.unique(term).tolist():
        docs = doc[ends[t]:ends[t + 1]]
        yield t, docs, np.flatnonzero(np.diff(nearest[docs], prepend=-1))


def search_held(impacts: np.ndarray, docs: np.ndarray, queries: Queries, best: Best) -> int:
    """Improves `best` by these documents; returns how many scores were computed."""
    found = [[] for _ in queries.ids]
    for t, members, starts in _blocks(impacts, queries.worth):
        asking, terms, weights = queries.asked[t]
        summary = np.maximum.reduceat(impacts[members[:, None], terms], starts)
        bounds = summary @ weights
        block, query = np.nonzero(bounds >= best.least[asking])
        ends = np.append(starts[1:], len(members))
        for b, q in zip(block.tolist(), query.tolist()):
            found[asking[q]].append((bounds[b, q], members[starts[b]:ends[b]]))
    scored = 0
    for q, blocks in enumerate(found):
        blocks.sort(key=lambda x: -x[0])
        seen, part = np.zeros(len(docs), bool), queries.parts[q]
        at, step = 0, 1
        while at < len(blocks) and blocks[at][0] >= best.least[q]:
            new = np.unique(np.concatenate([members for bound, members in blocks[at:at + step] if bound >= best.least[q]]))
            new = new[~seen[new]]
            seen[new] = True
            best.add(q, impacts[new[:, None], queries.term[part]] @ queries.weight[part], docs[new])
            scored += len(new)
            at, step = at + step, 4 * step
    return scored


def _search(queries: Queries, n_docs: int, n_words: int, k: int, id_type: pa.DataType):
    def run(batches):
        best, width = Best(len(queries.ids), k), max(1, len(queries.terms))
        step = max(BLOCK, HELD // width)
        for whole in batches:
            whole = whole.filter(whole.column("doc_id").is_valid())
            for first in range(0, len(whole), step):
                batch = whole.slice(first, step)
                terms, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
                length = 75 + 25 * batch.column("n").to_numpy() * n_docs // n_words
                row = np.repeat(np.arange(len(batch)), terms.value_lengths())
                impacts = np.zeros((len(batch), width), np.float32)  # below 10**6, so exact
                impacts[row, terms.flatten()] = 1_000_000_000 * counts // (1000 * counts + 12 * length[row])
                search_held(impacts, batch.column("doc_id").to_numpy(), queries, best)
        item = np.repeat(np.arange(len(queries.ids)), [len(x) for x in best.docs])
        yield pa.record_batch([pa.array(item), pa.array(queries.ids, id_type).take(pa.array(item)),
                               pa.array(np.concatenate([np.zeros(0, np.int64), *best.docs])),
                               pa.array(np.concatenate([np.zeros(0), *best.scores]).astype(np.int64))],
                              ["item", "item_id", "doc_id", "score"])

    return run


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k documents that score highest for each query, all if fewer score above
    0: item_id, rank (from 1), doc_id, score; equal scores stand by doc_id.

    Terms are runs of letters and digits, with all characters outside ASCII, compared
    without ASCII case.  A document's score sums, over the query's terms with repeats,
    how rare the term is times how much of the document it makes up, damped for
    repeats and long documents, in whole numbers.

    `docs` has doc_id (a whole number) and text, `queries` item_id and text; other
    columns are ignored.  Null texts and texts without terms match nothing.  Rows that
    repeat an id are documents, or queries, of their own; documents with a null id count
    in the statistics and are never returned."""
    spark, id_type = docs.sparkSession, queries.schema["item_id"].dataType.simpleString()
    texts = keyed(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = stored(queries.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null"), "queries")
    passes = max(1, -((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // -QUERY_BYTES))
    found = None
    for number in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).orderBy("item_id", "text").toArrow()
        asking = Queries(rows["item_id"].to_pylist(), text_bytes(rows["text"]))
        vectors = stored(texts.mapInArrow(_count_terms(asking.terms), "doc_id long, n long, terms array<int>, counts array<int>"), "vectors")
        size = vectors.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("words")).first()
        found_in = np.zeros(len(asking.terms), np.int64)
        for r in vectors.select("terms").mapInArrow(_found_in(len(found_in)), "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
            found_in[r.term] = r.df
        asking.weigh(size.docs, found_in)
        search = _search(asking, size.docs, size.words or 1, k, rows.schema.field("item_id").type)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = vectors.where("size(terms) > 0").mapInArrow(search, f"item long, item_id {id_type}, doc_id long, score long").withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.union(ranked)
    return found


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents most like each benchmark item."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
