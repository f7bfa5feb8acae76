"""Nearest neighbours by inner product, with an adaptive dimension scan.

Vectors are put into lists around centroids and a query looks into the nearest
list first, then into some more.  There, query and candidates are rotated at
random and compared block by block of dimensions.  After each block a test on the partial product
drops candidates whose whole product is unlikely to reach the query's
twentieth best; what is left is scored exactly on the original vectors."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, stored

# The index is fitted on at most this many vectors; all vectors are indexed.
SAMPLE = 20_000
BLOCK_ROWS = 2048
QUERY_ROWS = 512
DIMENSIONS = 16
# Standard deviations that a partial product may fall short of its share.
DOUBT = 3.5
RECALL = 0.97


@dataclass
class Index:
    centroids: np.ndarray
    rotation: np.ndarray
    probes: int


def _centroids(x: np.ndarray, lists: int, rng: np.random.Generator) -> np.ndarray:
    c = x[rng.choice(len(x), lists, replace=False)]
    for _ in range(10):
        nearest = _lists(x, c)
        sums = np.zeros_like(c)
        np.add.at(sums, nearest, x)
        counts = np.bincount(nearest, minlength=lists)[:, None]
        c = np.where(counts > 0, sums / np.maximum(counts, 1), c)
    return c


def _lists(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x @ centroids.T - (centroids**2).sum(1) / 2).argmax(1)


def fit_index(x: np.ndarray, rows: int, k: int, seed: int = 0) -> Index:
    """Centroids for `rows` vectors from the sample x, and how many lists a
    query must probe for the wanted recall within the sample."""
    rng = np.random.default_rng(seed)
    lists = max(1, min(round(math.sqrt(rows)), len(x) // 16))
    centroids = _centroids(x, lists, rng)
    rotation = np.linalg.qr(rng.standard_normal((x.shape[1],) * 2))[0]
    asked = rng.choice(len(x), min(len(x), 300), replace=False)
    products = x[asked] @ x.T
    products[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-products, axis=1)[:, :k]
    ranks = np.argsort(np.argsort(-(x[asked] @ centroids.T), axis=1), axis=1)
    needed = np.take_along_axis(ranks, _lists(x, centroids)[best], axis=1)
    probes = int(np.quantile(needed, RECALL)) + 1
    return Index(centroids, rotation, probes)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def scan_block(queries: np.ndarray, floor: np.ndarray, vectors: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) whose product may reach the query's floor.

    Of a product, the dimensions seen hold the same share as of the query's
    squared length, but for an error that the random rotation spreads evenly
    and that shrinks as the two vectors align.  A pair is dropped when its
    partial product is too small for any product from the floor up."""
    q, x = queries @ rotation, vectors @ rotation
    width = q.shape[1]
    seen = np.cumsum(q * q, axis=1)
    q_length, x_length = np.sqrt(seen[:, -1]), np.linalg.norm(x, axis=1)
    doubt = min(DOUBT / math.sqrt(max(width - 1, 1)), 1)
    left = None
    for first in range(0, width, DIMENSIONS):
        last = min(first + DIMENSIONS, width)
        share = seen[:, last - 1] / seen[:, -1]
        if left is None:
            partial = q[:, :last] @ x[:, :last].T
            lengths, limit, share = np.outer(q_length, x_length), floor[:, None], share[:, None]
        else:
            partial = partial + np.einsum("ij,ij->i", q[left[0], first:last], x[left[1], first:last])
            lengths, limit, share = q_length[left[0]] * x_length[left[1]], floor[left[0]], share[left[0]]
        cosine = np.clip(limit / lengths, 0, 1)
        least = limit * share - doubt * lengths * np.sqrt(share * (1 - share) * (1 - cosine**2))
        kept = np.nonzero(~(partial < least - 1e-9 * (1 + np.abs(limit))))
        partial = partial[kept]
        left = kept if left is None else (left[0][kept], left[1][kept])
    return left


def _best(q_id, queries, x_id, vectors, a, b, k: int) -> pa.RecordBatch:
    """Exact scores of the pairs (a, b), cut to each query's k best."""
    other = q_id[a] != x_id[b]
    a, b = a[other], b[other]
    score = np.concatenate([np.einsum("ij,ij->i", queries[a[i:i + 65536]], vectors[b[i:i + 65536]])
                            for i in range(0, max(len(a), 1), 65536)])
    order = np.lexsort((x_id[b], -score, a))
    a, b, score = a[order], b[order], score[order]
    best = np.arange(len(a)) - np.searchsorted(a, a) < k
    return pa.record_batch([pa.array(q_id[a[best]]), pa.array(x_id[b[best]]), pa.array(score[best])],
                           ["query_id", "vec_id", "score"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """Each query's k best different vectors, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k nearest other rows of every query row: query_id, rank (from 1),
    vec_id and score, the inner product in double precision.

    `is_query` is an expression over vec_id.  Equal scores are ranked by the
    smaller vec_id, and rows that repeat a vec_id count once.  Null and zero vectors, and those with null or non-finite
    components, take no part, nor do vectors of another length than most.  With
    fewer than k candidates all are returned.  The search is approximate in
    which neighbours it finds, never in their scores."""
    kind = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast(kind).alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = rows.where(finite & F.exists("v", lambda x: x != 0))
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("v") == lengths["n"])
    total = lengths["count"]
    # Twice the expected share, so that the sample is rarely short and few rows
    # are sorted.  The order by hash takes it evenly from the whole table.
    share = min(1.0, 2 * SAMPLE / total)
    sample = rows.where(F.xxhash64("vec_id").bitwiseAND(0xFFFFF) < math.ceil(share * 0x100000))
    sample = sample.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect() or [rows.first()]
    index = fit_index(np.array([r.v for r in sample]), total, k)
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def assign(batches):
        for batch in batches:
            lists = _lists(_matrix(batch.column("v")), shared.value.centroids) if len(batch) else np.zeros(0)
            yield batch.append_column("list", pa.array(lists.astype(np.int32)))

    def probe(nearest: bool):
        """Every query once for each list it looks into: the nearest, or the others.
        It looks into more lists than usual where those hold too few ids."""

        def run(batches):
            for batch in batches:
                if not len(batch):
                    continue
                index, q = shared.value, _matrix(batch.column("v"))
                order = np.argsort(-(q @ index.centroids.T), axis=1)
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                wanted = (np.arange(order.shape[1]) < index.probes) | (before <= k)  # the query itself is among them
                wanted[:, slice(1, None) if nearest else 0] = False
                at, place = np.nonzero(wanted)
                yield pa.record_batch([batch.column("vec_id").take(pa.array(at)), batch.column("v").take(pa.array(at)),
                                       pa.array(order[at, place].astype(np.int32)), batch.column("floor").take(pa.array(at))],
                                      ["vec_id", "v", "list", "floor"])

        return run

    def blocks(df: DataFrame, size: int, name: str, *columns: str) -> DataFrame:
        """Rows of a list in blocks of about `size`, however many share the list."""
        counts = {r["list"]: r["count"] for r in df.groupBy("list").count().collect()}  # one row per centroid
        parts = F.create_map(*[F.lit(x) for i, n in counts.items() for x in (i, -(-n // size))]) if counts else F.lit(None)
        part = F.pmod(F.xxhash64("vec_id"), parts[F.col("list")]) if counts else F.lit(0)
        packed = F.collect_list(F.struct("vec_id", "v", *columns)).alias(name)
        return df.groupBy("list", part.alias("part")).agg(packed).drop("part")

    def scan(batches):
        for batch in batches:
            for i in range(len(batch)):
                q, x = batch.column("queries")[i].values, batch.column("vectors")[i].values
                q_id, x_id = q.field("vec_id").to_numpy(), x.field("vec_id").to_numpy()
                qv, xv = _matrix(q.field("v")), _matrix(x.field("v"))
                a, b = scan_block(qv, q.field("floor").to_numpy(), xv, shared.value.rotation)
                yield _best(q_id, qv, x_id, xv, a, b, k)

    lists = stored(blocks(rows.mapInArrow(assign, f"vec_id long, v {kind}, list int"), BLOCK_ROWS, "vectors"), "lists")
    ids = lists.select("list", F.explode("vectors.vec_id").alias("vec_id")).groupBy("list").agg(F.count_distinct("vec_id").alias("n"))
    sizes = np.zeros(len(index.centroids), np.int64)
    for r in ids.collect():  # one row per centroid
        sizes[r["list"]] = r["n"]
    pair = "query_id long, vec_id long, score double"

    def look(queries: DataFrame, nearest: bool) -> DataFrame:
        asked = queries.mapInArrow(probe(nearest), f"vec_id long, v {kind}, list int, floor double")
        pairs = blocks(asked, QUERY_ROWS, "queries", "floor").join(lists, "list")
        return pairs.select("queries", "vectors").mapInArrow(scan, pair)

    # The nearest list gives each query a floor that few candidates of the other lists reach.
    queries = rows.where(is_query)
    close = stored(_ranked(look(queries.withColumn("floor", F.lit(-1e300)), True), k), "close")
    floors = close.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    queries = queries.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(-1e300)))
    return _ranked(close.drop("rank").union(look(queries, False)), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
