"""Hard negatives for contrastive training: vectors of other labels that score
close to an anchor's positives, but not too close.

Anchors are held against all vectors tile by tile.  Components are whole numbers,
and a tile's products are taken on packed ones: the components of several vectors,
made non-negative, lie in separate bit fields of one wide number, so that one
multiplication by the anchor's component serves all of them and the exact scores
are read from the fields of the sum."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

# Components of the vectors, and of the anchors, in one tile.
TILE = 1 << 22
# Scores held at once inside a task.
HELD = 1 << 20


def packed_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the whole-number rows of left with those of right.

    A double holds 53 bits exactly; where one field needs more than that, Python's
    integers hold eight fields each."""
    low_left, low_right = int(left.min(initial=0)), int(right.min(initial=0))
    a, b = left - low_left, right - low_right
    width = max(1, (left.shape[1] * int(a.max(initial=0)) * int(b.max(initial=0))).bit_length())
    number, fields = (np.float64, 53 // width) if width <= 53 else (object, 8)
    if number is object:
        left, a, b = (x.astype(object) for x in (left, a, b))
    n = -(-len(b) // fields)
    packed = np.zeros((n, b.shape[1]), np.int64 if width <= 53 else object)
    for f in range(fields):
        part = b[f * n:(f + 1) * n]
        packed[:len(part)] += part << f * width
    sums = a.astype(number) @ packed.T.astype(number)
    sums = sums.astype(packed.dtype)
    products = np.concatenate([(sums >> f * width) & ((1 << width) - 1) for f in range(fields)], axis=1)[:, :len(b)]
    return products + left.sum(axis=1)[:, None] * low_right + b.sum(axis=1)[None] * low_left


def _numbers(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """The vectors as rows of whole numbers."""
    flat = np.floor(column.combine_chunks().flatten().to_numpy(zero_copy_only=False) * scale).reshape(len(column), -1)
    return flat.astype(np.int64) if np.abs(flat).max(initial=0) < 1 << 31 else np.frompyfunc(int, 1, 1)(flat)


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest allowed scores of each row; columns stand
    in the order that decides ties."""
    low = scores.min(initial=0) - 1
    scores = np.where(allowed, scores, low)
    if scores.shape[1] > k:
        allowed = allowed & (scores >= np.partition(scores, -k, axis=1)[:, -k:].min(axis=1)[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def _fits(scores: np.ndarray) -> np.ndarray:
    return (scores < 1 << 63) & (scores >= -(1 << 63)) if scores.dtype == object else np.ones(scores.shape, bool)


def _tiles(left: pa.Table, right: pa.Table, scale: int):
    """The scores of all pairs, some anchors at a time: first anchor, scores, ids
    of the vectors and whether labels are equal."""
    if not len(left) or not len(right):
        return
    right = right.sort_by("vec_id")
    ids, labels, own = right["vec_id"].to_numpy(), right["label"].to_numpy(), left["label"].to_numpy()
    anchors, vectors = _numbers(left["vector"], scale), _numbers(right["vector"], scale)
    step = max(1, HELD // max(1, len(ids)))
    for first in range(0, len(anchors), step):
        scores = packed_products(anchors[first:first + step], vectors)
        yield first, scores, ids, own[first:first + step, None] == labels[None]


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50,
                        highest: int = 95, scale: int = 256) -> DataFrame:
    """For every anchor its `positives` best other vectors of the same label, and for
    each of them the `negatives` best vectors of another label whose score lies
    between `lowest` and `highest` percent of the positive's: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.

    `vectors` has vec_id, label and embedding; other columns are ignored.  A score is
    the inner product of the components times `scale`, rounded down; equal scores
    stand by vec_id.  Rows with a null id, label or vector or with a null or non-finite
    component take no part.  Of rows that repeat an id, the one with the smallest label
    and vector counts.  Vectors of different length aren't compared, and scores outside
    64 bits are passed over.  Anchors without positives or negatives have no rows."""
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", vector.alias("vector"), is_anchor.alias("anchor"))
    rows = rows.where("vec_id is not null and label is not null and vector is not null").where(whole)
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*")
                  .withColumn("length", F.size("vector")), "vectors")
    size = rows.agg(F.count("*").alias("n"), F.count_if("anchor").alias("anchors"), F.max("length").alias("length")).first()
    per_tile = max(1, TILE // max(1, size.length or 1))
    # As many tiles as tasks can run at once, if that leaves a thousand vectors each.
    across = max(-(-size.n // per_tile), min(2 * spark.sparkContext.defaultParallelism, size.n // 1000), 1)
    down = max(1, -(-size.anchors // per_tile))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    keys = ["across", "down", "length"]
    candidates = dealt(rows.drop("anchor"), "across", across, "down", down).groupBy(*keys)
    anchors = rows.where("anchor").drop("anchor")

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        found, own = [[np.zeros(0, np.int64)] * 3], left["vec_id"].to_numpy()
        for first, scores, ids, same in _tiles(left, right, scale):
            row, column = _best(scores, same & (own[first:first + len(scores), None] != ids[None]) & _fits(scores), positives)
            found.append((own[first + row], ids[column], scores[row, column].astype(np.int64)))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found)), strict=True)))

    near = dealt(anchors, "down", down, "across", across).groupBy(*keys).cogroup(candidates).applyInArrow(
        find_positives, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    near = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("near"))
    asked = stored(anchors.join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "positives")

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        own, near = left["vec_id"].to_numpy(), left["near"].to_pylist()
        found = [[np.zeros(0, np.int64)] * 5]
        for first, scores, ids, same in _tiles(left, right, scale):
            others = ~same & _fits(scores)
            for place in range(positives):
                at = np.array([i for i in range(len(scores)) if len(near[first + i]) > place], int)
                if not len(at):
                    continue
                goals = [near[first + i][place] for i in at.tolist()]
                goal = np.array([g["positive_score"] for g in goals], object)
                lower, upper = (np.array(x, scores.dtype) for x in (-(-lowest * goal // 100), highest * goal // 100))
                allowed = others[at] & (scores[at] >= lower[:, None]) & (scores[at] <= upper[:, None])
                row, column = _best(scores[at], allowed, negatives)
                ranked = np.array([(g["positive_id"], g["positive_score"]) for g in goals], np.int64)[row]
                found.append([own[first + at[row]], *ranked.T, ids[column], scores[at[row], column].astype(np.int64)])
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"),
                                 map(np.concatenate, zip(*found)), strict=True)))

    far = dealt(asked, "down", down, "across", across).groupBy(*keys).cogroup(candidates).applyInArrow(
        find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    far = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return far.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
