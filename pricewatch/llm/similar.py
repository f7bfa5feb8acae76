"""Near-duplicate documents: an exact Jaccard join on word shingles.

Signatures follow PartEnum.  Sets whose sizes lie in one band have their
shingles dealt into the same partitions by hash.  Two sets that are similar
enough differ in few shingles, so most partitions agree; each set enumerates
just as many partitions as it takes for two such sets to share one, and the
content of a partition is a signature.  Partitions of common shingles are
enumerated last, so passages that many documents quote bring few of them
together.

Sets that share a signature are candidates.  A group of them is compared with
its first member; after that, only members that are still in different parts of a
group are compared.  Candidates pass a test on parity bits, which can only exclude,
and then an exact comparison of their texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import keyed, read_table, slices, stored, text_bytes, tidy
from .sets import connect, examples, first_links, label, parity_bits, read_shingles, set_hashes, settle
from .words import mix

# Similarity from which documents are near copies.
PERCENT = 80
# How many common shingles are known when signatures are ordered.  This sets
# the cost of the search only, never its result.
COMMON = 1 << 17
# Up to this size every shingle is a partition of its own.
SMALL = 64


def _bands() -> np.ndarray:
    """Largest size of each band; a partner of a set is in its band or the next."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(int((tops[-1] + 1) * 1.6))
    return np.array(tops)


BANDS = _bands()


def signatures(hashes: np.ndarray, offsets: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of every set, and the set each belongs to."""
    sizes = np.diff(offsets)
    own = np.searchsorted(BANDS, sizes)
    following = np.searchsorted(BANDS, sizes * 5 // 4)
    if len(common):
        known = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes
    else:
        known = np.zeros(len(hashes), bool)
    out = [], []
    for bands, sets in ((own, np.flatnonzero(sizes > 0)), (following, np.flatnonzero(following > own))):
        n = sizes[sets]
        at = np.repeat(offsets[sets] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        owner, content, rare = np.repeat(sets, n), hashes[at], ~known[at]
        top = BANDS[bands[owner]]
        # More partitions than shingles in which two similar sets can differ, by half.
        parts = np.where(top <= SMALL, 1 << 62, 3 * (top // 4 + 1) // 2).astype(np.uint64)
        part = mix(content) % parts
        order = np.lexsort((part, owner))
        owner, content, rare, part = owner[order], content[order], rare[order], part[order]
        new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(part, prepend=np.uint64(0)) != 0))
        if not len(new):
            continue
        owner, part = owner[new], part[new]
        sign = mix(np.add.reduceat(mix(content + np.uint64(1)), new) + mix(part + bands[owner].astype(np.uint64)))
        rare = np.logical_or.reduceat(rare, new)
        order = np.lexsort((sign, ~rare, owner))
        owner, sign = owner[order], sign[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        kept = rank <= sizes[owner] // 4  # similar sets differ in a quarter of the smaller one at most
        out[0].append(sign[kept])
        out[1].append(owner[kept])
    return np.concatenate([np.zeros(0, np.uint64), *out[0]]), np.concatenate([np.zeros(0, int), *out[1]])


def _describe(batches):
    """A row for every document: size, hash and parity bits of its set.  Also
    rows for shingles that several sets of a batch have."""
    for batch in batches:
        texts, seen, held = text_bytes(batch.column("text")), {}, 0
        for first, last in slices(texts):
            hashes, offsets = read_shingles(texts[first:last])
            same = set_hashes(hashes, offsets)
            n = last - first
            yield pa.record_batch(
                [batch.column("doc_id").slice(first, n), batch.column("tag").slice(first, n), pa.array(np.diff(offsets)),
                 pa.array(same.view(np.int64)), pa.array(parity_bits(hashes, offsets), pa.binary()), pa.nulls(n, pa.int64())],
                ["doc_id", "tag", "n", "same", "bits", "shingle"])
            for i, key in enumerate(same.tolist()):
                if key not in seen:
                    seen[key] = hashes[offsets[i]:offsets[i + 1]]
            held += len(hashes)
            if held < 4_000_000 and last < len(texts):
                continue
            values, counts = np.unique(np.concatenate(list(seen.values())), return_counts=True)
            values, counts = values[counts > 2], counts[counts > 2]
            n, seen, held = len(values), {}, 0
            yield pa.record_batch(
                [pa.nulls(n, batch.schema.field("doc_id").type), pa.nulls(n, pa.int32()), pa.array(counts.astype(np.int64)),
                 pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()), pa.array(values.view(np.int64))],
                ["doc_id", "tag", "n", "same", "bits", "shingle"])


def _sign(common: np.ndarray):
    def run(batches):
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            for first, last in slices(texts):
                hashes, offsets = read_shingles(texts[first:last])
                same = set_hashes(hashes, offsets)
                sign, owner = signatures(hashes, offsets, common)
                kept = np.isin(owner, np.unique(same, return_index=True)[1])  # equal sets sign once
                sign, owner = sign[kept], owner[kept]
                yield pa.record_batch([pa.array(sign.view(np.int64)), pa.array(same[owner].view(np.int64))], ["sign", "same"])

    return run


def find_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, tag (hash of its text), n_shingles,
    component_id, the smallest doc_id that links lead to, and part, a number that
    only linked documents share, also where ids are null or repeat.

    Documents link when their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more, compared without ASCII case; one to four words
    are a single shingle.  Null texts and texts without words have no shingles
    and link with nothing.  Rows that repeat id and text are one document.
    Other columns are ignored, whatever their names."""
    texts = keyed(docs, id_col, text_col)
    id_type = docs.schema[id_col].dataType.simpleString()
    facts = stored(texts.mapInArrow(tidy(_describe), f"doc_id {id_type}, tag int, n long, same long, bits binary, shingle long"), "sets")
    common = facts.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(COMMON)
    common = np.sort(np.array([r.shingle for r in common.select("shingle").collect()], np.int64).view(np.uint64))
    facts = facts.where("shingle is null").drop("shingle")

    signed = texts.mapInArrow(tidy(_sign(common)), "sign long, same long")
    group = Window.partitionBy("sign")
    signed = signed.withColumn("first", F.min("same").over(group)).withColumn("last", F.max("same").over(group))
    groups = signed.where("first < last").select(F.col("sign").alias("group"), "same", "first").distinct()
    groups = stored(groups, "signatures")

    sets = stored(examples(facts, groups), "examples")
    parts = connect(first_links(texts, sets, groups, PERCENT))
    return label(facts, settle(texts, sets, groups, parts, PERCENT))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each component exactly one row
    stays, one with the smallest doc_id; null ids come last.  Rows that repeat id
    and text are one document, also without words.  All columns stay unchanged."""
    found = stored(find_similar(docs).select("doc_id", "tag", "part"), "components")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "tag")
    first = found.where("part is not null").groupBy("part").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    copy = F.coalesce(place != F.col("first"), F.lit(False))
    copies = found.join(first, "part", "left").groupBy("doc_id", "tag").agg(F.min(copy).alias("copy")).where("copy")
    copies = stored(copies.select(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag")), "copies")
    rows = keyed(docs).groupBy("doc_id", "tag").count().where("count > 1")
    repeated = stored(rows.select(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag")), "repeated")

    def among(keys: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(keys["_id"]) & (F.hash(docs["text"]) == keys["_tag"])

    others = docs.join(copies, among(copies), "left_anti")
    once = others.join(repeated, among(repeated), "left_anti")
    return once.union(others.join(repeated, among(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others."""
    return find_similar(read_table(spark, base_dir, "documents")).select("doc_id", "n_shingles", "component_id")
