"""Sets of word shingles: reading them, and finding out which of many sets are
similar.

Groups of candidate sets are compared inside tasks on parity bits, which can only
exclude; what they leave over is confirmed on the full sets of the texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import same_document, slices, stored, text_bytes, tidy
from .words import NON_SPACE, mix, read_words

SHINGLE = 5
# Members of one group that meet in one task; larger groups are cut into blocks of
# about this size, and the blocks compared two by two.
BLOCK = 256
# Bytes of parity bits held at once.
HELD = 32 << 20


def read_shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text; text i has those from
    offsets[i] to offsets[i + 1].  One to four words are one shingle."""
    words = read_words(texts, NON_SPACE, lower=True)
    counts = words.counts()
    owner = np.repeat(np.arange(len(texts)), counts)
    found = [], []
    for k in range(1, SHINGLE + 1):
        hashes, inside = words.grams(k)
        at = np.flatnonzero(inside & ((counts[owner[:len(hashes)]] == k) | (k == SHINGLE)))
        found[0].append(owner[at])
        found[1].append(hashes[at])
    owner, hashes = np.concatenate(found[0]), np.concatenate(found[1])
    order = np.argsort(owner, kind="stable")
    owner, hashes = owner[order], hashes[order]
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    for first, last in zip(ends, ends[1:]):
        hashes[first:last].sort()
    new = (np.diff(owner, prepend=-1) != 0) | (np.diff(hashes, prepend=np.uint64(0)) != 0)
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def set_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes))])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64))


def parity_bits(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """For every set the parity of the shingles in each of at least twice as
    many buckets.  Two sets differ in no fewer shingles than bits."""
    sizes = 1 << np.ceil(np.log2(np.maximum(2 * np.diff(offsets), 64))).astype(int)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    bucket = np.repeat(begins[:-1], np.diff(offsets)) + (hashes & np.repeat(sizes - 1, np.diff(offsets)).astype(np.uint64)).astype(int)
    bits = np.packbits(np.bincount(bucket, minlength=begins[-1]) & 1, bitorder="little")
    return [bits[a:b].tobytes() for a, b in zip(begins // 8, begins[1:] // 8)]


def bits_that_differ(bits: list[bytes], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many parity bits differ between the sets a[i] and b[i], at least one of the
    shingles in which they differ for each.  Of two lengths, the larger is folded."""
    size = np.array([len(x) for x in bits], int)
    a, b = np.where(size[a] <= size[b], a, b), np.where(size[a] <= size[b], b, a)
    found = np.zeros(len(a), np.int64)
    rows = np.zeros(len(bits), int)
    tables = {}
    for n in np.unique(size).tolist():
        at = np.flatnonzero(size == n)
        rows[at] = np.arange(len(at))
        tables[n] = np.frombuffer(b"".join([bits[i] for i in at.tolist()]), np.uint64).reshape(len(at), n // 8)
    kinds, kind = np.unique(size[a] << 32 | size[b], return_inverse=True)
    for k, both in enumerate(kinds.tolist()):
        small, large = both >> 32, both & 0xFFFFFFFF
        pairs = np.flatnonzero(kind == k)
        for part in np.array_split(pairs, max(1, len(pairs) * large // HELD)):
            folded = np.bitwise_xor.reduce(tables[large][rows[b[part]]].reshape(len(part), -1, small // 8), axis=1)
            found[part] = np.bitwise_count(folded ^ tables[small][rows[a[part]]]).sum(axis=1)
    return found


def _spanning(a: np.ndarray, b: np.ndarray, differ: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """The likeliest links that connect all parts which any link connects."""
    _, part = np.unique(parts, return_inverse=True)
    above = list(range(part.max(initial=0) + 1))

    def top(x: int) -> int:
        while above[x] != x:
            above[x] = x = above[above[x]]
        return x

    kept = []
    for i in np.argsort(differ, kind="stable").tolist():
        x, y = top(part[a[i]]), top(part[b[i]])
        if x != y:
            above[x] = y
            kept.append(i)
    return np.array(kept, int)


def _compare_groups(percent: int, spanning: bool) -> Callable:
    """Compares the members of every group; rows come sorted by group.  A mixed group
    holds two blocks, and only pairs of both are compared."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        group, block, same, part, n = (rows[c].to_numpy() for c in ("group", "block", "same", "part", "n"))
        mixed = rows["mixed"].to_numpy()
        left, right, k, at = [], [], 1, np.arange(len(group))
        while len(at := at[at + k < len(group)]) and len(at := at[group[at] == group[at + k]]):
            other = at + k
            good = (part[at] != part[other]) & (~mixed[at] | (block[at] != block[other]))
            good &= 100 * np.minimum(n[at], n[other]) >= percent * np.maximum(n[at], n[other])
            left.append(at[good])
            right.append(other[good])
            k += 1
        a, b = (np.concatenate([np.zeros(0, int), *x]) for x in (left, right))
        differ = bits_that_differ(rows["bits"].to_pylist(), a, b)
        # Sets of a and b shingles that are similar enough differ in few of them.
        good = (100 + percent) * differ <= (100 - percent) * (n[a] + n[b])
        a, b, differ = a[good], b[good], differ[good]
        if spanning:
            kept = _spanning(a, b, differ, part)
            a, b = a[kept], b[kept]
        pairs = np.unique(np.stack([np.maximum(same[a], same[b]), np.minimum(same[a], same[b])], axis=1), axis=0)
        return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches):
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            groups = rows["group"].to_numpy()
            # The last group may go on in the next batch.
            whole = int(np.flatnonzero(groups == groups[-1])[0]) if len(groups) else 0
            held = rows.slice(whole)
            if whole:
                yield compare(rows.slice(0, whole))
        if held is not None and len(held):
            yield compare(held)

    return run


def plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that sizes and parity bits allow to be similar by `percent`."""
    a, b = (sets.select(F.col("same").alias(s), F.col("n").alias(f"n_{s}"), F.col("bits").alias(f"bits_{s}")) for s in "ab")
    pairs = pairs.join(a, "a").join(b, "b").where(
        100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))

    def run(batches):
        for batch in batches:
            n = len(batch)
            differ = bits_that_differ([*batch.column("bits_a").to_pylist(), *batch.column("bits_b").to_pylist()], np.arange(n), np.arange(n) + n)
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * differ <= (100 - percent) * total))

    return pairs.mapInArrow(tidy(run), "a long, b long")


def candidates(groups: DataFrame, sets: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """Pairs (a, b) of sets that share a group, lie in different parts and may be
    similar by `percent`.  groups: group, same, part; sets: same, n, bits.  With
    `spanning` only as many as connect what all of them connect."""
    size = groups.groupBy("group").agg(F.count("*").alias("size"), F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    rows = groups.join(size.select("group", F.ceil(F.col("size") / BLOCK).alias("blocks")), "group").join(sets.select("same", "n", "bits"), "same")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("same", "group"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    key = F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))
    rows = rows.select(key.alias("group"), "block", (F.col("block") != F.col("other")).alias("mixed"), "same", "part", "n", "bits")
    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(tidy(_compare_groups(percent, spanning)), "a long, b long").distinct()


def confirm(texts: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have a Jaccard similarity of `percent` or more.
    texts: doc_id, tag, text; sets: same and the doc_id and tag of one of its texts."""
    needed = pairs.select(F.col("a").alias("same")).union(pairs.select("b")).distinct()
    needed = sets.join(needed, "same").select("same", "doc_id", "tag")
    bodies = stored(texts.join(needed, same_document(texts, needed)).select("same", "text").dropDuplicates(["same"]), "bodies")

    def compare(batches):
        for batch in batches:
            left, right = text_bytes(batch.column("text_a")), text_bytes(batch.column("text_b"))
            similar = np.zeros(len(left), bool)
            for first, last in slices([a + b for a, b in zip(left, right, strict=True)]):
                hashes, offsets = read_shingles([*left[first:last], *right[first:last]])
                n = last - first
                pair = np.repeat(np.arange(2 * n) % n, np.diff(offsets))
                order = np.lexsort((hashes, pair))
                pair, hashes = pair[order], hashes[order]
                both = np.bincount(pair[1:][(np.diff(pair) == 0) & (hashes[1:] == hashes[:-1])], minlength=n)
                total = np.bincount(pair, minlength=n)
                similar[first:last] = 100 * both >= percent * (total - both)
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(similar))

    left, right = (bodies.select(F.col("same").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(tidy(compare), "a long, b long")


def connect(links: DataFrame) -> DataFrame:
    """Smallest id (`part`) that each id in links (a, b) is connected with."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("part")), "labels")
    while True:
        heard = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("part").alias("heard"))
        new = labels.join(heard, labels["id"] == heard["a"]).select("id", F.col("part").alias("old"), F.least("part", "heard").alias("part"))
        # Follow the label of the label, which halves long chains.
        jump = labels.select(F.col("id").alias("part"), F.col("part").alias("next"))
        new = stored(new.join(jump, "part").select("id", "old", F.least("part", "next").alias("part")), "labels")
        labels = new.select("id", "part")
        if new.where("part <> old").isEmpty():
            return labels


def examples(facts: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets that are in any group, each with one document that has it.  facts: one
    row per document with doc_id, tag, same, n, bits."""
    members = groups.select("same").distinct()
    rest = [c for c in facts.columns if c != "same"]
    return facts.join(members, "same", "left_semi").groupBy("same").agg(F.min(F.struct(*rest)).alias("one")).select("same", "one.*")


def first_links(texts: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the first member of each group and the others.  They
    connect most of what is similar.  groups: group, same, first."""
    pairs = groups.where("same <> first").select(F.col("same").alias("a"), F.col("first").alias("b")).distinct()
    return stored(confirm(texts, sets, stored(plausible(pairs, sets, percent), "pairs"), percent), "links")


def in_parts(groups: DataFrame, parts: DataFrame) -> DataFrame:
    """The groups' members with the part that links have brought each into."""
    placed = groups.select("group", "same").join(parts.withColumnRenamed("id", "same"), "same", "left")
    return placed.withColumn("part", F.coalesce("part", "same"))


def join_parts(parts: DataFrame, links: DataFrame) -> DataFrame:
    """The parts (id, part) after further links (a, b).  Only parts that a link joins are
    connected, not their members once more."""
    ends = links.join(parts.select(F.col("id").alias("a"), F.col("part").alias("part_a")), "a", "left").join(
        parts.select(F.col("id").alias("b"), F.col("part").alias("part_b")), "b", "left")
    moved = connect(ends.select(F.coalesce("part_a", "a").alias("a"), F.coalesce("part_b", "b").alias("b")))
    new = moved.select(F.col("id").alias("part"), F.col("part").alias("new"))
    # Ids that had no link before are in `moved` alone.
    return stored(parts.join(new, "part", "left").select("id", F.coalesce("new", "part").alias("part")).union(moved).distinct(), "parts")


def settle(texts: DataFrame, sets: DataFrame, groups: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """What all similar members of groups are connected to (id, part), given the parts
    that the first links make.  Only members in different parts are compared: first as
    many pairs as could connect them, then all that are left."""
    for spanning in (True, False):
        pairs = stored(candidates(in_parts(groups, parts), sets, percent, spanning), "pairs")
        more = stored(confirm(texts, sets, pairs, percent), "links")
        if not more.isEmpty():
            parts = join_parts(parts, more)
    return parts


def label(facts: DataFrame, parts: DataFrame) -> DataFrame:
    """One row per document: doc_id, tag, n_shingles, component_id (the smallest
    doc_id of its part) and part; sets without shingles are alone."""
    smallest = facts.groupBy("same").agg(F.min("doc_id").alias("smallest"))
    smallest = smallest.join(parts.withColumnRenamed("id", "same"), "same", "left").withColumn("part", F.coalesce("part", "same"))
    lowest = smallest.groupBy("part").agg(F.min("smallest").alias("component_id"))
    lowest = smallest.select("same", "part").join(lowest, "part")
    found = facts.select("doc_id", "tag", F.col("n").alias("n_shingles"), "same").distinct().join(lowest, "same")
    alone = F.col("n_shingles") == 0
    return found.select("doc_id", "tag", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                        F.when(~alone, F.col("part")).alias("part"))
