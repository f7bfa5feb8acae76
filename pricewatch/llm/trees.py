"""Near-duplicate documents by chosen paths.

Every document is reduced to some minwise tokens: for each of several hash functions
the smallest hash among its shingles, which two documents share as often as their
sets are similar.  A tree of nodes then parts the documents.  A node picks one or two
of the tokens, and its documents move on to a child for every value; how many it picks
is set so that a pair at the threshold stays together on one path on average, while
less similar ones are parted.  Nodes that have become small are compared exhaustively.
A pair can be missed in one tree, hardly in all of them."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import keyed, read_table, slices, stored, text_bytes
from .sets import connect, examples, first_links, in_parts, label, parity_bits, read_shingles, set_hashes, settle
from .words import mix

PERCENT = 85
TOKENS = 48
# Independent trees.  At 0.85 one tree misses 15 % of the pairs in nodes that are small
# at once, and about half of those that lie seven levels deep.
TREES = 12
# Documents of a node that is compared exhaustively.
NODE = 256
# How often large nodes are parted again, as long as that helps.  What is large even then
# is compared in blocks.
ROUNDS = 5


def minwise(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The tokens of every set, a row each; sets without shingles have zeros."""
    tokens = np.zeros((len(offsets) - 1, TOKENS), np.uint32)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        for t in range(TOKENS):
            spread = (hashes ^ mix(np.full(1, t + 1, np.uint64))) * np.uint64(0xD6E8FEB86659FD93)
            tokens[filled, t] = np.minimum.reduceat(spread ^ spread >> np.uint64(32), offsets[:-1][filled]) >> np.uint64(24) & np.uint64(0xFFFFFFFF)
    return tokens


def branch(nodes: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The children of nodes[i] in which a document with tokens[i] goes on, and i."""
    draw = mix(nodes + np.uint64(1))
    first = draw % np.uint64(TOKENS)
    second = (first + np.uint64(1) + (draw >> np.uint64(8)) % np.uint64(TOKENS - 1)) % np.uint64(TOKENS)
    # A second token in so many nodes that a path keeps a similar pair once on average.
    both = np.flatnonzero((draw >> np.uint64(32)).astype(float) < 2.0**32 * (100 / PERCENT - 1))
    row = np.concatenate([np.arange(len(nodes)), both])
    token = np.concatenate([first, second[both]]).astype(int)
    return mix(mix(nodes[row] + token.astype(np.uint64)) ^ tokens[row, token]), row


def _describe(batches):
    for batch in batches:
        texts = text_bytes(batch.column("text"))
        for first, last in slices(texts):
            hashes, offsets = read_shingles(texts[first:last])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(first, last - first), "tag": batch.column("tag").slice(first, last - first),
                "n": pa.array(np.diff(offsets)), "same": pa.array(set_hashes(hashes, offsets).view(np.int64)),
                "bits": pa.array(parity_bits(hashes, offsets), pa.binary()),
                "tokens": pa.array([t.tobytes() for t in minwise(hashes, offsets)], pa.binary())})


def _tokens(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)


def _plant(batches):
    """The first nodes of every document, in all trees."""
    for batch in batches:
        tokens, same = _tokens(batch), batch.column("same").to_numpy()
        for tree in range(TREES):
            nodes, row = branch(np.full(len(same), mix(np.full(1, tree + 1, np.uint64))[0]), tokens)
            yield pa.record_batch([pa.array(nodes.view(np.int64)), pa.array(same[row])], ["group", "same"])


def _part(batches):
    """Moves documents down by as many levels as a node's size calls for."""
    for batch in batches:
        tokens, nodes = _tokens(batch), batch.column("group").to_numpy().view(np.uint64)
        same, levels = batch.column("same").to_numpy(), np.ceil(np.log2(batch.column("size").to_numpy() / NODE)).astype(int)
        while len(nodes):
            nodes, row = branch(nodes, tokens)
            tokens, same, levels = tokens[row], same[row], levels[row] - 1
            done = levels < 1
            yield pa.record_batch([pa.array(nodes[done].view(np.int64)), pa.array(same[done])], ["group", "same"])
            nodes, tokens, same, levels = nodes[~done], tokens[~done], same[~done], levels[~done]


def find_near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, tag (hash of its text), n_shingles,
    component_id, the smallest doc_id that links lead to, and part, a number that only
    linked documents share, also where ids are null or repeat.

    Documents link when their sets of five-word shingles have a Jaccard similarity of
    0.85 or more, compared without ASCII case; one to four words are a single shingle.
    Every link is confirmed on the full sets.  Null texts and texts without words have
    no shingles and link with nothing.  Rows that repeat id and text are one document.
    Other columns are ignored, whatever their names."""
    texts, id_type = keyed(docs), docs.schema["doc_id"].dataType.simpleString()
    facts = stored(texts.mapInArrow(_describe, f"doc_id {id_type}, tag int, n long, same long, bits binary, tokens binary"), "sets")
    kinds = facts.where("n > 0").groupBy("same").agg(F.min("tokens").alias("tokens"))
    planted = stored(kinds.mapInArrow(_plant, "group long, same long"), "planted")

    def sized(nodes: DataFrame) -> DataFrame:
        size = nodes.groupBy("group").agg(F.count("*").alias("size"), F.min("same").alias("first")).where("size > 1")
        return stored(nodes.join(size, "group"), "nodes")

    nodes = sized(planted)
    sets = stored(examples(facts, nodes), "examples")
    parts = connect(first_links(texts, sets, nodes, PERCENT))
    small = nodes.where(f"size <= {NODE}").select("group", "same")
    before = math.inf
    for left in range(ROUNDS, -1, -1):
        large = in_parts(nodes.where(f"size > {NODE}"), parts)
        # A node whose documents are all connected has nothing more to tell.
        split = large.groupBy("group").agg(F.count("*").alias("size"), F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
        large = stored(large.join(split, "group").join(sets.select("same", "tokens"), "same").select("group", "same", "size", "tokens"), "large")
        rows = large.count()
        # Documents that share nearly all tokens stay together however often they are parted.
        if not left or not 0 < rows < before:
            break
        before = rows
        nodes = sized(large.mapInArrow(_part, "group long, same long").distinct())
        small = small.union(nodes.where(f"size <= {NODE}").select("group", "same"))
    small = small.union(large.select("group", "same"))
    return label(facts, settle(texts, sets, small, parts, PERCENT))


def corpus_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and the one of each group to keep."""
    found = find_near_copies(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
