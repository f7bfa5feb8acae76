"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are split into pre-tokens; every distinct pre-token of the corpus is
encoded once, and its ids are put in place of each occurrence.  The pre-tokens
of a chunk of documents travel in bins, many to a row.  Decoding looks the ids up
in the table of token bytes."""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from functools import cache
from itertools import chain, count
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunks import answer, ask, pack
from .common import keyed, read_table, tidy

# The split pattern that belongs to the vocabulary files.
PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pre-tokens are dealt into so many bins by checksum.
BINS = 1024
# Stands between pre-tokens: this byte is in no UTF-8 text.
BETWEEN = b"\xff"
# Follows the ids of each pre-token.
END = 0xFFFFFFFF
# A task forgets the pre-tokens it has encoded when it knows so many.
REMEMBERED = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 and id per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _splitter(pattern: str) -> regex.Pattern:
    return regex.compile(pattern)


def _distinct(texts: list[str | None], split: regex.Pattern) -> list[str]:
    """The distinct pre-tokens in order of appearance."""
    return list(dict.fromkeys(chain.from_iterable(split.findall(text or "") for text in texts)))


def _numbered(texts: list[str | None], split: regex.Pattern) -> tuple[list[str], list[np.ndarray]]:
    """The same, and each text as an array of their positions in that list."""
    numbers: dict[str, int] = defaultdict(count().__next__)
    coded = []
    for text in texts:
        words = split.findall(text or "")
        coded.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    return list(numbers), coded


def _binned(distinct: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All pre-tokens as bytes, their numbers in order of the bins, and where in
    that order each bin begins."""
    words = [word.encode() for word in distinct]
    bins = np.array([crc32(word) % BINS for word in words], np.int64)
    order = np.argsort(bins, kind="stable")
    return words, order, np.searchsorted(bins[order], np.arange(BINS + 1))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_tokens and tokens (the ids as
    little-endian unsigned 32-bit integers).

    Texts are encoded whole and without special tokens: their strings are
    ordinary text.  Null reads as empty; an empty text has no tokens.  The
    vocabulary must hold all 256 single bytes.  Other columns are ignored,
    whatever their names."""
    # The vocabulary has a fixed size, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def distinct_words(batch):
        words, order, begins = _binned(_distinct(batch.column("text").to_pylist(), _splitter(pattern)))
        used = np.flatnonzero(np.diff(begins))
        packed = [zstandard.compress(BETWEEN.join([words[i] for i in order[begins[b]:begins[b + 1]]])) for b in used]
        yield {"bin": pa.array(used, pa.int32()), "words": pa.array(packed, pa.binary())}

    def encode(batches):
        encoding = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=shared.value, special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            found = []
            for packed in batch.column("words").to_pylist():
                words = zstandard.decompress(packed).split(BETWEEN)
                if len(known) > REMEMBERED:
                    known.clear()
                for word in words:
                    if word not in known:
                        known[word] = np.array([*encoding.encode_ordinary(word.decode()), END], "<u4").tobytes()
                found.append(zstandard.compress(b"".join([known[word] for word in words])))
            yield pa.record_batch([batch.column("chunk"), batch.column("bin"), pa.array(found, pa.binary())], ["chunk", "bin", "ids"])

    def assemble(batch, encoded):
        distinct, coded = _numbered(batch.column("text").to_pylist(), _splitter(pattern))
        order = _binned(distinct)[1]
        values = np.frombuffer(b"".join(map(zstandard.decompress, encoded.sort_by("bin").column("ids").to_pylist())), "<u4")
        ends = np.flatnonzero(values == END)
        begins, lengths = np.zeros((2, len(order)), np.int64)
        begins[order] = np.concatenate([[0], ends + 1])[:-1]
        lengths[order] = ends - begins[order]
        tokens = []
        for words in coded:
            n = lengths[words]
            tokens.append(values[np.arange(n.sum()) + np.repeat(begins[words] - (np.cumsum(n) - n), n)].tobytes())
        return pa.table({"doc_id": batch.column("doc_id"), "n_tokens": pa.array([len(t) // 4 for t in tokens], pa.int64()),
                         "tokens": pa.array(tokens, pa.binary())})

    chunks = pack(keyed(docs, id_col, text_col))
    words = ask(chunks, distinct_words, "bin int, words binary")
    encoded = words.repartition("bin").sortWithinPartitions("bin").mapInArrow(tidy(encode), "chunk long, bin int, ids binary")
    id_type = docs.schema[id_col].dataType.simpleString()
    return answer(chunks, encoded, assemble, f"doc_id {id_type}, n_tokens long, tokens binary")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds the bytes that the tokens stand for, as column `decoded`.  No
    tokens give no bytes; an id that is not in the vocabulary is an error."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(batches):
        token_bytes = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(token_bytes, np.frombuffer(t, "<u4").tolist())) for t in batch.column("tokens").to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.mapInArrow(tidy(run), encoded.schema.simpleString()[7:-1].replace(":", " ", len(encoded.columns)) + ", decoded binary")


def encode_corpus(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encodes documents with the vocabulary file of that path, by default the
    multilingual one in the folder that TOKENIZER_DIR names, and decodes them
    again."""
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return decode_documents(encode_documents(docs, ranks), ranks)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents, with checksums of the ids and of the
    decoded text."""
    return encode_corpus(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
