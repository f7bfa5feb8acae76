"""Looking up every word of every document in a table that grows with the
corpus.

Joining word by word would shuffle each occurrence.  Instead, documents are
packed into chunks of some megabytes, a chunk asks once for each distinct key it
holds, and the answers meet the chunk again.  A word that is in every document
is then one row per chunk, not one per occurrence."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .common import slices, text_bytes, tidy

CHUNK_BYTES = 8 << 20


def pack(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunks of consecutive rows with about `chunk_bytes` of text: their number and the
    rows as compressed Arrow data.  The chunks are dealt out once; both the questions and
    the final join read that same exchange.  Larger chunks ask less often for the same
    key, and take more memory."""

    def run(batches):
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, last in slices(text_bytes(batch.column("text")), chunk_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                    out.write_batch(batch.slice(first, last - first))
                yield pa.record_batch([pa.array([number]), pa.array([sink.getvalue().to_pybytes()])], ["chunk", "docs"])
                number += 1

    return docs.mapInArrow(tidy(run), "chunk long, docs binary").repartition("chunk")


def unpack(docs: bytes) -> pa.RecordBatch:
    with pa.ipc.open_stream(docs) as stream:
        return stream.read_next_batch()


def ask(chunks: DataFrame, questions: Callable[[pa.RecordBatch], Iterator[dict[str, pa.Array]]], schema: str) -> DataFrame:
    """What `questions` yields for the documents of each chunk, with the
    chunk's number."""

    def run(batches):
        for batch in batches:
            for chunk, docs in zip(batch.column("chunk"), batch.column("docs"), strict=True):
                for columns in questions(unpack(docs.as_py())):
                    n = len(next(iter(columns.values())))
                    yield pa.record_batch({"chunk": pa.repeat(chunk, n)} | columns)

    return chunks.mapInArrow(tidy(run), f"chunk long, {schema}")


def answer(chunks: DataFrame, answers: DataFrame, combine: Callable[[pa.RecordBatch, pa.Table], pa.Table],
           schema: str) -> DataFrame:
    """Brings each chunk's answers back to its documents."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return combine(unpack(left.column("docs")[0].as_py()), right)

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(run, schema)
