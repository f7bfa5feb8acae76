"""What the corpus operators share: reading a documents table, stable row keys
and tables stored between steps."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.session import new_job_dir

# Texts are handled in slices of about this many bytes inside a task, so memory
# depends on the slice and on the longest single text, not on the batch.
SLICE_BYTES = 1 << 18


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes an intermediate that several steps read to the shared work
    folder and reads it back, which also cuts its lineage."""
    path = f"{new_job_dir(df.sparkSession, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text of each row, with a hash of the text.  Id and
    hash together name a document, so that rows which repeat an id with
    another text stay apart.  Other columns are left out, whatever their
    names."""
    return docs.select(F.col(id_col).alias("doc_id"), F.hash(F.col(text_col)).alias("tag"),
                       F.col(text_col).cast("string").alias("text"))


def same_document(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["tag"] == b["tag"])


def whole_row(docs: DataFrame) -> Column:
    """The input row as one struct, so that no input column can clash with a
    result column."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """Runs over the batches of a task and then hands freed memory back to the system.
    Python workers outlive their tasks, and what each keeps for itself adds up on an
    executor."""

    def wrapped(batches):
        yield from run(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)

    return wrapped


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every value; null reads as empty."""
    return [v or b"" for v in column.cast(pa.binary()).to_pylist()]


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about `limit` bytes, at least one text
    each."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)
