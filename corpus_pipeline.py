"""From raw documents to token counts: drops texts in no known language, near
copies, repeated passages and benchmark text, then encodes what is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.common import read_table, stored
from pricewatch.llm.contamination import drop_contaminated
from pricewatch.llm.language import keep_identified
from pricewatch.llm.repeats import strip_repeats
from pricewatch.llm.similar import keep_one_of_each
from pricewatch.llm.tokens import encode_corpus


# Texts that go to a Python worker at once.  Executors hold such a batch several times
# over, and with texts of many kilobytes the usual 10,000 rows are too many.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose language is known."""
    small_batches(spark)
    return keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    small_batches(spark)
    return keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that occur more than once."""
    small_batches(spark)
    return strip_repeats(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with benchmark passages."""
    small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes every document: doc_id, n_tokens, the tokens as little-endian
    unsigned 32-bit integers, and the checksum of the text they decode to."""
    small_batches(spark)
    return encode_corpus(docs).select("doc_id", "n_tokens", "tokens", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_copies", drop_near_copies),
    ("cut_repeats", cut_repeats),
    ("decontaminate", decontaminate),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table, each to what the one before
    it has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
