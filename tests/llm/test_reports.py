"""The reports over a whole folder of tables, and the pipeline that chains them."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pricewatch.llm import archives, contamination, language, lexical, neighbours, perplexity, quality, repeats, shards, similar, tokens, trees

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def table(name: str) -> list[dict]:
    return pq.read_table(f"{FOLDER}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in table("documents")}


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def held_out(i: int, parts: int, part: int) -> bool:
    return zlib.crc32(str(i).encode()) % parts == part


def by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_shards_of_a_corpus(spark, texts):
    rows = by_id(shards.corpus_shards(spark, FOLDER))
    assert {i: (r.size, r.text_crc32) for i, r in rows.items()} == {
        i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    sizes = Counter(r.shard for r in rows.values())
    assert set(sizes) == set(range(24)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.law, r.grown_shard) for r in rows.values()} == {("rows", None)}


def test_repeated_words_of_a_corpus(spark, texts):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    seen = Counter(tuple(w[j:j + 35]) for w in words.values() for j in range(len(w) - 34))
    rows = by_id(repeats.document_repeats(spark, FOLDER))
    for i, w in words.items():
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        assert tuple(rows[i]) == (i, len(w), len(gone), sha(b" ".join(x for k, x in enumerate(w) if k not in gone)))


def test_token_checksums_of_a_corpus(spark, texts):
    import tiktoken

    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("whole", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, r in by_id(tokens.document_tokens(spark, FOLDER)).items():
        ids = encoding.encode_ordinary(texts[i] or "")
        assert tuple(r) == (i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha((texts[i] or "").encode()))


def test_archived_pages(spark):
    payloads, rows = {r["page_id"]: (r["html"] or "").encode() for r in table("pages")}, by_id(archives.page_archives(spark, FOLDER), "page_id")
    latest = {p: i for i, p in sorted(payloads.items())}
    assert set(rows) == set(payloads)
    for i, p in payloads.items():
        kind = ("response", None) if latest[p] == i else ("revisit", latest[p])
        assert (rows[i].payload_bytes, rows[i].record_type, rows[i].refers_to) == (len(p), *kind)


def test_contamination_threshold_and_checksum(spark, texts):
    rows = by_id(contamination.benchmark_contamination(spark, FOLDER))
    assert set(rows) == set(texts) and any(r.contaminated for r in rows.values())
    for r in rows.values():
        assert r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words)
        assert (r.items_sha256 == sha(b"")) == (r.n_items == 0) == (r.n_hit == 0)


def test_models_name_languages_and_quality_of_unseen_documents(spark, texts):
    langs = {r["doc_id"]: r["lang"] for r in table("documents")}
    rows = by_id(language.document_languages(spark, FOLDER))
    assert {i: r.held_out for i, r in rows.items()} == {i: held_out(i, 5, 0) for i in texts}
    asked = [i for i in texts if held_out(i, 5, 0) and langs[i] and rows[i].lang_pred != "und"]
    assert np.mean([rows[i].lang_pred == langs[i] for i in asked]) > 0.9
    rows = by_id(quality.document_quality(spark, FOLDER))
    assert set(rows) == set(texts)
    assert all(r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 and r.held_out == held_out(i, 5, 0) for i, r in rows.items())


def test_byte_contexts_beat_counting_words(spark):
    """Given ten thousand documents to learn from; a few hundred are too few."""
    unseen = [r for r in perplexity.document_scores(spark, os.path.join(os.path.dirname(FOLDER), "sf0.1")).collect() if r.held_out]
    assert all(held_out(r.doc_id, 7, 2) for r in unseen)
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert np.mean([r.score > r.base_score for r in unseen]) > 0.7


def test_near_copies_of_a_corpus(spark, texts):
    loose, close = by_id(similar.document_components(spark, FOLDER)), by_id(trees.corpus_near_copies(spark, FOLDER))
    assert set(loose) == set(close) == set(texts)
    parts = defaultdict(set)
    for i, r in close.items():
        assert r.kept == (r.component_id == i) and r.n_shingles == loose[i].n_shingles
        parts[r.component_id].add(loose[i].component_id)
    assert all(len(p) == 1 for p in parts.values())  # what is close at 0.85 is so at 0.8
    assert len(parts) < len(texts)


def test_searches_answer_every_query(spark, texts):
    matches = lexical.benchmark_matches(spark, FOLDER).collect()
    assert {r.item_id for r in matches} == {r["item_id"] for r in table("benchmark")}
    assert {r.doc_id for r in matches} <= set(texts)
    near = Counter(r.query_id for r in neighbours.nearest_embeddings(spark, FOLDER).collect())
    vectors = [r["vec_id"] for r in table("embeddings") if r["embedding"] is not None]
    assert near == dict.fromkeys([i for i in vectors if i % 20 == 0], 20)


def test_pipeline_keeps_clean_documents_once(spark, texts):
    rows = by_id(corpus_pipeline.run(spark, FOLDER))
    assert 0.5 * len(texts) < len(rows) <= len(texts) and set(rows) <= set(texts)
    assert all(len(r.tokens) == 4 * r.n_tokens for r in rows.values())
    assert sum(r.decoded_sha256 == sha((texts[i] or "").encode()) for i, r in rows.items()) > 0.8 * len(rows)
