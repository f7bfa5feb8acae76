"""The numeric parts of the corpus operators, and vectors, pages and quality."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewatch.llm import archives, neighbours, quality
from pricewatch.llm.ppm import Trie, read_grams, sums
from pricewatch.llm.warc import payload_digest


def plain_code_length(learned: list[bytes], order: int, escapes: str, text: bytes) -> float:
    """Bits of a text and its end by prediction by partial matching over dictionaries."""
    after = defaultdict(Counter)
    for t in learned:
        t = bytes(order) + t.lower() + b"\0"
        for i in range(order, len(t)):
            for k in range(order + 1):
                after[t[i - k:i]][t[i]] += 1
    text, bits = bytes(order) + text.lower() + b"\0", 0.0
    for i in range(order, len(text)):
        gone = set()
        for k in range(order, -1, -1):
            seen = {b: n for b, n in after.get(text[i - k:i], {}).items() if b not in gone}
            if not seen:
                continue
            total, kinds = sum(seen.values()), len(seen)
            found = text[i] in seen
            if escapes == "C":
                bits -= math.log2((seen[text[i]] if found else kinds) / (total + kinds))
            else:
                bits -= math.log2((seen[text[i]] - 0.5 if found else 0.5 * kinds) / total)
            if found:
                break
            gone |= set(seen)
        else:
            bits += math.log2(256 - len(gone))
    return bits


@pytest.mark.parametrize("escapes", ["C", "D"])
def test_code_lengths_equal_those_of_plain_matching(escapes):
    learned, asked = [b"the cat sat on the mat", b"The dog ran", b"", b"aaaa"], [b"the cat ran", b"a dog!", b"", b"THE MAT", b"xyz \xc3\xa9"]
    grams, counts = np.unique(read_grams(learned, 4)[0], return_counts=True)
    wanted, offsets = read_grams(asked, 4)
    bits = -sums(Trie(grams, counts, 4, escapes=escapes).log2(wanted), offsets)
    assert bits.tolist() == pytest.approx([plain_code_length(learned, 4, escapes, t) for t in asked])


@pytest.mark.parametrize("escapes", ["C", "D"])
def test_byte_probabilities_add_up_to_one(escapes):
    rng = np.random.default_rng(0)
    texts = [bytes(rng.choice(list(b"abcd"), 200)) for _ in range(3)]
    grams, counts = np.unique(read_grams(texts, 3)[0], return_counts=True)
    for trie in (Trie(grams, counts, 3, escapes=escapes), Trie(grams[:0], counts[:0], 3, escapes=escapes)):
        for context in (b"abc", b"\0\0\0", b"xyz", b"xab", b"zza"):
            after = (int.from_bytes(context, "big") << 8) + np.arange(256)
            assert np.exp2(trie.log2(after.astype(np.uint64))).sum() == pytest.approx(1)


def test_pages_survive_the_archive(spark, tmp_path):
    # Made-up pages: equal payloads, an empty and a null one, a line break in an address.
    pages = {1: "<p>a</p>", 2: "<p>b</p>\r\n\r\n", 3: "<p>a</p>", 4: None, 5: "", 7: "é" * 70_000, 9: "<p>a</p>"}
    rows = spark.createDataFrame([(i, f"http://x.test/{i}\n", h, "z") for i, h in pages.items()],
                                 "page_id long, url string, html string, sum string")
    archives.write_archives(rows, str(tmp_path / "warc"))
    found = archives.read_archives(spark, str(tmp_path / "warc"))
    assert found.where("record_type = 'warcinfo'").count() >= 1
    records = {int(r.record_id.removeprefix(archives.PREFIX)): r
               for r in found.where(F.col("record_type").isin("response", "revisit")).collect()}
    refers = {1: 9, 3: 9, 4: 5}
    for i, html in pages.items():
        r, payload = records[i], (html or "").encode()
        assert (r.payload_length, r.payload_digest) == (len(payload), payload_digest(payload))
        assert r.refers_to == (f"{archives.PREFIX}{refers[i]}" if i in refers else None)
        assert r.payload is None if i in refers else bytes(r.payload) == payload
    assert found.where("record_type = 'revisit'").count() == 3


def test_neighbours_find_nearly_all_and_score_exactly(spark):
    rng = np.random.default_rng(2)
    vectors = {i: v for i, v in enumerate(rng.standard_normal((600, 24)).tolist())}
    vectors[40] = vectors[41] = vectors[20]
    odd = [(1000, None), (1020, [0.0] * 24), (1040, [math.nan] * 24), (1060, [None] * 24), (1080, [1.0]), (1100, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 600, 20))
    hits = 0
    for q, got in found.items():
        scores = {i: float(np.dot(vectors[q], v)) for i, v in vectors.items() if i != q}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:10]
        assert len(got) == 10 and all(s == pytest.approx(scores[i]) for i, s in got)
        assert [i for i, _ in got] == sorted((i for i, _ in got), key=lambda i: (-dict(got)[i], i))
        hits += len(set(best) & {i for i, _ in got})
    assert hits >= 0.9 * 10 * len(found)
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).collect() == []


def test_neighbours_are_found_all_over_a_sorted_table(spark, monkeypatch):
    """Vectors stored cluster by cluster, many more than the index is fitted on."""
    monkeypatch.setattr(neighbours, "SAMPLE", 1000)
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.standard_normal((100, 32)), 120, axis=0) + rng.standard_normal((12_000, 32)) * 0.8
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    asked = np.arange(0, 12_000, 60)
    products = vectors[asked] @ vectors.T
    products[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-products, axis=1)[:, :20]
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 60 == 0).collect()}
    recall = np.array([np.mean([(q, i) in found for i in b]) for q, b in zip(asked.tolist(), best.tolist(), strict=True)])
    assert len(found) == 20 * len(asked)
    assert min(recall[:100].mean(), recall[100:].mean()) > 0.93, (recall[:100].mean(), recall[100:].mean())


def test_queries_in_small_lists_still_get_all_neighbours(spark, monkeypatch):
    """Pairs of vectors far from all others; the index is fitted on few of them."""
    monkeypatch.setattr(neighbours, "SAMPLE", 64)
    vectors = np.repeat(np.eye(60) * 9, 2, axis=0) + np.random.default_rng(7).standard_normal((120, 60)) * 0.1
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    monkeypatch.setattr(neighbours, "RECALL", 0.0)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=100).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(0, 120, 20), 100)


def test_scan_keeps_the_best_of_dense_clusters():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 64))
    vectors = np.repeat(centres, 100, axis=0) + rng.standard_normal((2000, 64)) * 3**-0.5  # cosine 0.75 within a cluster
    vectors[1::100] = vectors[::100]  # copies of the queries
    queries, rotation = vectors[::100], np.linalg.qr(rng.standard_normal((64, 64)))[0]
    products = queries @ vectors.T
    order = np.argsort(-products, axis=1)
    for floor in (40, 20):
        a, b = neighbours.scan_block(queries, np.take_along_axis(products, order, axis=1)[:, floor - 1], vectors, rotation)
        kept = set(zip(a.tolist(), b.tolist(), strict=True))
        assert np.mean([(i, j) in kept for i in range(20) for j in order[i, :20].tolist()]) > 0.98
        assert len(kept) <= 20 * floor


def test_quality_is_learned_from_documents(spark):
    # Made-up documents: plain sentences, some with a stretch of shouting.
    rng = np.random.default_rng(3)
    words = ["river", "stone", "walks", "under", "a", "green", "hill", "slowly"]
    rows = []
    for i in range(300):
        text = " ".join(rng.choice(words, 250)) + "."
        rows.append((i, text + " " + " ".join(f"{w.upper()}!!" for w in rng.choice(words, 80)) if i % 3 == 0 else text))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 != 0) for i in range(200, 300)]) > 0.95
    assert 0 <= scores[900] == scores[901] <= 1
    assert quality.score_quality(docs.limit(0), quality.AttentionClassifier()).collect() == []
