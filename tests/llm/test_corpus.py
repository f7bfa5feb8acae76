"""Corpus operators against plain-Python versions on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewatch.llm import contamination, language, perplexity, repeats, sets, shards, similar, tokens, trees
from pricewatch.llm.common import stored
from tests.llm.test_models import plain_code_length

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def low(text: str | None) -> bytes:
    return (text or "").encode().translate(LOWER)


def test_shards_match_the_mixture(docs, texts, empty):
    rows = shards.assign_shards(docs, 4).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    sources, by_shard = {r.doc_id: r.source for r in docs.collect()}, defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
        by_shard[r.shard].append(r)
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in by_shard.values())
    mixture = [Counter(sources[r.doc_id] for r in s) for s in by_shard.values()]
    assert all(max(m[k] for m in mixture) - min(m[k] for m in mixture) <= 2 for k in ("web", None))
    assert shards.assign_shards(empty, 4).collect() == []


def test_shards_are_written_in_order(docs, tmp_path, spark):
    shards.write_shards(docs, 3, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == docs.count()


def test_repeats_equal_brute_force(docs, texts, empty):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    seen = Counter(tuple(w[j:j + 35]) for w in words.values() for j in range(len(w) - 34))
    for r in repeats.remove_repeats(docs).collect():
        w = words[r.row.doc_id]
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.kept.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)
    assert repeats.remove_repeats(empty).collect() == []


def test_cutting_repeats_keeps_clean_texts(docs, texts):
    kept = {r.doc_id: r for r in repeats.strip_repeats(docs).collect()}
    assert kept[53].text == "one" and kept[58].text == texts[58] and kept[50].text is None
    assert 57 not in kept  # nothing but one repeated word
    assert repeats.strip_repeats(docs).columns == docs.columns


def components(texts: dict[int, str | None], percent: int = 80) -> dict[int, tuple[int, int]]:
    """Shingle count and smallest linked id of every text, by comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        w = low(t).split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(len(w) - 4, 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    part = {i: i for i in sets}
    while any(part[a] != part[b] for a, b in links):
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    return {i: (len(sets[i]), part[i]) for i in sets}


def similar_components(docs) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in similar.find_similar(docs).collect()}


def test_similar_documents_equal_brute_force(docs, texts, empty):
    assert similar_components(docs) == components(texts)
    assert similar.find_similar(empty).collect() == []


def test_one_copy_of_a_repeated_document_outlives_both_cuts(spark):
    """Made-up documents: repeated rows, copies with and without an id, and near
    copies under one id."""
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(7)]
    near = texts[3] + " more"
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (2, texts[2]), (3, texts[3]),
            (3, near), (4, texts[4]), (4, texts[5]), (None, texts[6]), (5, None), (5, None), (6, ""), (None, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars int").repartition(3)
    kept = sorted(((r.doc_id, r.text) for r in repeats.strip_repeats(similar.keep_one_of_each(docs)).collect()), key=str)
    one = next(t for i, t in kept if i == 3)
    assert one in (texts[3], near)
    assert kept == sorted([(1, texts[0]), (None, texts[1]), (2, texts[2]), (3, one), (4, texts[4]), (4, texts[5]), (None, texts[6]),
                           (5, None), (6, ""), (None, None)], key=str)


def test_chosen_paths_find_the_same_near_copies(docs, texts, empty):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in trees.find_near_copies(docs).collect()}
    assert found == components(texts, 85)
    assert trees.find_near_copies(empty).collect() == []


def variants() -> dict[int, str]:
    """Made-up variants of one text, many of them too different to link directly."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(150):
        words = list(base)
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(60)] = f"x{rng.randrange(9)}"
        texts[i] = " ".join(words)
    return texts


def test_large_node_is_parted_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(trees, "NODE", 8)
    texts = variants() | {200: None}
    found = trees.find_near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == components(texts, 85)


def test_parting_ends_when_it_leaves_nodes_as_large(spark, monkeypatch):
    written = []
    monkeypatch.setattr(trees, "NODE", 8)
    monkeypatch.setattr(trees, "_part", lambda batches: (batch.select(["group", "same"]) for batch in batches))
    monkeypatch.setattr(trees, "stored", lambda df, name: written.append(name) or stored(df, name))
    texts = variants()
    found = trees.find_near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == components(texts, 85)
    assert written.count("large") == 2


def test_further_links_join_parts(spark):
    parts = spark.createDataFrame([(1, 1), (5, 1), (2, 2), (6, 2), (3, 3), (7, 3)], "id long, part long")
    links = spark.createDataFrame([(6, 5), (9, 8), (9, 7)], "a long, b long")
    found = sets.join_parts(parts, links)
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (3, 3), (5, 1), (6, 1), (7, 3), (8, 3), (9, 3)]


def test_large_group_in_many_parts_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(sets, "BLOCK", 20)
    texts = variants()
    expected = components(texts)
    assert len({part for _, part in expected.values()}) > 5
    assert similar_components(spark.createDataFrame(list(texts.items()), "doc_id long, text string")) == expected


def test_parity_bits_never_exclude_a_similar_pair():
    rng = np.random.default_rng(1)
    for size in (5, 40, 63, 64, 700):
        whole = np.sort(rng.integers(0, 2**63, size).astype(np.uint64))
        part = whole[: -(-4 * size // 5)]
        bits = [sets.parity_bits(x, np.array([0, len(x)]))[0] for x in (whole, part)]
        assert 1 <= sets.bits_that_differ(bits, np.array([0]), np.array([1]))[0] <= len(whole) - len(part)


def test_contamination_equals_brute_force(spark, docs, texts, empty):
    passages = texts[0].split(" "), texts[59].split(" ")
    items = [(1, " ".join(passages[1][100:140]).upper()), (2, " ".join(passages[1][120:160])), (3, "one"), (None, "changed"),
             (4, None), (5, "!!"), (6, " ".join(passages[1][300:309])), (6, "no such text"), (10, " ".join(passages[1][100:120]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    def split(t):
        return "".join(chr(b) if chr(b).isalnum() and b < 128 or b > 127 else " " for b in low(t)).split(" ")
    words = lambda t: [w for w in split(t) if w]
    windows = defaultdict(set)
    for i, t in items:
        w = words(t)
        n = min(len(w), 13)
        for j in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[j:j + n])].add(i)
    sizes = {len(w) for w in windows}
    for r in contamination.find_contamination(docs, benchmark).collect():
        w, hit, named = words(texts[r.doc_id]), set(), set()
        for n in sizes:
            for j in range(len(w) - n + 1):
                if tuple(w[j:j + n]) in windows:
                    hit |= set(range(j, j + n))
                    named |= windows[tuple(w[j:j + n])]
        assert (r.n_words, r.n_hit, r.items) == (len(w), len(hit), sorted(str(x) for x in named if x is not None)), r.doc_id
    assert contamination.find_contamination(empty, benchmark).collect() == []
    assert contamination.find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").isEmpty()
    kept = {r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()}
    assert 53 not in kept and {50, 51, 0, 59} <= kept


def test_tokens_equal_those_of_the_library(docs, texts, empty):
    import tiktoken

    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("whole", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = tokens.decode_documents(tokens.encode_documents(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.tokens, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    assert tokens.encode_documents(empty, ranks).collect() == []


def test_word_scores_and_model_scores(docs, texts, empty):
    learn = F.col("doc_id") % 3 != 0
    tokens_of = {i: [*low(t).split(), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens_of.items() if i % 3 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in perplexity.score_documents(docs, learn).collect()}
    for i, ws in tokens_of.items():
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in ws))
        assert r.score < 0
    assert rows[3].score / len(texts[3]) > rows[56].score / len(texts[56])  # like the corpus, and unlike it
    assert perplexity.score_documents(empty, learn).collect() == []


def test_scores_equal_those_of_a_plain_model(docs, texts):
    learn = F.col("doc_id") % 3 != 0
    learned = [low(t) for i, t in texts.items() if i % 3 and i < 59]
    rows = {r.doc_id: r.score for r in perplexity.score_documents(docs.where("doc_id < 59"), learn).collect()}
    for i in (3, 50, 51, 54, 56, 58):
        assert rows[i] == pytest.approx(-plain_code_length(learned, perplexity.ORDER, "D", low(texts[i])) * math.log10(2)), i


def test_languages_are_told_apart(spark, docs, empty):
    # Made-up sentences; the digits and the null have no language.
    rows = [(1, "the house and the garden of the town", "en"), (2, "das haus und der garten der stadt", "de"),
            (3, "the town has the oldest garden", "en"), (4, "die stadt hat den garten und das haus", "de")]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "and the oldest house"), (2, "und das haus der stadt"), (3, "12 34 !"), (4, None), (5, "")],
                                  "score long, text string")
    found = {r.row.score: (r.lang_pred, r.score) for r in language.identify_languages(asked, model).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= s <= 1 for _, s in found.values())
    assert language.identify_languages(asked, language.learn_languages(docs.where("lang = 'none'"))).where("lang_pred <> 'und'").isEmpty()
    assert language.identify_languages(empty, model).collect() == []


def test_texts_without_any_language_label_are_kept(docs, texts):
    kept = language.keep_identified(docs.withColumn("lang", F.lit(None).cast("string")))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(texts) - {50, 51, 52, 56}  # those have no letter
