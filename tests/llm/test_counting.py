"""Keys of a chunk are merged as they come, so memory follows the distinct ones."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from pricewatch.llm import perplexity


def test_keys_of_a_chunk_are_merged_as_they_come(texts, monkeypatch):
    held, merge = [], perplexity._merge
    monkeypatch.setattr(perplexity, "COUNT_BYTES", 1 << 12)
    monkeypatch.setattr(perplexity, "WAITING", 1 << 14)
    monkeypatch.setattr(perplexity, "_merge", lambda parts: held.append(sum(len(keys) for keys, _ in parts)) or merge(parts))
    many = list(texts.values()) * 20
    learn = [i % 3 > 0 for i in range(len(many))]
    batch = pa.record_batch({"text": many, "learn": learn})
    for kind, found in enumerate(perplexity._count(batch)):
        keys, offsets = perplexity._keys([(t or "").encode() for t in many], kind)
        counts = Counter(dict.fromkeys(keys.view(np.int64).tolist(), 0))
        counts.update(keys[np.repeat(learn, np.diff(offsets))].view(np.int64).tolist())
        assert dict(zip(found["key"].to_pylist(), found["n"].to_pylist(), strict=True)) == counts
    assert max(held) < 1 << 16 < len(keys)
