"""Response bodies are parsed a slice at a time, so memory doesn't grow with the batch."""

from __future__ import annotations

import pyarrow as pa

from pricewatch.sources import grid_json


def test_a_batch_is_parsed_in_slices():
    # Made-up bodies: one longer than a slice, one missing, and many short ones.
    grid = '{"tbody":{"body":{"10":{"3":{"price":%s,"price2":null}}}}}'
    bodies = [grid % 1, grid % 2 + " " * grid_json.SLICE_BYTES, None, *(grid % i + " " * 100_000 for i in range(3, 40))]
    batch = pa.record_batch({"response_id": range(len(bodies)), "product": ["seal"] * len(bodies), "body": bodies})
    parts = list(grid_json.parse_batches(())([batch, batch.slice(0, 0)]))
    assert max(p.num_rows for p in parts) <= grid_json.SLICE_BYTES // 100_000 + 1  # the missing one takes no room
    rows = pa.Table.from_batches(parts).to_pylist()
    assert [r["response_id"] for r in rows] == list(range(len(bodies)))
    assert [[c["price_n"] for c in r["cells"]] for r in rows] == [[1], [2], [], *([i] for i in range(3, 40))]
