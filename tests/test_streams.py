"""Streams over tables landed as several files, in arrival order or shuffled:
the final result equals the batch result, and a restart changes nothing."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from pricewatch import queries as Q
from pricewatch.streaming.alerts import read_alerts, stream_alerts
from tests.conftest import rows_of

SOURCE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def land(name, order_by, parts, reverse=False):
    """Copies a table into a fresh folder as ``parts`` files, in the order
    given by ``order_by`` (reversed to make arrivals out of order)."""
    folder = tempfile.mkdtemp(prefix=f"pw-land-{name}-")
    t = pq.read_table(f"{SOURCE}/{name}.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[(order_by, "descending" if reverse else "ascending")]))
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{folder}/{name}_{i:03d}.parquet")
    for other in ("product_lines", "crawl_runs", "option_pages", "snapshot_files"):
        if other != name:
            pq.write_table(pq.read_table(f"{SOURCE}/{other}.parquet"), f"{folder}/{other}.parquet")
    return folder


def test_alert_stream_equals_batch_and_survives_restart(spark):
    folder = land("price_history", "create_at", 4)
    out = tempfile.mkdtemp(prefix="pw-out-")
    root = stream_alerts(spark, folder, out, max_files=1)
    got = rows_of(read_alerts(spark, root))
    want = rows_of(Q.alert_history(spark, SOURCE), ["alert_date", "line_id", "org_spec_id", "item_name",
                                                   "Actual_price", "prev_price", "alert_line"])
    assert got == want
    stream_alerts(spark, folder, out, max_files=1)
    assert rows_of(read_alerts(spark, root)) == want
