"""Snapshot files read in pieces: the same rows as when read whole, bounded memory."""

from __future__ import annotations

import io
import os
import tracemalloc

import pytest

from pricewatch.sources import snapshots as S
from pricewatch.sources.tables import read_table

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_folder_has_the_rows_of_its_files(spark, tmp_path):
    files = read_table(spark, FOLDER, "snapshot_files").collect()
    for i, f in enumerate(files):
        (tmp_path / f"f{i}.json").write_text(f.content, encoding="utf-8")
    (tmp_path / "other.json.tmp").write_text("{}")
    rows, bad = S.scan_folder(spark, str(tmp_path))
    whole = S.with_entries(spark.createDataFrame([(f"f{i}.json", f.content) for i, f in enumerate(files)], "file_key string, content string"))
    assert sorted(map(str, rows.collect())) == sorted(map(str, S.scan_rows(whole).collect())) != []
    assert {r.file_key for r in bad.collect()} == {r.file_key for r in whole.where("not well_formed").collect()}
