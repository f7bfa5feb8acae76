"""The command line lists every report and job of the catalogue."""

from __future__ import annotations

from pricewatch.__main__ import CATALOGUE, main


def test_list(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert names == sorted(CATALOGUE)
    assert {"crawl_seal_prices", "detect_price_changes", "register_snapshot", "stream_price_alerts"} <= set(names)
