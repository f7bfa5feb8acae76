"""Reference SQL that states, independently of the Spark code, what some
queries return.  Each statement is a ``.sql`` file beside the module that
implements the query, named after the query, written for DuckDB over the input
tables registered as views under their own names."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("pricewatch.operators") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
