"""What JSON answers look like: the paths and value types that occur in them."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

from pricewatch.sources.grid_json import Number, decoder

# Below this object keys are quantities and lead times, not names.
GRID = ("tbody", "body")
SHAPES = "line_id long, crawl_date date, path string, json_type string, n long"


def json_type(value) -> str:
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, bool):
        return "boolean"
    return "null" if value is None else "number" if isinstance(value, Number) else "string"


def paths(root: dict) -> Iterator[tuple[str, str]]:
    """Path and type of every value below the root; elements of an array share one."""
    todo = [("", 0, root)]
    while todo:
        path, grid, value = todo.pop()
        if isinstance(value, list):
            inner = [(path + "[]", 0, v) for v in value]
        else:
            inner = []
            for key, v in value.items():
                at = f"{path}.{'*' if grid else key}" if path else key
                inside = 2 if at == ".".join(GRID) and path == GRID[0] and not grid else max(grid - 1, 0)
                inner.append((at, inside if isinstance(v, dict) else 0, v))
        for at, inside, v in inner:
            yield at, json_type(v)
            if isinstance(v, dict | list):
                todo.append((at, inside, v))


def count_shapes(batches):
    """From line_id, crawl_date and body: per line, day, path and type the number of
    answers that have it.  An empty path stands for the answers themselves."""
    reader = decoder()
    for batch in batches:
        found = Counter()
        for line, day, body in zip(*(batch.column(c).to_pylist() for c in ("line_id", "crawl_date", "body")), strict=True):
            try:
                root = reader.decode(body or "")
            except (ValueError, RecursionError):
                continue
            if isinstance(root, dict):
                found.update({(line, day, *shape) for shape in paths(root)} | {(line, day, "", "object")})
        columns = list(zip(*((*key, n) for key, n in found.items()), strict=True)) or [()] * 5
        types = (pa.int64(), pa.date32(), pa.string(), pa.string(), pa.int64())
        yield pa.record_batch([pa.array(v, t) for v, t in zip(columns, types, strict=True)], ["line_id", "crawl_date", "path", "json_type", "n"])


# Executors receive the parser by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
