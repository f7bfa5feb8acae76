"""Reads the price grid of captured responses: ``tbody.body[quantity][lead_days]``.

Each body is decoded once, and whole batches go back as Arrow columns.  A value keeps
its JSON type, so that text which looks like a grid is no grid, and numbers keep their
digits as written.  A repeated key counts once, with its last value at its first
position."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# An optional sign and decimal digits of any script, in optional white space.
INTEGER = re.compile(r"[^\S\x1c-\x1f]*([+-]?\d+)[^\S\x1c-\x1f]*")
# Parsed cells take many times the memory of their text, so that a task parses only so
# many bytes of bodies at a time, however many responses a batch has.
SLICE_BYTES = 1 << 20
LEAVES = ("s_id", "t_id", "price", "price2", "irokazu_id", "tax", "tax2")

CELL = pa.struct([("qty_key", pa.string()), ("lead_key", pa.string()), ("q_pos", pa.int32()), ("l_pos", pa.int32()),
                  ("is_obj", pa.bool_()), ("has_one", pa.bool_()), ("has_price2", pa.bool_()),
                  *((name, pa.string()) for name in LEAVES),
                  ("set", pa.int64()), ("day", pa.int64()), ("price_n", pa.int64()), ("price2_n", pa.int64()), ("cell_ok", pa.bool_())])
PARSED = {"json_ok": pa.bool_(), "grid_kind": pa.string(), "n_quantities": pa.int32(), "keys_ok": pa.bool_(), "cells": pa.list_(CELL)}


class Number(str):
    """A JSON number as written."""


def _no_number(name: str):
    raise ValueError(f"{name} is no JSON")


def decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=_no_number)


def as_text(value) -> str | None:
    """A JSON value as text: strings unquoted, numbers as written, null as None."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_inner(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_inner, value)) + "]"
    return value if value.isascii() else value.encode("utf-8", "replace").decode()


def _inner(value) -> str:
    if isinstance(value, str) and not isinstance(value, Number):
        return json.dumps(value, ensure_ascii=False)
    return "null" if value is None else as_text(value)


def read_integer(text: str | None) -> int | None:
    """The 64-bit integer that a text is, or None."""
    found = text is not None and INTEGER.fullmatch(text)
    if not found or len(found[1]) > 4000:  # Python refuses to read longer ones
        return None
    number = int(found[1])
    return number if -(1 << 63) <= number < 1 << 63 else None


def read_grid(body: str | None, wrapped: bool, reader: json.JSONDecoder) -> tuple:
    """json_ok, grid_kind, number of quantities, whether all quantity keys are integers,
    and the cells.  In a wrapped grid a cell's fields lie under its key "1"."""
    try:
        top = reader.decode(body or "")
    except (ValueError, RecursionError):
        top = None
    if not isinstance(top, dict):
        return False, "missing", 0, True, ()
    tbody = top.get("tbody")
    if not isinstance(tbody, dict) or "body" not in tbody:
        return True, "missing", 0, True, ()
    grid = tbody["body"]
    if not isinstance(grid, dict):
        return True, "array" if isinstance(grid, list) else "other", 0, True, ()
    cells, keys_ok = [], True
    for q_pos, (quantity, leads) in enumerate(grid.items(), 1):
        count = read_integer(quantity)
        keys_ok &= count is not None
        if not isinstance(leads, dict):
            continue
        quantity = as_text(quantity)
        for l_pos, (lead, cell) in enumerate(leads.items(), 1):
            is_object = isinstance(cell, dict)
            leaf = cell.get("1") if wrapped and is_object else cell
            has_one = isinstance(leaf, dict) and is_object
            leaf = leaf if has_one else {}
            fields = [as_text(leaf.get(name)) for name in LEAVES]
            day, price, price2 = read_integer(lead), read_integer(fields[2]), read_integer(fields[3])
            ok = None not in (count, day, price) and "price2" in leaf and (fields[3] is None or price2 is not None)
            cells.append((quantity, as_text(lead), q_pos, l_pos, is_object, has_one, "price2" in leaf, *fields, count, day, price, price2, ok))
    return True, "object", len(grid), keys_ok, cells


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about SLICE_BYTES of bodies, at least one response each."""
    first, size = 0, 0
    for i, length in enumerate(pc.binary_length(batch.column("body")).to_pylist()):
        if i > first and size + (length or 0) > SLICE_BYTES:
            yield batch.slice(first, i - first)
            first, size = i, 0
        size += length or 0
    yield batch.slice(first)


def parse_batches(wrapped_products: tuple[str, ...]):
    """Replaces the body of responses by the columns of PARSED."""

    def run(batches):
        reader = decoder()
        for batch in (part for whole in batches for part in slices(whole)):
            wrapped = [p in wrapped_products for p in batch.column("product").to_pylist()]
            ok, kind, quantities, keys_ok, cells = list(
                zip(*(read_grid(body, w, reader) for body, w in zip(batch.column("body").to_pylist(), wrapped, strict=True)), strict=True)) or [()] * 5
            ends = [0]
            for row in cells:
                ends.append(ends[-1] + len(row))
            fields = list(zip(*(cell for row in cells for cell in row), strict=True)) or [()] * len(CELL)
            cells = pa.StructArray.from_arrays([pa.array(v, f.type) for v, f in zip(fields, CELL, strict=True)], fields=list(CELL))
            found = [ok, kind, quantities, keys_ok, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), cells)]
            rest = batch.drop_columns(["body"])
            yield pa.record_batch([*rest.columns, *(v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(found, PARSED.values(), strict=True))],
                                  [*rest.schema.names, *PARSED])

    return run


# Executors receive the parser by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
