"""Reading integers, JSON objects with repeated keys, and form-encoded text with
built-in Spark expressions only."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAP_SS = T.MapType(T.StringType(), T.StringType())
ENTRIES = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]))


@lru_cache(maxsize=1)
def _digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII equivalent, built
    from the Unicode database rather than listed by hand."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def let(value: Column, body) -> Column:
    """Evaluates ``value`` once and passes it to ``body`` (Column -> Column).

    Reusing a Column object in Python copies its expression tree, and inside
    higher-order lambdas Spark does not share common subexpressions; binding
    through a one-element array evaluates an expensive parse exactly once."""
    return F.transform(F.array(value), body)[0]


INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)\s*$"


def read_integer(col: Column) -> Column:
    """Text -> long: an optional sign and decimal digits of any script, with
    optional surrounding white space.  Anything else, or an overflow, is null."""
    src, dst = _digit_tables()
    digits = F.regexp_extract(F.translate(col, src, dst), INTEGER_PATTERN, 1)
    return F.nullif(digits, F.lit("")).try_cast("long")


def parse_object(text: Column, schema: T.MapType = MAP_SS) -> Column:
    """JSON object text -> map<string,string> that keeps repeated keys in order.
    Nested values keep their JSON text; strings are unquoted.  Null unless the
    text is exactly one JSON object: the parser stops at the end of a value, so
    the text is read as the only element of an array, which shows what follows
    it."""
    only = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    return F.when(text.rlike(r"\}\s*$"), let(only, lambda rows: F.when(F.size(rows) == 1, rows[0])))


def last_value(obj: Column, key: str) -> Column:
    """Value of ``key`` in a parsed object, the last one if repeated."""
    return F.try_element_at(F.filter(F.map_entries(obj), lambda e: e["key"] == F.lit(key)), F.lit(-1))["value"]


def form_decode(text: Column) -> Column:
    """Form-decode one component: '+' is a space, %XX are UTF-8 bytes; text with
    a broken escape is kept as it is."""
    return F.coalesce(F.try_url_decode(text), text)


def form_encode(text: Column) -> Column:
    """Form-encode one component: letters, digits and '_', '.', '-', '~' stay,
    a space becomes '+', every other UTF-8 byte becomes %XX in upper case."""
    enc = F.url_encode(text)
    return F.replace(F.replace(enc, F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def form_pairs(body: Column) -> Column:
    """'a=1&b=2' -> array<struct<name, value>> decoded, in order, repeats kept."""
    parts = F.split(body, "&")
    return F.transform(
        parts,
        lambda p: F.struct(
            form_decode(F.when(F.instr(p, "=") > 0, F.substring_index(p, "=", 1)).otherwise(p)).alias("name"),
            form_decode(F.when(F.instr(p, "=") > 0, F.substr(p, F.instr(p, "=") + 1))).alias("value"),
        ),
    )


def form_field(pairs: Column, name: str) -> Column:
    """Value of a named field in decoded pairs; the last one if repeated."""
    return F.try_element_at(F.filter(pairs, lambda p: p["name"] == F.lit(name)), F.lit(-1))["value"]


def encode_pairs(pairs: Column) -> Column:
    """Decoded pairs -> form body, in the given order."""
    return F.array_join(
        F.transform(
            pairs,
            lambda p: F.when(p["value"].isNull(), form_encode(p["name"])).otherwise(
                F.concat(form_encode(p["name"]), F.lit("="), form_encode(p["value"]))
            ),
        ),
        "&",
    )


def build_form(fields: list[tuple[str, Column]]) -> Column:
    """Named Columns in vendor order -> form body."""
    parts = [F.concat(form_encode(F.lit(n)), F.lit("="), form_encode(c)) for n, c in fields]
    return F.concat_ws("&", *parts)
