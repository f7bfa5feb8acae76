"""Option extraction from captured option pages.

A page is parsed once, in a Python worker, by ``mapInPandas``; the stdlib
``html.parser`` tokenizer does the lexing and a small element stack tracks
nesting, including unclosed list items and void tags.  The result is one long
``page_options`` table (page, dimension, position, id, name, error) from which
every extractor is a plain filter.  Pages are independent, so the work spreads
over as many tasks as the page table has partitions; no page ever meets another.

Dimensions written:
  seal pages            'size', 'paper_group', 'kakou'
  sticker / multi pages one dimension per radio group, named after the group
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Radio groups read from sticker and multi option pages.
RADIO_GROUPS = {
    "sticker": ("print_color", "paper_material", "paper_halfcut"),
    "multi": ("size", "print_color", "paper", "halfcat"),
}

# A page has many options, which take far more memory than its text, so that a task parses
# only so many pages at a time, however many a batch has.
SLICE_PAGES = 200

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)

OPTION_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("error", T.StringType()),
])


class _OptionParser(HTMLParser):
    """Collects the option elements of one page in document order."""

    def __init__(self, product: str):
        super().__init__(convert_charrefs=True)
        self.product = product
        self.groups = RADIO_GROUPS.get(product, ())
        self.stack: list[dict] = []
        self.sizes: list[dict] = []
        self.papers: list[dict] = []
        self.kakou: list[tuple] = []
        self.radios: list[tuple] = []
        self.seen_paper_group = False

    # element stack -------------------------------------------------------
    def _inside(self, key: str):
        return [f for f in self.stack if f.get(key) is not None]

    def _pop_to(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i]["tag"] == tag:
                del self.stack[i:]
                return

    def _close_open_li(self) -> None:
        # A new <li> ends the previous one of the same list.
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i]["tag"]
            if tag == "li":
                del self.stack[i:]
                return
            if tag in ("ul", "ol"):
                return

    def handle_starttag(self, tag, attrs):
        a: dict[str, str | None] = {}
        for k, v in attrs:
            a.setdefault(k, v)
        classes = (a.get("class") or "").split()
        if tag == "li":
            self._close_open_li()
        frame = {"tag": tag}
        if self.product == "seal":
            if "size" in classes:
                entry = {"id": None, "has_input": False, "name": a.get("alt")}
                self.sizes.append(entry)
                frame["size"] = entry
            if "paper_group" in classes:
                self.seen_paper_group = True
                frame["paper_group"] = True
            if tag == "li" and self._inside("paper_group"):
                entry = {"has_input": False, "id": None, "name": None}
                self.papers.append(entry)
                frame["li"] = entry
        if tag == "input":
            self._input(a)
        if tag not in VOID_TAGS:
            self.stack.append(frame)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self._pop_to(tag)

    def handle_endtag(self, tag):
        self._pop_to(tag)

    def _input(self, a):
        if self.product == "seal":
            for f in self._inside("size"):
                entry = f["size"]
                if not entry["has_input"]:
                    entry["has_input"] = True
                    entry["id"] = a.get("value")
            for f in self._inside("li"):
                entry = f["li"]
                if not entry["has_input"]:
                    entry["has_input"] = True
                    entry["id"] = a.get("value")
                    entry["name"] = a.get("data-name")
            if a.get("name") == "kakou":
                self.kakou.append((a.get("value"), a.get("data-name")))
        elif self.groups:
            if (a.get("type") or "").lower() == "radio" and a.get("name") in self.groups:
                self.radios.append((a.get("name"), a.get("value")))

    # output --------------------------------------------------------------
    def rows(self, page_id: int):
        out = []
        if self.product == "seal":
            for i, s in enumerate(self.sizes, 1):
                out.append((page_id, "size", i, s["id"], s["name"], None if s["has_input"] else "no_input"))
            kept = [p for p in self.papers if p["has_input"]]
            if not self.seen_paper_group:
                out.append((page_id, "paper_group", 0, None, None, "no_paper_group"))
            for i, p in enumerate(kept, 1):
                out.append((page_id, "paper_group", i, p["id"], p["name"], None))
            for i, (value, label) in enumerate(self.kakou, 1):
                out.append((page_id, "kakou", i, value, label, None))
        else:
            for i, (group, value) in enumerate(self.radios, 1):
                out.append((page_id, group, i, value, group, None))
        return out


def parse_page(page_id: int, product: str, html: str | None) -> list[tuple]:
    """Option rows of one page: (page_id, dimension, pos, id, name, error)."""
    parser = _OptionParser(product)
    try:
        parser.feed(html or "")
        parser.close()
    except Exception:
        # A broken tail still leaves the elements read so far.
        pass
    return parser.rows(page_id)


PAGE_OPTION_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("product", T.StringType()),
] + OPTION_SCHEMA.fields[1:])


def _parse_batches(batches):
    cols = [f.name for f in PAGE_OPTION_SCHEMA.fields]
    for pdf in (whole[at:at + SLICE_PAGES] for whole in batches for at in range(0, len(whole), SLICE_PAGES)):
        rows: list[tuple] = []
        for page_id, line_id, run_id, fetched_at, product, html in zip(
            pdf["page_id"], pdf["line_id"], pdf["run_id"], pdf["fetched_at"], pdf["product"], pdf["html"]
        ):
            meta = (int(page_id), line_id, run_id, fetched_at, product)
            rows.extend(meta + r[1:] for r in parse_page(int(page_id), product, html))
        out = pd.DataFrame.from_records(rows, columns=cols)
        out["page_id"] = out["page_id"].astype("int64")
        out["pos"] = out["pos"].astype("int32")
        yield out


# Executors receive the parser by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def page_options(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """All option rows of status-200 pages of seal, sticker and multi lines.

    Output: page_id, line_id, run_id, fetched_at, product, dimension, pos, id,
    name, error.  The page metadata travels through the parse, so no join
    follows it.
    """
    ok = (pages.filter(F.col("status") == 200)
          .join(lines.select("line_id", "product"), "line_id")
          .filter(F.col("product").isin("seal", "sticker", "multi")))
    return ok.select("page_id", "line_id", "run_id", "fetched_at", "product", "html").mapInPandas(
        _parse_batches, PAGE_OPTION_SCHEMA)
