"""A plain-Python model of the crawl path, written independently of the Spark
code, used to check it row for row on small tables: json.loads with pair
lists for repeated keys, urllib for form decoding, and loops everywhere."""

from __future__ import annotations

import json
import re
from urllib.parse import unquote_plus

import pyarrow.parquet as pq

from pricewatch.functions import codes
from pricewatch.sources.pages import parse_page

INT_RE = re.compile(r"^\s*([+-]?\d+)\s*$")


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def as_int(text):
    if text is None:
        return None
    m = INT_RE.match(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def pairs_hook(pairs):
    return ("OBJ", pairs)


def dedup(pairs):
    order, last = [], {}
    for k, v in pairs:
        if k not in last:
            order.append(k)
        last[k] = v
    return [(k, last[k]) for k in order]


def is_obj(v):
    return isinstance(v, tuple) and v[0] == "OBJ"


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return "<nested>"


def field(obj, key):
    vals = [v for k, v in obj[1] if k == key]
    return vals[-1] if vals else None


def has(obj, key):
    return any(k == key for k, _ in obj[1])


def decode_form(body):
    out = []
    for part in body.split("&"):
        name, _, value = part.partition("=")
        out.append((unquote_plus(name), unquote_plus(value)))
    return dict(out)


def parse(body):
    try:
        top = json.loads(body, object_pairs_hook=pairs_hook, parse_int=str, parse_float=str)
    except Exception:
        return False, "missing", None
    if not is_obj(top):
        return False, "missing", None
    tb = field(top, "tbody")
    if not is_obj(tb) or not has(tb, "body"):
        return True, "missing", None
    g = field(tb, "body")
    if is_obj(g):
        return True, "object", g
    if isinstance(g, list):
        return True, "array", None
    return True, "other", None


def cells(grid, wrapped):
    out = []
    if grid is None:
        return out
    for qi, (qk, qv) in enumerate(dedup(grid[1]), 1):
        if not is_obj(qv):
            continue
        for li, (lk, lv) in enumerate(dedup(qv[1]), 1):
            leaf = lv
            has_one = False
            if wrapped:
                one = field(lv, "1") if is_obj(lv) else None
                has_one = is_obj(one)
                leaf = one if has_one else None
            c = {"qty_key": qk, "lead_key": lk, "q_pos": qi, "l_pos": li, "is_obj": is_obj(lv), "has_one": has_one}
            for f in ("s_id", "t_id", "price", "price2", "irokazu_id", "tax", "tax2"):
                c[f] = text(field(leaf, f)) if is_obj(leaf) else None
            c["has_price2"] = is_obj(leaf) and has(leaf, "price2")
            out.append(c)
    return out


def odd_quantity(grid):
    return grid is not None and any(as_int(k) is None for k, _ in dedup(grid[1]))


def page_labels(folder):
    lines = {r["line_id"]: r["product"] for r in table(folder, "product_lines")}
    sizes, finishes = {}, {}
    for p in table(folder, "option_pages"):
        prod = lines.get(p["line_id"])
        if p["status"] != 200 or prod != "seal":
            continue
        for (_, dim, pos, oid, name, _err) in sorted(parse_page(p["page_id"], prod, p["html"]), key=lambda r: r[2]):
            if dim == "size" and oid is not None and (p["page_id"], oid) not in sizes:
                sizes[(p["page_id"], oid)] = name
            if dim == "kakou" and oid is not None:
                finishes[(p["page_id"], oid)] = name
    return sizes, finishes


def classify(folder):
    lines = {r["line_id"]: r["product"] for r in table(folder, "product_lines")}
    sizes, finishes = page_labels(folder)
    seal_paper = {p: (g, pid, glue) for g, p, pid, glue in codes.SEAL_PAPERS}
    st_mat = {k: m for m, _, _, k in codes.STICKER_MATERIALS}
    st_codes = {c: (str(f), str(i + 1)) for f, cs in codes.STICKER_FINISH_CODES.items() for i, c in enumerate(cs)}
    mu_codes = {c: (str(f), str(i + 1)) for f, cs in codes.MULTI_FINISH_CODES.items() for i, c in enumerate(cs)}
    bands = {s: b for s, b, _, _ in codes.STICKER_SIZE_BANDS}
    out = []
    for r in table(folder, "price_responses"):
        prod = lines.get(r["line_id"])
        f = decode_form(r["request_body"])
        a = {"size_id": None, "paper_id": None, "finish_id": None, "material_id": None, "color_id": None,
             "half_cut_id": None, "size_label": None, "finish_label": None}
        if prod in ("seal", "seal_fixed"):
            a.update(size_id=f.get("size_id"), paper_id=f.get("paper_arr[]"), finish_id=f.get("kakou"))
            if prod == "seal":
                a["size_label"] = sizes.get((r["page_id"], a["size_id"]))
                a["finish_label"] = finishes.get((r["page_id"], a["finish_id"]), "1")
        elif prod == "sticker":
            fin, cut = st_codes.get(f.get("kakou1"), (None, None))
            a.update(size_id=f.get("size"), material_id=st_mat.get(f.get("kami_mei")), finish_id=fin, half_cut_id=cut,
                     color_id={"28": "1", "248": "2"}.get(f.get("c_id")))
        elif prod == "multi":
            fin, cut = mu_codes.get(f.get("kakou1_id"), (None, None))
            a.update(size_id=f.get("size_id"), paper_id=f.get("kami_mei_id"), finish_id=fin, half_cut_id=cut,
                     color_id={"65": "1", "249": "2"}.get(f.get("c_id")))
        ok, kind, grid = parse(r["body"])
        wrapped = prod in ("sticker", "multi")
        cs = cells(grid, wrapped) if kind == "object" else []
        for c in cs:
            c["set"], c["day"] = as_int(c["qty_key"]), as_int(c["lead_key"])
            c["price_n"], c["price2_n"] = as_int(c["price"]), as_int(c["price2"])
            c["ok"] = (c["set"] is not None and c["day"] is not None and c["price_n"] is not None and c["has_price2"]
                       and (c["price2"] is None or c["price2_n"] is not None))
        miss = False
        if prod == "seal":
            miss = a["size_label"] is None or a["paper_id"] not in seal_paper
        elif prod == "sticker":
            miss = (bands.get(a["size_id"]) is None or a["material_id"] is None or a["finish_id"] is None
                    or a["half_cut_id"] is None)
        elif prod == "multi":
            miss = a["paper_id"] not in {p for p, _, _ in codes.MULTI_PAPERS} or a["finish_id"] is None
        if r["status"] != 200:
            reason = "status"
        elif not ok:
            reason = "json"
        elif kind not in ("object", "array"):
            reason = "no_grid"
        elif wrapped and any(not c["has_one"] for c in cs):
            reason = "cell"
        elif odd_quantity(grid) or any((not c["ok"]) or (not wrapped and not c["is_obj"]) for c in cs):
            reason = "price"
        elif miss or prod is None:
            reason = "lookup"
        else:
            reason = None
        out.append({**r, "product": prod, **a, "kind": kind, "json_ok": ok, "cells": cs, "reason": reason})
    return out


def counted(classified):
    best = {}
    for r in classified:
        k = (r["run_id"], r["request_body"])
        if k not in best or (r["crawl_ts"], r["response_id"]) > (best[k]["crawl_ts"], best[k]["response_id"]):
            best[k] = r
    return list(best.values())


def crawl_rows(classified, product):
    """(run_id, response_id, idx, set, day, List_price, campaign_price) per counted accepted cell."""
    rows = []
    runs = {}
    for r in counted(classified):
        if r["product"] == product and r["reason"] is None:
            runs.setdefault(r["run_id"], []).append(r)
    for run_id, rs in runs.items():
        idx = 0
        for r in sorted(rs, key=lambda x: (x["crawl_ts"], x["response_id"])):
            for c in r["cells"]:
                idx += 1
                lst = c["price2_n"] if c["price2_n"] is not None else c["price_n"]
                rows.append((run_id, r["response_id"], idx, c["set"], c["day"], lst, c["price_n"]))
    return rows


def grid_verdict(status, body, wrapped):
    """(reason or None, accepted cell count) of one response with no lookup."""
    ok, kind, grid = parse(body)
    cs = cells(grid, wrapped) if kind == "object" else []
    for c in cs:
        c["ok"] = (as_int(c["qty_key"]) is not None and as_int(c["lead_key"]) is not None
                   and as_int(c["price"]) is not None and c["has_price2"]
                   and (c["price2"] is None or as_int(c["price2"]) is not None))
    if status != 200:
        return "status", 0
    if not ok:
        return "json", 0
    if kind not in ("object", "array"):
        return "no_grid", 0
    if wrapped and any(not c["has_one"] for c in cs):
        return "cell", 0
    if odd_quantity(grid) or any((not c["ok"]) or (not wrapped and not c["is_obj"]) for c in cs):
        return "price", 0
    return None, len(cs)
