"""Option extraction on small hand-built pages, including broken markup."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from pricewatch.operators import combinations as C
from pricewatch.operators import options as O
from pricewatch.sources import pages
from pricewatch.sources.pages import page_options, parse_page
from pricewatch.sources.tables import OPTION_PAGES, PRODUCT_LINES

# A page made up for the test, with deliberately broken markup: a size without
# an input, upper-case tags, an unclosed list item, repeated finish values.
SEAL = """<div class="size is-active" alt="正方形60mm&times;60mm"><label><input value="600"></label></div>
<div class="x SIZE size" alt="no input here"><span>x</span></div>
<DIV CLASS="size" ALT="楕円形75mm×50mm"><INPUT VALUE="601"><input value="ignored"></DIV>
<ul class="paper_group">
<li><input value="8" data-name="透明&amp;PET"><p>text</p>
<li class="sep">no input: skipped
<li><input value="20" data-name="unknown group">
</ul>
<input name="kakou" value="1" data-name="ラミネートなし">
<input name="kakou" value="5" data-name="first label">
<input name="kakou" value="5" data-name=" last label ">
<input name="Kakou" value="9" data-name="wrong name">
<input name="kakou" data-name="no value">"""


def test_seal_page_rows():
    rows = parse_page(1, "seal", SEAL)
    sizes = [r[2:] for r in rows if r[1] == "size"]
    assert sizes == [(1, "600", "正方形60mm×60mm", None), (2, None, "no input here", "no_input"),
                     (3, "601", "楕円形75mm×50mm", None)]
    papers = [r[2:] for r in rows if r[1] == "paper_group"]
    assert papers == [(1, "8", "透明&PET", None), (2, "20", "unknown group", None)]
    kakou = [r[3:5] for r in rows if r[1] == "kakou"]
    assert kakou == [("1", "ラミネートなし"), ("5", "first label"), ("5", " last label "), (None, "no value")]


def test_no_paper_group_and_truncated_page():
    # made-up page, cut off mid-tag on purpose
    rows = parse_page(2, "seal", '<div class="size" alt="a"><input value="1"></div><div class="size" alt="b')
    assert (2, "paper_group", 0, None, None, "no_paper_group") in rows
    assert [r[3] for r in rows if r[1] == "size"] == ["1"]


def test_radio_groups_keep_order_and_duplicates():
    html = ('<input type="RADIO" name="size" value="4"><input type="checkbox" name="size" value="5">'
            '<input type="radio" name="paper" value="404"><input type="radio" name="size" value="4">'
            '<input type="radio" name="other" value="1">')
    rows = parse_page(3, "multi", html)
    assert [(r[2], r[1], r[3]) for r in rows] == [(1, "size", "4"), (2, "paper", "404"), (3, "size", "4")]


def _frames(spark, pages):
    lines = spark.createDataFrame([
        (1, "a-seal", "seal", "a", "u", "t1", True, dt.date(2026, 1, 1)),
        (2, "a-sticker", "sticker", "a", "u", "t2", True, dt.date(2026, 1, 1)),
        (3, "a-multi", "multi", "a", "u", "t3", True, dt.date(2026, 1, 1)),
    ], PRODUCT_LINES)
    rows = [(pid, pid, line, "u", dt.datetime(2026, 1, 1), 200, html) for pid, line, html in pages]
    return spark.createDataFrame(rows, OPTION_PAGES), lines


def _radio_page(groups):
    return "".join(f'<input type="radio" name="{g}" value="{v}">' for g, vs in groups for v in vs)


def test_combination_counts(spark):
    from pricewatch.functions.codes import SEAL_PAPERS

    groups = sorted({g for g, _, _, _ in SEAL_PAPERS}, key=int)
    seal = ('<div class="size" alt="正方形60mm×60mm"><input value="600"></div><ul class="paper_group">'
            + "".join(f'<li><input value="{g}" data-name="g{g}">' for g in groups) + "</ul>")
    sticker = _radio_page([("print_color", "12"), ("paper_material", "123456"), ("paper_halfcut", "1234")])
    multi = _radio_page([("size", ["4", "14"]), ("print_color", "12"), ("paper", ["404", "405", "409"]),
                         ("halfcat", "12345")])
    pages, lines = _frames(spark, [(1, 1, seal), (2, 2, sticker), (3, 3, multi)])
    opts = page_options(pages, lines)
    combos, rejects = C.seal_combinations(opts)
    assert len(groups) == 24
    assert combos.count() == 59 and rejects.count() == 0
    assert C.sticker_combinations(opts).count() == 1120
    assert C.multi_combinations(opts).count() == 112
    assert C.sticker_requests(C.sticker_combinations(opts)).count() == 1120
    assert C.multi_requests(C.multi_combinations(opts)).count() == 112


def test_unknown_group_is_rejected_and_others_go_on(spark):
    pages, lines = _frames(spark, [(1, 1, SEAL)])
    opts = page_options(pages, lines)
    combos, rejects = C.seal_combinations(opts)
    assert [tuple(r) for r in rejects.collect()] == [(1, "20", "unknown_group")]
    # group 8: finishes 1, 2, 3, 5 with one paper, for two sizes
    assert combos.count() == 8
    labels = {r["finish_id"]: r["finish_name"] for r in combos.collect()}
    assert labels == {1: "ラミネートなし", 2: "1", 3: "1", 5: " last label "}


def test_seal_request_body(spark):
    pages, lines = _frames(spark, [(1, 1, SEAL)])
    combos, _ = C.seal_combinations(page_options(pages, lines))
    reqs = {r["form_body"] for r in C.seal_requests(combos).collect()}
    assert "category_id=91&size_id=600&paper_arr%5B%5D=173&kakou=5&tax_flag=false" in reqs


def test_nested_list_items_each_take_their_first_input():
    html = ('<ul class="paper_group"><li><ul><li><input value="1" data-name="a"></li>'
            '<li><input value="2" data-name="b"></li></ul></li></ul>')
    papers = [r[2:] for r in parse_page(1, "seal", html) if r[1] == "paper_group"]
    assert papers == [(1, "1", "a", None), (2, "1", "a", None), (3, "2", "b", None)]


def test_option_ids_and_changes(spark):
    first = _radio_page([("size", ["4"]), ("paper", ["404"])])
    second = _radio_page([("size", ["4", "14"])]) + '<input type="radio" name="paper">'
    pages, lines = _frames(spark, [(10, 3, first), (11, 3, second), (12, 3, "<p>closed</p>"), (13, 3, first)])
    opts = page_options(pages, lines)
    ids = {(r["page_id"], r["dimension"]): (r["ids"], r["missing"]) for r in O.option_ids(opts).collect()}
    assert ids[(11, "paper")] == ([], 1) and ids[(11, "size")] == (["4", "14"], 0)
    changes = {(r["page_id"], r["prev_page_id"], r["dimension"], r["id"], r["change"])
               for r in O.option_changes(opts, pages).collect()}
    assert changes == {
        (11, 10, "size", "14", "added"), (11, 10, "paper", "404", "removed"),
        # A page without options has lost them all, and the next one compares with it.
        (12, 11, "size", "4", "removed"), (12, 11, "size", "14", "removed"),
        (13, 12, "size", "4", "added"), (13, 12, "paper", "404", "added"),
    }


def test_sticker_requests_of_a_page(spark):
    sticker = _radio_page([("print_color", "1"), ("paper_material", "3"), ("paper_halfcut", "12")])
    pages, lines = _frames(spark, [(2, 2, sticker)])
    reqs = C.sticker_requests(C.sticker_combinations(page_options(pages, lines)))
    # 10 bands x 1 colour x material 3 (finishes 1 and 4) x 2 cuts
    assert reqs.count() == 40
    body = "c_id=28&fix_size_w=10&fix_size_h=120&size=69&kakou1={}&kami_mei=403&houhou=2&irokazu=1&tax_flag=False"
    assert {r.form_body for r in reqs.where("size_id = '69'").collect()} == {body.format(k) for k in (114, 115, 110, 111)}


def test_multi_requests_of_a_page(spark):
    multi = _radio_page([("size", ["4"]), ("print_color", "2"), ("paper", ["404"]), ("halfcat", "13")])
    pages, lines = _frames(spark, [(3, 3, multi)])
    reqs = C.multi_requests(C.multi_combinations(page_options(pages, lines)))
    body = "c_id=249&size_id=4&kakou1_id={}&kami_mei_id=404&houhou_id=2&irokazu_id=1&tax_flag=False"
    assert sorted(r.form_body for r in reqs.collect()) == sorted(body.format(k) for k in (118, 638, 110, 604))


def test_a_batch_of_pages_is_parsed_in_slices():
    ids = range(3 * pages.SLICE_PAGES + 1)
    batch = pd.DataFrame({"page_id": ids, "line_id": 1, "run_id": 1, "fetched_at": pd.Timestamp("2024-01-01"), "product": "seal", "html": SEAL})
    parts = list(pages._parse_batches([batch, batch[:0]]))
    assert [part["page_id"].nunique() for part in parts] == [*[pages.SLICE_PAGES] * 3, 1]
    assert pd.concat(parts)["page_id"].drop_duplicates().tolist() == list(ids)
