"""One invented cell per product (quantity 100, lead time 3) through the whole
classification and normalisation, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pricewatch.operators import normalize as N
from pricewatch.operators.responses import classify_responses
from pricewatch.sources.pages import page_options
from pricewatch.sources.tables import OPTION_PAGES, PRICE_RESPONSES, PRODUCT_LINES

# Pages, requests and prices below are made up for the test.
TS = dt.datetime(2026, 9, 1, 5, 0)
SEAL_PAGE = ('<div class="size" alt="楕円形75mm×50mm"><input value="600"></div>'
             '<ul class="paper_group"><li><input value="8" data-name="強粘着アート"></li></ul>'
             '<input name="kakou" value="5" data-name="光沢グロスPPラミネート＋白版追加">')


def seal_cell(price, price2):
    return '{"tbody":{"body":{"100":{"3":{"s_id":"S1","price":%s,"price2":%s,"irokazu_id":"1"}}}}}' % (price, price2)


def wrapped_cell(price, price2):
    return ('{"tbody":{"body":{"100":{"3":{"1":{"s_id":"S2","t_id":"1","price":"%s","price2":"%s",'
            '"tax":"0","tax2":"0"}}}}}}' % (price, price2))


def frames(spark):
    lines = spark.createDataFrame([
        (1, "x-seal", "seal", "x", "u", "t1", True, dt.date(2026, 1, 1)),
        (2, "x-sticker", "sticker", "x", "u", "t2", True, dt.date(2026, 1, 1)),
        (3, "x-multi", "multi", "x", "u", "t3", True, dt.date(2026, 1, 1)),
        (4, "x-sealfix", "seal_fixed", "x", "u", "t4", True, dt.date(2026, 1, 1)),
    ], PRODUCT_LINES)
    pages = spark.createDataFrame([(10, 100, 1, "u", TS, 200, SEAL_PAGE)], OPTION_PAGES)
    responses = spark.createDataFrame([
        (1, 100, 1, 10, "category_id=91&size_id=600&paper_arr%5B%5D=173&kakou=5&tax_flag=false", TS, 200,
         seal_cell(1000, "null")),
        (2, 200, 2, None, "c_id=28&fix_size_w=10&fix_size_h=120&size=69&kakou1=115&kami_mei=402&houhou=2"
         "&irokazu=1&tax_flag=False", TS, 200, wrapped_cell(1750, 2650)),
        (3, 300, 3, None, "c_id=249&size_id=4&kakou1_id=646&kami_mei_id=404&houhou_id=2&irokazu_id=1"
         "&tax_flag=False", TS, 200, wrapped_cell(1110, 1420)),
        (4, 400, 4, None, "category_id=47&size_id=%E6%AD%A3%E6%96%B9%E5%BD%A260x60&paper_arr%5B%5D=152&kakou=1"
         "&tax_flag=true", TS, 200, seal_cell(900, 1000)),
    ], PRICE_RESPONSES)
    return classify_responses(responses, lines, page_options(pages, lines))


FIELDS = ["yid", "oid1", "oid2", "oid3", "oid4", "shape", "size", "color", "path", "is_variable", "pid", "weight",
          "day", "set", "List_price", "campaign_price", "Actual_price"]


def test_golden_rows(spark):
    c = frames(spark)
    assert [r["reason"] for r in c.orderBy("response_id").collect()] == [None, None, None, None]
    seal = N.normalize(c, "seal").first()
    sticker = N.normalize(c, "sticker").first()
    multi = N.normalize(c, "multi").first()
    fixed = N.normalize_history(c).first()
    assert [seal[f] for f in FIELDS] == [21, 2, 80, 1, 1, 5, "7550", 40, "0", False, 238, 0, 3, 100, 1000, 1000, 1000]
    assert [sticker[f] for f in FIELDS] == [21, 2, 82, 3, 1, 6, "1250", 40, "2", True, 237, 0, 3, 100, 2650, 1750,
                                            2650]
    assert [multi[f] for f in FIELDS] == [21, 5, 80, 2, 1, 7, "1003", 50, "16~20", False, 207, 0, 3, 100, 1420, 1110,
                                          1420]
    assert [fixed[f] for f in FIELDS] == [21, 1, 80, 1, 1, "正方形60x60", "正方形60x60", 40, 1, True, 99, 0, 3, 100,
                                          900, 900, 900]
    assert fixed["org_spec_id"] == "S1" and fixed["end_date"] == dt.date(2300, 12, 31)
    assert seal["start_date"] == dt.date(2026, 9, 1)


def test_golden_rows_in_compatibility_mode(spark):
    c = frames(spark)
    seal = N.normalize(c, "seal", compat=True).first()
    sticker = N.normalize(c, "sticker", compat=True).first()
    assert (seal["oid1"], seal["shape"], seal["size"]) == (1, 4, "7550")
    assert sticker["oid1"] == 1
