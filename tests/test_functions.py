"""Column helpers on hand-built values."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricewatch.functions import codes
from pricewatch.functions.text import encode_pairs, form_pairs, read_integer


def test_read_integer(spark):
    cases = [("12", 12), (" １２３ ", 123), ("+5", 5), ("-0", 0), ("٣٤", 34), ("1,200", None), ("abc", None),
             ("", None), ("1_000", None), ("1.0", None), ("99999999999999999999", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(read_integer(F.col("s"))).collect()]
    assert got == [v for _, v in cases]


def test_labels(spark):
    cases = [("正方形60mm×60mm", 1, "6060"), ("長方形100mm×50mm", 2, "10050"), ("長方形50mm×100mm", 2, "50100"),
             ("円形5mm×5mm", 4, "55"), ("楕円形75mm×50mm", 5, "7550"), ("正方形60x60", 1, "Unknown"),
             ("star", 0, "Unknown"), (None, 0, "Unknown")]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "s string")
    got = [tuple(r) for r in df.select(codes.shape_code(F.col("s")), codes.seal_size_code(F.col("s"))).collect()]
    assert got == [(s, z) for _, s, z in cases]


def test_form_round_trip(spark):
    # made-up request bodies for the test
    bodies = ["category_id=59&size_id=602&paper_arr%5B%5D=152&kakou=2&tax_flag=false",
              "a=%E6%97%A5+b&c=~x_y.z-", "k=%2A"]
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = [r[0] for r in df.select(encode_pairs(form_pairs(F.col("b")))).collect()]
    assert got == bodies


def test_lookups(spark):
    df = spark.range(1).select(
        codes.lamination_code(F.lit("マットPPラミネート＋白版追加")).alias("a"),
        codes.lamination_code(F.lit("unknown")).alias("b"),
        codes.sticker_finish_code(F.lit(1), F.lit("2")).alias("c"),
        codes.multi_finish_code(F.lit(2), F.lit("5")).alias("d"),
        codes.halfcut_band(F.lit("5")).alias("e"),
        codes.seal_paper_pid(F.lit("173")).alias("f"),
        codes.seal_paper_glue(F.lit("173")).alias("g"),
        codes.vendor_paper(F.lit("7")).alias("h"),
        F.array_sort(codes.seal_finishes(F.lit("8"))).alias("i"),
        codes.seal_finishes(F.lit("x")).alias("j"),
    ).first()
    assert tuple(df) == (5, 1, "115", "646", "16~20", 238, 1, "0", [1, 2, 3, 5], [1])


def test_compatibility_codes(spark):
    labels = ["長方形100mm×50mm", "長方形50mm×100mm", "円形5mm×5mm", "楕円形75mm×50mm"]
    df = spark.createDataFrame([(x,) for x in labels], "s string")
    got = [tuple(r) for r in df.select(codes.shape_code(F.col("s"), True), codes.seal_size_code(F.col("s"), True),
                                       codes.lamination_code(F.lit("マットPPラミネート"), True)).collect()]
    assert got == [(2, "10×5", 1), (2, "5010", 1), (4, "5mmm", 1), (4, "7550", 1)]


def test_compatibility_rejects_null_campaign_price(spark):
    import datetime as dt

    from pricewatch.operators.responses import classify_responses
    from pricewatch.sources.pages import PAGE_OPTION_SCHEMA
    from pricewatch.sources.tables import PRICE_RESPONSES, PRODUCT_LINES

    lines = spark.createDataFrame([(2, "a-sticker", "sticker", "a", "u", "t", True, dt.date(2026, 1, 1))],
                                  PRODUCT_LINES)
    body = ('{"tbody":{"body":{"100":{"3":{"1":{"s_id":"S1","t_id":"1","price":"1750","price2":null,'
            '"tax":"1","tax2":null}}}}}}')
    request = "c_id=28&fix_size_w=10&fix_size_h=120&size=69&kakou1=115&kami_mei=402&houhou=2&irokazu=1&tax_flag=False"
    resp = spark.createDataFrame([(1, 1, 2, None, request, dt.datetime(2026, 9, 1), 200, body)], PRICE_RESPONSES)
    opts = spark.createDataFrame([], PAGE_OPTION_SCHEMA)
    normal = classify_responses(resp, lines, opts).first()
    compat = classify_responses(resp, lines, opts, compat=True).first()
    assert (normal["reason"], compat["reason"]) == (None, "price")
