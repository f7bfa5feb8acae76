"""Vendor and warehouse code tables, and the Column helpers that apply them.

The tables are small and fixed, so they are literal map expressions: a lookup
is a hash probe inside generated code, with no join and no broadcast."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seal paper table: group id, paper id, pid (paper code), oid3 (glue code).
SEAL_PAPERS = [
    # glue 1
    ("2", "154", 204, 1), ("5", "155", 101, 1), ("6", "158", 222, 1), ("7", "156", 237, 1),
    ("8", "173", 238, 1), ("9", "147", 222, 1), ("10", "148", 1011, 1), ("11", "159", 106, 1),
    ("13", "419", 1005, 1), ("13", "432", 1008, 1), ("13", "433", 1006, 1), ("13", "434", 1007, 1),
    ("13", "435", 1004, 1), ("15", "417", 239, 1), ("15", "418", 241, 1), ("19", "415", 240, 1),
    ("19", "416", 242, 1), ("21", "472", 1010, 1), ("23", "473", 1012, 1), ("24", "471", 1014, 1),
    ("25", "474", 1013, 1), ("26", "470", 1009, 1),
    # glue 2
    ("12", "174", 289, 2), ("14", "175", 252, 2), ("14", "176", 1015, 2), ("14", "177", 251, 2),
    ("14", "178", 290, 2), ("14", "179", 250, 2),
    # glue 3
    ("3", "153", 100, 3), ("16", "194", 1016, 3), ("17", "192", 101, 3), ("18", "193", 204, 3),
    # glue 4
    ("1", "152", 100, 4),
    # glue 5
    ("4", "157", 100, 5),
]

# Seal finishes allowed per paper group (finish 1 is always allowed, 6 never).
SEAL_FINISH_GROUPS_2_3 = [1, 2, 3, 4, 6, 7, 8]
SEAL_FINISH_GROUPS_4 = [11, 14, 15, 19]
SEAL_FINISH_GROUPS_5 = [8]

# Sticker material -> pid, oid3 (glue), vendor paper code (kami_mei).
STICKER_MATERIALS = [
    ("1", 237, 3, "402"), ("2", 224, 1, "405"), ("3", 207, 2, "403"),
    ("4", 1002, 1, "404"), ("5", 1001, 1, "409"), ("6", 1003, 4, "400"),
]

# Sticker finishes allowed per material; any other material allows 1, 2 and 4.
STICKER_MATERIAL_FINISHES = {"3": [1, 4], "5": [1, 4], "4": [2, 4], "6": [3, 4]}
STICKER_DEFAULT_FINISHES = [1, 2, 4]
# Sticker finish names.
STICKER_FINISH_NAMES = {1: "つや ラミネート", 2: "マット ラミネート", 3: "エンボス ラミネート", 4: "ラミネートなし"}

# Multi paper -> pid, oid3 (glue).
MULTI_PAPERS = [("404", 207, 2), ("405", 224, 1), ("409", 1001, 1)]
# Multi finishes allowed per paper; any other paper allows 1, 2 and 3.
MULTI_PAPER_FINISHES = {"404": [2, 3], "409": [1, 3]}
MULTI_DEFAULT_FINISHES = [1, 2, 3]
# Multi finish names.
MULTI_FINISH_NAMES = {1: "つや ラミネート", 2: "マット ラミネート", 3: "ラミネートなし"}
# Multi half cuts the postcard size (14) does not allow.
POSTCARD_SIZE = "14"
POSTCARD_EXCLUDED_CUTS = ["4", "5"]

# Sticker size bands: size id, band (size_range), sample width, sample height.
STICKER_SIZE_BANDS = [
    ("69", "1250", "10", "120"), ("70", "2500", "10", "200"), ("71", "5000", "10", "400"),
    ("72", "10000", "10", "900"), ("73", "15000", "10", "1400"), ("74", "22500", "10", "2200"),
    ("75", "30000", "10", "2900"), ("76", "40000", "10", "3900"), ("77", "60000", "10", "5900"),
    ("78", "90000", "10", "8900"),
]

# Sticker vendor finish codes (kakou1) by finish, for half cuts 1-4.
STICKER_FINISH_CODES = {
    1: ["114", "115", "116", "117"],
    2: ["118", "119", "120", "121"],
    3: ["125", "126", "127", "128"],
    4: ["110", "111", "112", "113"],
}
# Multi vendor finish codes (kakou1_id) by finish, for half cuts 1-5 (first listed code only).
MULTI_FINISH_CODES = {
    1: ["114", "617", "621", "624", "629"],
    2: ["118", "634", "638", "641", "646"],
    3: ["110", "600", "604", "607", "612"],
}

# Lamination code (oid1) by finish label; any other label gives 1.
LAMINATION_CODES = [
    ("ラミネートなし", 1), ("光沢グロスPPラミネート", 2), ("マットPPラミネート", 5), ("白版追加", 1),
    ("光沢グロスPPラミネート＋白版追加", 2), ("マットPPラミネート＋白版追加", 5),
    ("つや ラミネート", 2), ("マット ラミネート", 5), ("エンボス ラミネート", 1000),
    ("光沢ラミネート加工（PVC）", 3), ("光沢ラミネート(PET)", 4), ("マットラミネート(PVC)", 6),
    ("マットラミネート(PET)", 7),
]

# Shape words in match order (oval before round) and their codes; no match is 0.
SHAPE_WORDS = [("正方形", 1), ("長方形", 2), ("角丸四角形", 3), ("楕円形", 5), ("円形", 4), ("自由", 6), ("multi", 7)]
# The historical match order, which tests round before oval (so ovals code as 4).
SHAPE_WORDS_COMPAT = [("正方形", 1), ("長方形", 2), ("角丸四角形", 3), ("円形", 4), ("楕円形", 5), ("自由", 6), ("multi", 7)]

# Multi half-cut id -> band of cut lines.
HALFCUT_BANDS = [("1", "0~3"), ("2", "4~7"), ("3", "8~10"), ("4", "11~15"), ("5", "16~20")]

# Vendor category ids by colour: sticker and multi.
STICKER_CATEGORY = {"1": "28", "2": "248"}
MULTI_CATEGORY = {"1": "65", "2": "249"}
# Fixed-option seal crawl: its option lists, category and tax flag.
FIXED_SEAL_SIZES = ["9001", "9002"]
FIXED_SEAL_PAPERS = ["152", "173"]
FIXED_SEAL_FINISHES = ["1", "2"]
FIXED_SEAL_CATEGORY = "47"

# The far-future end date of open history rows.
OPEN_END_DATE = "2300-12-31"
# Header of the price-change digest.
DIGEST_HEADER = "価格変更がありました。"


def literal_map(pairs) -> Column:
    """A literal map<k, v> Column from (key, value) pairs."""
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs))


def lookup(pairs, key: Column) -> Column:
    return F.try_element_at(literal_map(pairs), key)


def seal_paper_group(paper_id: Column) -> Column:
    return lookup([(p, g) for g, p, _, _ in SEAL_PAPERS], paper_id)


def seal_paper_pid(paper_id: Column) -> Column:
    return lookup([(p, pid) for _, p, pid, _ in SEAL_PAPERS], paper_id).cast("long")


def seal_paper_glue(paper_id: Column) -> Column:
    return lookup([(p, glue) for _, p, _, glue in SEAL_PAPERS], paper_id).cast("long")


def seal_group_papers(group_id: Column) -> Column:
    """Paper ids of a seal paper group, in table order; null for an unknown group."""
    groups: dict[str, list[str]] = {}
    for g, p, _, _ in SEAL_PAPERS:
        groups.setdefault(g, []).append(p)
    return F.try_element_at(
        F.create_map(*chain.from_iterable((F.lit(g), F.array(*[F.lit(p) for p in ps])) for g, ps in groups.items())),
        group_id,
    )


def seal_finishes(group_id: Column) -> Column:
    """Finishes a seal paper group allows, as array<int>; a group id that is not
    a base-10 integer allows only 1."""
    from pricewatch.functions.text import read_integer

    g = read_integer(group_id)
    return F.array_compact(F.array(
        F.lit(1),
        F.when(g.isin(SEAL_FINISH_GROUPS_2_3), F.lit(2)),
        F.when(g.isin(SEAL_FINISH_GROUPS_2_3), F.lit(3)),
        F.when(g.isin(SEAL_FINISH_GROUPS_4), F.lit(4)),
        F.when(g.isin(SEAL_FINISH_GROUPS_5), F.lit(5)),
    ))


def sticker_material_pid(material_id: Column) -> Column:
    return lookup([(m, pid) for m, pid, _, _ in STICKER_MATERIALS], material_id).cast("long")


def sticker_material_glue(material_id: Column) -> Column:
    return lookup([(m, glue) for m, _, glue, _ in STICKER_MATERIALS], material_id).cast("long")


def vendor_paper(material_id: Column) -> Column:
    """Sticker material -> vendor paper code used in requests, default '0'."""
    return F.coalesce(lookup([(m, k) for m, _, _, k in STICKER_MATERIALS], material_id), F.lit("0"))


def material_from_vendor_paper(kami_mei: Column) -> Column:
    return lookup([(k, m) for m, _, _, k in STICKER_MATERIALS], kami_mei)


def sticker_finishes(material_id: Column) -> Column:
    allowed = F.try_element_at(
        F.create_map(*chain.from_iterable(
            (F.lit(m), F.array(*[F.lit(f) for f in fs])) for m, fs in STICKER_MATERIAL_FINISHES.items())),
        material_id,
    )
    return F.coalesce(allowed, F.array(*[F.lit(f) for f in STICKER_DEFAULT_FINISHES]))


def multi_finishes(paper_id: Column) -> Column:
    allowed = F.try_element_at(
        F.create_map(*chain.from_iterable(
            (F.lit(p), F.array(*[F.lit(f) for f in fs])) for p, fs in MULTI_PAPER_FINISHES.items())),
        paper_id,
    )
    return F.coalesce(allowed, F.array(*[F.lit(f) for f in MULTI_DEFAULT_FINISHES]))


def sticker_finish_name(finish_id: Column) -> Column:
    return lookup(list(STICKER_FINISH_NAMES.items()), finish_id.cast("int"))


def multi_finish_name(finish_id: Column) -> Column:
    return lookup(list(MULTI_FINISH_NAMES.items()), finish_id.cast("int"))


def multi_paper_pid(paper_id: Column) -> Column:
    return lookup([(p, pid) for p, pid, _ in MULTI_PAPERS], paper_id).cast("long")


def multi_paper_glue(paper_id: Column) -> Column:
    return lookup([(p, glue) for p, _, glue in MULTI_PAPERS], paper_id).cast("long")


def _code_pairs(table):
    return [(f"{finish}|{cut + 1}", code) for finish, codes in table.items() for cut, code in enumerate(codes)]


def sticker_finish_code(finish_id: Column, half_cut_id: Column) -> Column:
    """(finish, half cut) -> sticker kakou1 code; null when the pair is unknown."""
    return lookup(_code_pairs(STICKER_FINISH_CODES), F.concat_ws("|", finish_id.cast("string"), half_cut_id))


def multi_finish_code(finish_id: Column, half_cut_id: Column) -> Column:
    return lookup(_code_pairs(MULTI_FINISH_CODES), F.concat_ws("|", finish_id.cast("string"), half_cut_id))


def _split_code(pairs_col: Column, part: int) -> Column:
    return F.split_part(pairs_col, F.lit("|"), F.lit(part))


def sticker_code_parts(kakou1: Column) -> tuple[Column, Column]:
    """Sticker kakou1 code -> (finish id, half-cut id) as strings, null if unknown."""
    key = lookup([(code, k) for k, code in _code_pairs(STICKER_FINISH_CODES)], kakou1)
    return _split_code(key, 1), _split_code(key, 2)


def multi_code_parts(kakou1_id: Column) -> tuple[Column, Column]:
    key = lookup([(code, k) for k, code in _code_pairs(MULTI_FINISH_CODES)], kakou1_id)
    return _split_code(key, 1), _split_code(key, 2)


def lamination_code(label: Column, compat: bool = False) -> Column:
    """Finish label -> lamination code (oid1), default 1.  In compatibility
    mode every label codes as 1, as historical rows do."""
    if compat:
        return F.lit(1).cast("long")
    return F.coalesce(lookup(LAMINATION_CODES, label), F.lit(1)).cast("long")


def shape_code(label: Column, compat: bool = False) -> Column:
    expr = F.lit(0)
    for word, code in reversed(SHAPE_WORDS_COMPAT if compat else SHAPE_WORDS):
        expr = F.when(label.contains(word), F.lit(code)).otherwise(expr)
    return F.coalesce(expr, F.lit(0)).cast("long")


SEAL_SIZE_PATTERN = r"(?U)(\d+)mm×(\d+)mm"


def seal_size_code(label: Column, compat: bool = False) -> Column:
    """'長方形100mm×50mm' -> '10050'; no match or null -> 'Unknown'.  In
    compatibility mode the code is characters 1-2 and 6-7 of the matched text
    ('10×5'), as historical rows have it."""
    hit = F.coalesce(label.rlike(SEAL_SIZE_PATTERN), F.lit(False))
    if compat:
        m = F.regexp_extract(label, SEAL_SIZE_PATTERN, 0)
        code = F.concat(F.substring(m, 1, 2), F.substring(m, 6, 2))
    else:
        code = F.concat(F.regexp_extract(label, SEAL_SIZE_PATTERN, 1), F.regexp_extract(label, SEAL_SIZE_PATTERN, 2))
    return F.when(hit, code).otherwise(F.lit("Unknown"))


def form_code(product: Column) -> Column:
    return F.when(product == "sticker", F.lit(82)).otherwise(F.lit(80)).cast("long")


def is_variable_size(product: Column) -> Column:
    return product.isin("sticker", "seal_fixed")


def color_code(color_id: Column) -> Column:
    return F.when(F.coalesce(color_id == "1", F.lit(False)), F.lit(40)).otherwise(F.lit(50)).cast("long")


def halfcut_band(half_cut_id: Column) -> Column:
    return lookup(HALFCUT_BANDS, half_cut_id)


def multi_size_code(size_id: Column) -> Column:
    return F.when(F.coalesce(size_id == "4", F.lit(False)), F.lit("1003")).otherwise(F.lit("1023"))


def sticker_band(size_id: Column) -> Column:
    return lookup([(s, band) for s, band, _, _ in STICKER_SIZE_BANDS], size_id)


def seal_category(finish_id: Column) -> Column:
    f = finish_id.cast("string")
    return (F.when(f.isin("2", "3"), F.lit("59"))
            .when(f.isin("4", "5", "6"), F.lit("91"))
            .otherwise(F.lit("47")))


def sticker_category(color_id: Column) -> Column:
    return lookup(list(STICKER_CATEGORY.items()), color_id)


def multi_category(color_id: Column) -> Column:
    return lookup(list(MULTI_CATEGORY.items()), color_id)


def color_from_category(product: Column, c_id: Column) -> Column:
    sticker = lookup([(v, k) for k, v in STICKER_CATEGORY.items()], c_id)
    multi = lookup([(v, k) for k, v in MULTI_CATEGORY.items()], c_id)
    return F.when(product == "sticker", sticker).when(product == "multi", multi)
