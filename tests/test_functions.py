"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bottega.functions import numbers as N
from bottega.functions import text as T


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_decode_entities_single_pass(spark):
    df = one_col(spark, ["caff&egrave;", "&quot;x&quot;", "&amp;lt;", "a &middot; b", "bare & amp", None, "&#8364;5"])
    got = [r[0] for r in df.select(T.decode_entities(F.col("v"))).collect()]
    assert got == ["caffè", "'x'", "&lt;", "a &middot; b", "bare & amp", None, "€5"]


def test_split_gallery_and_clean_paths(spark):
    df = one_col(spark, ["[path]/a.jpg,[path]//b.jpg", "", None, ",".join(f"x{i}" for i in range(12))])
    rows = df.select(*T.split_gallery(F.col("v"))).collect()
    assert list(rows[0]) == ["a.jpg", "b.jpg"] + [None] * 8
    assert list(rows[1]) == [""] + [None] * 9
    assert list(rows[2]) == [None] * 10
    assert list(rows[3]) == [f"x{i}" for i in range(10)]


def test_image_url(spark):
    df = spark.createDataFrame([("cd.jpg", "ab.jpg"), ("cd.jpg", None), ("cd.jpg", ""), ("", "ab.jpg")],
                               "c string, b string")
    got = [r[0] for r in df.select(T.image_url(F.col("c"), F.col("b"), "P/")).collect()]
    assert got == ["P/ab/cd.jpg", "P/cd/cd.jpg", "cd.jpg", ""]


def test_parse_decimal_comma(spark):
    df = one_col(spark, ["12,50", "12.50", "1.234,56", "", "n.d.", " 3,1 ", None, "-0,5", "1e3"])
    got = [r[0] for r in df.select(N.parse_decimal_comma(F.col("v")).cast("double")).collect()]
    assert got == [12.5, 12.5, None, None, None, 3.1, None, -0.5, None]


def test_compact_date(spark):
    df = one_col(spark, ["20240229103000", "20240230", None, " 20231231000000\t"])
    day, year, month = N.compact_date(F.col("v"))
    got = [tuple(r) for r in df.select(day, year, month).collect()]
    assert got == [(dt.date(2024, 2, 29), "2024", "02"), (None, "2024", "02"), (None, None, None),
                   (dt.date(2023, 12, 31), "2023", "12")]


def test_trim_all_strips_unicode_space_and_tabs(spark):
    df = one_col(spark, ["\t a b  ", "　", None, "x"])
    assert [r[0] for r in df.select(T.trim_all(F.col("v"))).collect()] == ["a b", "", None, "x"]


def test_strip_quotes_and_controls(spark):
    df = one_col(spark, ['""Gioco "bello""', "a\x01b\tc\x1f", None])
    got = [tuple(r) for r in df.select(T.strip_quotes(F.col("v")), T.strip_controls(F.col("v"))).collect()]
    assert got[0][0] == 'Gioco "bello'
    assert got[1][1] == "ab\tc"
    assert got[2] == (None, None)


def test_canonical_supplier_pairs_apply_in_order(spark):
    df = one_col(spark, ["Brixo Toys S.r.l.", "LUDOMANIA SRL", "ludomania srl", None])
    got = [r[0] for r in df.select(T.canonical_supplier(F.col("v"))).collect()]
    assert got == ["Brixo Toys Srl", "Ludomania S.r.l.", "ludomania srl", None]


def test_parse_dimensions(spark):
    df = one_col(spark, ["30 x 20 x 2,5 cm", "Ø10 x 30", "10.5 x 20 x 3", "30x20", "n/d", None])
    d1, d2, d3 = N.parse_dimensions(F.col("v"))
    got = [tuple(r) for r in df.select(d1, d2, d3).collect()]
    assert got == [(30.0, 20.0, 2.5), (10.0, 10.0, 30.0), (10.0, 5.0, 20.0), (None, None, None),
                   (None, None, None), (None, None, None)]


def test_parse_weight_text_and_numbers(spark):
    df = spark.createDataFrame(
        [("1.200", None), ("1,5 kg", None), ("200 g", None), ("1.700,5", None), ("n/d", None), (None, 1.25),
         ("30.000", None), ("", None), (None, None)], "t string, n double")
    got = [r[0] for r in df.select(N.parse_weight(F.col("t"), F.col("n"))).collect()]
    assert got == [1200.0, 1.5, 200.0, 1700.5, 0.0, 1.25, 30000.0, 0.0, 0.0]


def test_class_label_and_band_grams(spark):
    df = spark.createDataFrame([("Busta leggera: ≤ 33 x 23", "≤ 460 g"), ("Pacco < 5", "1,5 KG"),
                                (" Pacco medio 1 ", "1.250 g"), (None, "4,02 kg"), ("x", "nessuno")],
                               "d string, p string")
    got = [tuple(r) for r in df.select(N.clean_class_label(F.col("d")), N.band_grams(F.col("p"))).collect()]
    assert got == [("Busta leggera", 460), ("Pacco", 1500), ("Pacco medio 1", 1), (None, 4020), ("x", None)]


def test_parse_dimensions_with_decimal_dots(spark):
    row = spark.createDataFrame([("10.5 x 20 x 3",)], "v string")
    assert tuple(row.select(*N.parse_dimensions(F.col("v"))).first()) == (10.0, 5.0, 20.0)
    assert tuple(row.select(*N.parse_dimensions(F.col("v"), dot_decimal=True)).first()) == (10.5, 20.0, 3.0)
