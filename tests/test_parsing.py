"""Parser vectors: prices, measures, counts and the unit filter on hand-made texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dwellstat.functions.parsing import parse_count, parse_date, parse_measure, parse_price, price_unit_present

PRICES = [
    ("86,96 triệu/m²", 86.96), ("1.250,5 triệu/m²", 1250.5), ("1,25 tỷ/m²", 1250.0),
    ("2 tỷ 500 triệu", 2.0), ("90 Triệu/m²", 90.0), ("850.000 đ/m²", None), ("vài triệu/m²", None),
    ("Thỏa thuận", None), (None, None), ("1,2,3 triệu", None), (". triệu", None), ("0,5 triệu/m²", 0.5),
    ("１２ triệu/m²", None),
]

MEASURES = [
    ("46,5 m²", 46.5), ("46m2", 46.0), ("1.200 m²", 1200.0), ("4.5 m", 45.0), ("-3 m", 3.0),
    ("Nhiều hơn 10", 10.0), ("5,", 5.0), (",5", 0.5), ("1,2,3", None), ("ca. 40 m", None),
    ("NaN", None), ("４６ m²", None), (None, None), ("0 m²", 0.0), ("", None), ("2,5", 2.5),
]

COUNTS = [
    ("3 phòng", 3), ("nhiều hơn 10 phòng", 10), ("Nhiều hơn 5", 10), ("2,5", 2), ("NaN", None),
    (None, None), ("99999999999 phòng", None), ("", None), ("phòng", None),
]


def _apply(spark, cases, expr):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", expr(F.col("t")).alias("v")).collect()}
    return [(cases[i][0], got[i], cases[i][1]) for i in range(len(cases))]


def test_prices(spark):
    for text, got, want in _apply(spark, PRICES, parse_price):
        assert got == pytest.approx(want) if want is not None else got is None, text


def test_measures(spark):
    for text, got, want in _apply(spark, MEASURES, parse_measure):
        assert got == pytest.approx(want) if want is not None else got is None, text


def test_counts(spark):
    for text, got, want in _apply(spark, COUNTS, parse_count):
        assert got == want, text


def test_unit_filter_is_case_sensitive(spark):
    cases = [("90 Triệu/m²", False), ("90 triệu/m²", True), ("1 tỷ 500 triệu/m²", True), ("Thỏa thuận", False)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = dict(df.select("t", F.coalesce(price_unit_present("t"), F.lit(False)).alias("v")).collect())
    assert got == dict(cases)


def test_unit_filter_drops_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.where(price_unit_present("t")).count() == 0


def test_decomposed_unit_does_not_match(spark):
    import unicodedata
    nfd = unicodedata.normalize("NFD", "86 triệu/m²")
    df = spark.createDataFrame([(nfd,)], "t string")
    assert df.select(parse_price("t")).first()[0] is None


def test_dates_in_either_format(spark):
    from datetime import date
    texts = [("2020-09-02",), ("02/09/2020",), ("31/02/2020",), ("2020-13-01",), ("",), ("Hôm nay",), (None,)]
    got = [r[0] for r in spark.createDataFrame(texts, "d string").select(parse_date("d")).collect()]
    assert got == [date(2020, 9, 2), date(2020, 9, 2), None, None, None, None, None]
