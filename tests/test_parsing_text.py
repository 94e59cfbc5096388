"""Typing of raw dates and amounts, and the text keys."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from saldo.functions.parsing import flow_type, parse_amount, parse_date
from saldo.functions.text import extract_merchant, normalize_description, with_merchant

D = decimal.Decimal


def test_amounts(spark):
    cases = [
        ("1 234,56 zł", D("1234.56"), "income"),
        ("1 234,56 zł", D("1234.56"), "income"),
        ("-45,10", D("-45.10"), "expense"),
        ("0,00", D("0.00"), "expense"),
        ("1.234,56", None, "expense"),
        ("1,234.56", None, "expense"),
        ("5,00-", None, "expense"),
        ("abc", None, "expense"),
        ("--", None, "expense"),
        ("", None, "expense"),
        (None, None, "expense"),
        ("(12,00)", D("12.00"), "income"),
        ("−12,00", D("12.00"), "income"),
        ("-1 234,56 zł", D("-1234.56"), "expense"),
        ("1,005", D("1.01"), "income"),
        ("-2,675", D("-2.68"), "expense"),
        (".5", D("0.50"), "income"),
        ("5.", D("5.00"), "income"),
        ("99999999999999999999", None, "expense"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "raw string")
    got = df.select(parse_amount(F.col("raw")).alias("v")).withColumn("t", flow_type(F.col("v"))).collect()
    for (raw, want, typ), row in zip(cases, got):
        assert row.v == want, raw
        assert row.t == typ, raw


def test_dates(spark):
    cases = [
        ("2024-03-05", "2024-03-05"),
        ("05.03.2024", "2024-03-05"),
        ("5/3/2024", "2024-03-05"),
        ("5-3-2024", "2024-03-05"),
        (" \t2024-3-5 ", "2024-03-05"),
        ("2024-02-30", None),
        ("32.01.2024", None),
        ("brak", None),
        ("0000-00-00", None),
        ("", None),
        (None, None),
        ("05.03.24", None),
        ("20245-03-05", None),
        ("2024-03-05x", None),
        ("29.02.2024", "2024-02-29"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "raw string")
    got = df.select(parse_date(F.col("raw")).alias("v")).collect()
    for (raw, want), row in zip(cases, got):
        assert (row.v.isoformat() if row.v else None) == want, raw


MERCHANTS = [
    ("KOLO.PL/R/250103 Torun POL", "KOLO.PL TORUN", "kolo.pl/r/ torun pol"),
    ("ŚLIWKA #2043 ŁÓDŹ", "ŚLIWKA ŁÓDŹ", "śliwka # łódź"),
    ("PORTFEL *KSIEGARNIA 3531436", "PORTFEL KSIEGARNIA", "portfel *ksiegarnia"),
    ("Netflix | FV 12", "NETFLIX FV", "netflix | fv"),
    ("a b", "A", "a b"),
    ("123456", "123456", ""),
    (None, "", ""),
    ("", "", ""),
    ("KORNIK MARKET 9421 GDYNIA", "KORNIK MARKET", "kornik market gdynia"),
    ("PAYMENT *SHOPRO 12", "PAYMENT SHOPRO", "payment *shopro"),
    ("Kornik Market/0873/Gdańsk", "KORNIK MARKET", "kornik market//gdańsk"),
    ("  KORNIK MARKET  20   KRAKÓW  | Płatność kartą", "KORNIK MARKET", "kornik market kraków | płatność kartą"),
    ("x \tab  cd", "AB CD", "x ab cd"),
    ("--//", "--//", "--//"),
    ("12 ab 999 cd", "12 AB", "ab cd"),
]


def test_merchant_and_grouping_key(spark):
    df = spark.createDataFrame([(m[0],) for m in MERCHANTS], "d string")
    got = with_merchant(df, "d", "m").select(
        "m", extract_merchant(F.col("d")).alias("m2"), normalize_description(F.col("d")).alias("k")
    ).collect()
    for (desc, merchant, key), row in zip(MERCHANTS, got):
        assert row.m == merchant, desc
        assert row.m2 == merchant, desc
        assert row.k == key, desc


def test_drop_empty_columns(spark):
    from saldo.operators.frames import drop_empty_columns

    df = spark.createDataFrame(
        [("a", None, None, "x"), ("b", None, "", None)], "keep string, empty string, blankish string, _c3 string"
    )
    assert drop_empty_columns(df).columns == ["keep", "blankish"]
