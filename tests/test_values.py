"""Value parsing cases, including odd inputs."""

import datetime as dt

from pyspark.sql import functions as F

from fieldlake.functions import values as V


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


def test_money(spark):
    assert one(spark, V.parse_money, "€ 1,250,000") == 1250000.0
    assert one(spark, V.parse_money, "£ -2,000,000") == -2000000.0
    assert one(spark, V.parse_money, "None") is None
    assert one(spark, V.parse_money, "1e5") is None
    assert one(spark, V.money_or_zero_when_blank, "") == 0.0
    assert one(spark, V.money_or_zero_when_blank, None) == 0.0
    assert one(spark, V.money_or_zero_when_blank, "n/a") is None
    assert one(spark, V.money_or_zero, "n/a") == 0.0
    assert one(spark, V.money_or_zero, "") == 0.0
    assert one(spark, V.currency_of, "£ 3") == "£"
    assert one(spark, V.currency_of, "3") is None


def test_money_outcome(spark):
    assert one(spark, V.money_outcome, None) == "null"
    assert one(spark, V.money_outcome, "  ") == "blank"
    assert one(spark, V.money_outcome, "n/a") == "unreadable"
    assert one(spark, V.money_outcome, "€ -1,000.50") is None


def test_statistics_text(spark):
    assert one(spark, V.grouped_int_text, "2,430") == "2430"
    assert one(spark, V.age_years_text, "25-123") == "25"
    assert one(spark, V.nationality_code, "eng ENG") == "ENG"
    assert one(spark, V.nationality_code, "fr FRA") == "FRA"
    assert one(spark, V.nationality_code, "FRA") == ""


def test_dates(spark):
    assert one(spark, V.contract_date, "Jul 1, 2023") == dt.date(2023, 7, 1)
    assert one(spark, V.contract_date, "July 1, 2023") is None
    assert one(spark, V.contract_date, "None") is None
    assert one(spark, V.published_midnight, "2025-06-07T00:30:00+0100") == dt.datetime(2025, 6, 7)
    assert one(spark, V.published_midnight, "garbage") is None
    assert one(spark, V.label_from_folder, "21_22") == "2021-2022"


def test_season_label(spark):
    df = spark.createDataFrame([("2024-08-18", "2025-05-18"), ("2024-08-18", None)], "s string, e string")
    got = [r[0] for r in df.select(V.season_label("s", "e")).collect()]
    assert got == ["2024-2025", "2024"]


def test_join_categories(spark):
    df = spark.createDataFrame([(["a", None, "b"],), ([],), (None,)], "c array<string>")
    got = [r[0] for r in df.select(V.join_categories("c")).collect()]
    assert got == ["a,b", "", None]


def test_fingerprint_is_null_safe(spark):
    df = spark.createDataFrame([(None, "x"), ("x", None), (None, "x")], "a string, b string")
    fps = [r[0] for r in df.select(V.row_fingerprint("a", "b")).collect()]
    assert fps[0] == fps[2] and fps[0] != fps[1]


def test_json_fingerprint_and_key_hash(spark):
    df = spark.createDataFrame([(1, "x", "https://a.example/1")], "a int, b string, u string")
    r = df.select(V.json_fingerprint("a", "b").alias("f"), V.key_hash("u").alias("k")).first()
    assert r["f"] == "75a6ce4be04f5075316047b75a98d8eb"
    assert len(r["k"]) == 32
