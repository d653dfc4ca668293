from datetime import date

import pytest
from pyspark.sql import functions as F

from posrecon.functions import scalar as S


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).collect()[0]["v"]


def test_previous_business_day(spark):
    assert S.previous_business_date(date(2023, 3, 20)) == date(2023, 3, 17)
    assert S.previous_business_date(date(2023, 3, 19)) == date(2023, 3, 18)
    assert one(spark, S.previous_business_day(F.lit(date(2023, 3, 20)))) == date(2023, 3, 17)
    assert one(spark, S.previous_business_day(F.lit(date(2023, 3, 19)))) == date(2023, 3, 18)
    assert one(spark, S.next_business_day(F.lit(date(2026, 11, 13)))) == date(2026, 11, 16)


def test_business_days():
    days = S.business_days(date(2026, 11, 9), date(2026, 11, 20))
    assert len(days) == 10 and all(d.weekday() < 5 for d in days)


def test_clean_tax_id(spark):
    assert one(spark, S.clean_tax_id(F.lit(" 012.345.678-90 "))) == "01234567890"
    assert one(spark, S.clean_tax_id(F.lit(None).cast("string"))) is None
    assert one(spark, S.clean_tax_id(F.lit(" ./- "))) is None


def test_parse_decimal_comma(spark):
    assert str(one(spark, S.parse_decimal_comma(F.lit("1,5")))) == "1.50000000"
    assert str(one(spark, S.parse_decimal_comma(F.lit("10")))) == "10.00000000"
    assert one(spark, S.parse_decimal_comma(F.lit("1.234,5"))) is None
    assert one(spark, S.valid_decimal_comma(F.lit("1.234,5"))) is False
    assert one(spark, S.valid_decimal_comma(F.lit(""))) is True
    assert one(spark, S.valid_decimal_comma(F.lit("-7"))) is True
    for text in ("5\r", "5\n", "5\u0085", "5 "):
        assert one(spark, S.parse_decimal_comma(F.lit(text))) is None and one(spark, S.valid_decimal_comma(F.lit(text))) is False


def test_strip_code_marker(spark):
    assert one(spark, S.strip_code_marker(F.lit("#CDB1#2"))) == "CDB12"
    assert one(spark, S.strip_code_marker(F.lit(None).cast("string"))) is None


def test_compact_date(spark):
    assert one(spark, S.compact_date(F.lit("20230322"))) == date(2023, 3, 22)
    assert one(spark, S.compact_date(F.lit("20230231"))) is None
    assert one(spark, S.compact_date(F.lit(""))) is None
    assert one(spark, S.format_compact_date(F.lit(""))) == "NA"
    assert one(spark, S.format_compact_date(F.lit("20230322"), "/")) == "2023/03/22"


@pytest.mark.parametrize("text,expected", [("A - B - C", "A - B"), ("ABC", "ABC"), ("-ABC", "-ABC"), ("A-", "A")])
def test_short_asset_name(spark, text, expected):
    assert one(spark, S.short_asset_name(F.lit(text))) == expected


def test_first_non_null_mixes_rows(spark):
    df = spark.createDataFrame([(1, 1, None, "x"), (1, 2, "y", "z")], "k int, o int, a string, b string")
    r = df.groupBy("k").agg(S.first_non_null("a", F.col("o")).alias("a"),
                            S.first_non_null("b", F.col("o")).alias("b")).collect()[0]
    assert (r["a"], r["b"]) == ("y", "x")


def test_rendering(spark):
    assert one(spark, S.render_flag(F.lit(True))) == "Sim"
    assert one(spark, S.render_flag(F.lit(False))) == "Não"
    assert one(spark, S.plain_decimal(F.lit(700).cast("decimal(38,11)"))) == "700"
    assert one(spark, S.plain_decimal(F.lit("12.50").cast("decimal(25,8)"))) == "12.5"
    assert one(spark, S.render_missing(F.lit(None).cast("int"))) == "NA"


def test_maturity_check(spark):
    d = F.lit(date(2030, 1, 1))
    n = F.lit(None).cast("date")
    assert one(spark, S.maturity_check(d, d)) == "OK"
    assert one(spark, S.maturity_check(n, n)) == "OK"
    assert one(spark, S.maturity_check(d, n)) == "X"


def test_tax_id_kind(spark):
    assert one(spark, S.tax_id_kind(F.lit("01234567890"))) == "individual"
    assert one(spark, S.tax_id_kind(F.lit("12345678000199"))) == "company"
    assert one(spark, S.tax_id_kind(F.lit("123"))) == "other"
