"""Column rules: missing tokens, trimming, numbers, dates, title case, tier and risk."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custlens.functions.dates import parse_date
from custlens.functions.numbers import exact_mean, exact_sum, parse_double
from custlens.functions.rules import is_inactive, net_revenue, resolution_days, risk_flag, value_tier
from custlens.functions.text import MISSING_TOKENS, is_missing, null_if_missing, title_case, trim_whitespace


def one_column(spark, values, expr):
    """Apply a rule to a column given by name (SQL text) and as a Column; both must agree."""
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(expr("v").alias("by_name"), expr(F.col("v")).alias("by_column")).collect()
    assert [r["by_name"] for r in rows] == [r["by_column"] for r in rows]
    return [r["by_name"] for r in rows]


def test_missing_tokens_are_exact(spark):
    values = list(MISSING_TOKENS) + [None, " NA", "na", "Null", " ", "x"]
    got = one_column(spark, values, is_missing)
    assert got == [True] * (len(MISSING_TOKENS) + 1) + [False] * 5
    assert one_column(spark, [" NA", "NA"], null_if_missing) == [" NA", None]


def test_trim_removes_unicode_white_space_only_at_the_edges(spark):
    values = [" C-1 ", "\tC-1 ", "C 1", " C-1　", None, "   "]
    assert one_column(spark, values, trim_whitespace) == ["C-1", "C-1", "C 1", "C-1", None, ""]


@pytest.mark.parametrize("text, expected", [
    (" 3 ", 3.0), ("4.5", 4.5), ("-5", -5.0), ("0", 0.0), ("150", 150.0), ("1,200", None), ("abc", None),
    ("1e3", None), ("NaN", None), ("Infinity", None), ("10%", None), ("5.", None), (".5", None), ("", None),
    (None, None), ("+5", None), ("\t7.25 ", 7.25),
])
def test_plain_decimal_numbers(spark, text, expected):
    assert one_column(spark, [text], parse_double) == [expected]


@pytest.mark.parametrize("amount, discount, expected", [
    ("12345678901234567890", None, 12345678901234567890.0),
    ("0.123456789", "0", 0.123456789),
    ("0.12345678901234", None, 0.12345678901234),
    ("100", "123456789", -123456689.0),
    ("33.333333", "33.3333", 22.222233111111),
    ("-20", "150", 10.0),
    (None, "10", None),
])
def test_net_revenue_of_any_number_of_digits(spark, amount, discount, expected):
    df = spark.createDataFrame([(amount, discount)], "a string, d string")
    assert df.select(net_revenue("a", "d")).first()[0] == expected


def test_sums_ignore_row_order_and_keep_large_values(spark):
    for values in ([2.3, 4.1, 2.0, 3.6], [3.6, 2.0, 2.3, 4.1], [4.1, 3.6, 2.3, 2.0]):
        df = spark.createDataFrame([(v,) for v in values], "v double").coalesce(1)
        assert df.agg(exact_mean("v")).first()[0] == 3.0
    large = spark.createDataFrame([(1e30,), (2.5,), (None,)], "v double")
    assert large.agg(exact_sum("v"), exact_mean("v")).first()[:] == (1e30, 5e29)
    assert large.where("v is null").agg(exact_sum("v"), exact_mean("v")).first()[:] == (None, None)


@pytest.mark.parametrize("text, expected", [
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("2023-03-26 05:13:34", dt.datetime(2023, 3, 26, 5, 13, 34)),
    ("2023-03-26T05:13:34", dt.datetime(2023, 3, 26, 5, 13, 34)),
    ("5/1/2021", dt.datetime(2021, 5, 1)),
    ("12/31/2024", dt.datetime(2024, 12, 31)),
    ("2024-02-30", None), ("2023-13-01", None), ("31/12/2024", None), ("00/00/0000", None),
    ("not-a-date", None), ("TBD", None), ("", None), (None, None), (" 2023-01-01", None),
    ("2024-01-01 24:00:00", None), ("2024-01-01 10:00:60", None),
])
def test_date_forms(spark, text, expected):
    assert one_column(spark, [text], parse_date) == [expected]


# Names below are made up for the test.
@pytest.mark.parametrize("text, expected", [
    ("o'varrin-lake ltd", "O'Varrin-Lake Ltd"),
    ("  VORNOß gmbh ", "  Vornoß Gmbh "),
    ("ßtraße", "ßtraße"),
    ("LUMÉUM SYSTEMS", "Luméum Systems"),
    ("tolvane quarry", "Tolvane Quarry"),
    ("3rd wave", "3Rd Wave"),
    (None, None),
])
def test_title_case(spark, text, expected):
    assert one_column(spark, [text], title_case) == [expected]


def test_title_case_laws(spark):
    values = ["o'neil-smith", "MIXED case", "çilpo labs", "  padded  ", "Σοφία", "x"]
    once = one_column(spark, values, title_case)
    twice = one_column(spark, once, title_case)
    upper = one_column(spark, [v.upper() for v in values], title_case)
    assert once == twice
    assert [len(v) for v in once] == [len(v) for v in values]
    assert upper == once


def test_resolution_days_floor(spark):
    df = spark.createDataFrame([
        ("2024-01-01 23:00:00", "2024-01-02 01:00:00"),
        ("2024-01-02 01:00:00", "2024-01-02 00:00:00"),
        ("2024-01-01", "2024-01-03"),
        ("2024-01-01", None),
    ], "a string, b string")
    got = [r[0] for r in df.select(resolution_days(parse_date("a"), parse_date("b"))).collect()]
    assert got == [0, -1, 2, None]


def test_tier_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(10000.0,), (9999.99,), (1000.0,), (999.99,), (0.0,), (-5.0,)], "t double")
    assert [r[0] for r in df.select(value_tier("t")).collect()] == ["High", "Medium", "Medium", "Low", "Low", "Low"]


def test_risk_bounds_are_strict_and_nulls_never_flag(spark):
    df = spark.createDataFrame([
        (3.0, 7.0, "Y", False), (2.99, None, None, True), (None, 7.01, None, True), (None, None, " no ", True),
        (None, None, "N ", True), (None, None, "0", True), (None, None, "n/a", False), (None, None, None, False),
        (None, None, "False", True), (5.0, 1.0, "TRUE", False),
    ], "s double, d double, a string, expected boolean")
    rows = df.select(risk_flag("s", "d", "a").alias("r"), "expected").collect()
    assert all(r["r"] == r["expected"] for r in rows)
    assert df.select(is_inactive(F.lit(None).cast("string"))).first()[0] is False


def test_net_revenue_is_exact_for_numbers_of_any_length(spark):
    from fractions import Fraction

    rows = [("1000", "99.999999999"), ("-3", "150"), ("0.1", "-5"), ("123456789012345678.123", "12.3456789"), ("7", "100.00000000000000000001"),
            ("0." + "0" * 20 + "5", "10"), ("1234567.89", "12.5"), ("99999999999999999999", None), ("1" * 45, "50"), (None, "5")]
    df = spark.createDataFrame(rows, "amount string, discount string")
    for r in df.select("*", net_revenue("amount", "discount").alias("net")).collect():
        expected = r.amount and float(Fraction(r.amount) * (100 - Fraction(r.discount or 0)) / 100)
        assert r.net == (pytest.approx(expected, rel=1e-15) if r.amount and len(r.amount) > 40 else expected)


@pytest.mark.parametrize("values", [[1e-13] * 5, [1e17, 1.0, -1e17, 0.1] * 3, [1e-5, 2.5e20, 3e27, -3e27, 1.25], [0.1] * 10, [None, 2.5], [None]])
def test_sums_are_exact_in_any_order(spark, values):
    import math

    known = [v for v in values if v is not None]
    for order in (values, values[::-1], sorted(values, key=str)):
        found = spark.createDataFrame([(v,) for v in order], "v double").repartition(3).agg(exact_sum("v")).first()[0]
        assert found == (pytest.approx(math.fsum(known), rel=1e-15) if known else None)
