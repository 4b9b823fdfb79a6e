import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinmart.functions import (
    clamp_non_negative,
    display_title_case,
    div_round,
    normalize_identifier,
    normalize_identifier_strict,
    parse_currency,
    pct_variance,
    standardize_text,
)
from clinmart.operators import bucket_from_rank, median_of_amounts, most_frequent, quantile_bucket, rank_within
from clinmart.operators.metrics import pareto


def one(spark, value, expr, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("0123456789", "123456789"),
        ("", None),
        ("N/A", None),
        ("unknown", None),
        ("1234567890.0", "12345678900"),
        (" 123 456 7890", "1234567890"),
        ("123.456.7890", "1234567890"),
        ("0", "0"),
        ("12a4", None),
        (None, None),
    ],
)
def test_normalize_identifier(spark, raw, expected):
    assert one(spark, raw, normalize_identifier) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("1234567890.0", "1234567890"), (" 123 456 7890 ", "1234567890"), ("12.0.0", "120"), ("pending", None)],
)
def test_normalize_identifier_strict(spark, raw, expected):
    assert one(spark, raw, normalize_identifier_strict) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("$245,300", Decimal("245300")),
        ("245300", Decimal("245300")),
        ("$98,765.25", Decimal("98765")),
        ("$99,999.50", Decimal("100000")),
        (" $ 1,000 ", Decimal("1000")),
        ("-5,000", Decimal("-5000")),
        ("-12.5", Decimal("-13")),
        ("TBD", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_currency(spark, raw, expected):
    assert one(spark, raw, parse_currency) == expected


def test_clamp_non_negative(spark):
    df = spark.createDataFrame([(Decimal("-1.00"),), (None,), (Decimal("2.50"),)], "v decimal(18,2)")
    got = [r[0] for r in df.select(clamp_non_negative("v").cast("decimal(18,2)")).collect()]
    assert got == [Decimal("0.00"), Decimal("0.00"), Decimal("2.50")]


def test_standardize_text_keeps_tabs_and_case(spark):
    assert one(spark, "  a\tB  ", standardize_text) == "a\tB"
    assert one(spark, " follow-up ", lambda c: standardize_text(c, "upper")) == "FOLLOW-UP"
    assert one(spark, "", standardize_text) == ""


def python_title(s):
    out, prev_word = [], False
    for ch in s:
        out.append(ch.lower() if prev_word else ch.upper())
        prev_word = ch.isalnum()
    return "".join(out)


@pytest.mark.parametrize(
    "raw", ["QUILLANDER, MARISOL", "o'neil-smith", "  van der BERG ", "3rd street", "FENIÑO, MIREILLE", "x"]
)
def test_display_title_case_matches_rule(spark, raw):
    assert one(spark, raw.strip(), display_title_case) == python_title(raw.strip())


def test_half_up_rounding_in_decimals(spark):
    df = spark.createDataFrame([(Decimal("1.005"), 1), (Decimal("-2.5"), 1), (Decimal("1"), 0)], "n decimal(18,3), d int")
    got = [r[0] for r in df.select(div_round("n", "d", 2)).collect()]
    assert got[0] == Decimal("1.01")
    assert got[1] == Decimal("-2.50")
    assert got[2] is None


def test_pct_variance_null_on_zero_base(spark):
    df = spark.createDataFrame([(80000.0, 50000.0), (1.0, 0.0), (None, 1.0)], "v double, b double")
    got = [r[0] for r in df.select(pct_variance("v", "b")).collect()]
    assert got == [Decimal("60.00"), None, None]


def test_median_of_two_amounts_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("1.01"),), (Decimal("1.02"),)], "v decimal(18,2)")
    assert df.agg(median_of_amounts("v")).first()[0] == Decimal("1.02")


def test_quartiles_of_six_rows(spark):
    df = spark.createDataFrame([(i,) for i in range(6)], "v int")
    got = [r[0] for r in df.select(quantile_bucket([], [F.col("v")], 4).alias("q")).orderBy("v").collect()]
    assert got == [1, 1, 2, 2, 3, 4]


@pytest.mark.parametrize("n", list(range(1, 14)))
def test_bucket_from_rank_equals_ntile(spark, n):
    df = spark.createDataFrame([(i,) for i in range(n)], "v int")
    out = df.select(
        quantile_bucket([], [F.col("v")], 4).alias("q"), rank_within([], [F.col("v")]).alias("r")
    ).select("q", bucket_from_rank(F.col("r"), F.lit(n), 4).alias("b"))
    assert all(r["q"] == r["b"] for r in out.collect())


def test_pareto_shares_ties(spark):
    df = spark.createDataFrame([("a", 6), ("b", 2), ("c", 2)], "p string, n long")
    got = {r["p"]: r["cumulative_pct"] for r in pareto(df, "n", F.lit(10)).collect()}
    assert got == {"a": Decimal("60.00"), "b": Decimal("100.00"), "c": Decimal("100.00")}


def test_most_frequent_lets_junk_win(spark):
    # Made-up provider identifiers for the test.
    rows = [("A", "x"), ("A", "x"), ("A", "1000000001"), ("A", None), ("B", None)]
    df = spark.createDataFrame(rows, "k string, v string")
    got = {
        r["key"]: (r["value"], r["frequency"], r["candidates"])
        for r in most_frequent(df, F.col("k"), F.col("v")).collect()
    }
    assert got["A"] == ("x", 2, 3)
    assert got["B"] == (None, 1, 1)


def test_dates_helpers(spark):
    assert one(spark, dt.date(2024, 2, 29), lambda c: F.add_months(c, -36), "date") == dt.date(2021, 2, 28)
