"""Edge-case tests for column expressions. All malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from sanimart.functions import parsing
from sanimart.functions.numbers import correlation, mean_to_cents, slope
from sanimart.functions.text import parse_authorisation_number
from tests.support import create_df


def assert_parses_to(spark, expression, expected: dict) -> None:
    raw_df = create_df(spark, "raw string", [(text,) for text in expected])
    assert dict(raw_df.select("raw", expression).collect()) == expected


def test_parses_integers(spark):
    invalid_cases = dict.fromkeys(
        ["32768", "+7", "7.0", "7\n", "\t7", "٧", "", "-", None]
    )
    valid_cases = {" 007 ": 7, "-0": 0, "-32768": -32768}
    assert_parses_to(
        spark,
        parsing.normalize_integer("raw").try_cast("smallint"),
        valid_cases | invalid_cases,
    )


def test_decimal_commas_round_half_away_from_zero(spark):
    invalid_cases = dict.fromkeys(
        ["1.5", "12.34,5", ",5", "5,", "1e3", "9999999999,995"]
    )
    valid_cases = {
        "1.234,565": Decimal("1234.57"),
        "-0,005": Decimal("-0.01"),
        "1.005": Decimal(1005),
        "0" + ".000" * 5000: Decimal(0),
    }
    decimal_expr = parsing.round_and_cast(
        parsing.normalize_decimal_comma("raw"), "decimal(12,2)"
    )
    assert_parses_to(spark, decimal_expr, valid_cases | invalid_cases)


def test_decimals_are_rounded_when_cast_to_int(spark):
    int_expr = parsing.round_and_cast(parsing.normalize_decimal_comma("raw"), "int")
    assert_parses_to(spark, int_expr, {"7,49": 7, "7,5": 8, "2.147.483.647,5": None})


def test_date_parsing_requires_valid_date_and_exact_format(spark):
    leap_day = date(2024, 2, 29)
    invalid_compact = dict.fromkeys(["20230229", "2024-02-29", "2024229", "00000101"])
    invalid_iso = dict.fromkeys(["2024-2-29", "2024-02-29 10:00", "20240229", "2024"])
    assert_parses_to(
        spark,
        parsing.parse_compact_date("raw"),
        invalid_compact | {" 20240229": leap_day},
    )
    assert_parses_to(
        spark, parsing.parse_iso_date("raw"), invalid_iso | {"2024-02-29": leap_day}
    )
    assert_parses_to(
        spark, parsing.period_start("raw"), {"2024": date(2024, 1, 1), "2024-02": None}
    )


def test_authorisation_numbers_have_thirteen_digits(spark):
    invalid_cases = dict.fromkeys(
        ["0" * 13, "1" * 12, "1" * 14, "+" + "1" * 12, "1" * 12 + "\n"]
    )
    assert_parses_to(
        spark,
        parse_authorisation_number("raw"),
        invalid_cases | {" 0000000000042 ": 42},
    )


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("199.99", 40_000, "0.00"),
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("1", 0, None),
    ],
)
def test_mean_avoids_double_rounding(spark, total, count, mean):
    actual = (
        spark.range(1).select(mean_to_cents(lit(Decimal(total)), lit(count))).first()[0]
    )
    assert actual == (mean and Decimal(mean))


def test_correlation_and_slope_are_null_for_zero_variance(spark):
    df = spark.range(1000, numPartitions=7).withColumn("flat", lit(0.1))
    constant, increasing = col("flat"), col("id")
    stats_df = df.agg(
        correlation(constant, increasing),
        slope(increasing, constant),
        slope(3 * increasing, increasing),
    )
    assert stats_df.first() == (None, None, pytest.approx(3))
