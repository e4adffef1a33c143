"""Tests for column expressions, focused on edge cases where Spark's built-ins behave differently."""

import math
import random

import pytest
from pyspark.sql import functions as F
from halfstar.functions.numbers import power_of_two_floor, rmse, standard_error
from halfstar.functions.ratings import clamp, is_in_rating_range, rating_label, utc_year
from halfstar.functions.text import ID_PATTERN, parse_number, split_fixed
from halfstar.operators.frames import create_small_df
from halfstar.operators.profiles import scale_min_support


def evaluate_expression(spark, data_type, values, expression):
    return [
        row[0]
        for row in create_small_df(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_year_is_extracted_in_utc(spark):
    timestamps = [-1, 0, 946_684_799, 946_684_800, -9_999_999_999, None]
    assert evaluate_expression(spark, "BIGINT", timestamps, utc_year("x")) == [
        1969,
        1970,
        1999,
        2000,
        1653,
        None,
    ]


def test_clamp_preserves_null(spark):
    assert evaluate_expression(
        spark, "DOUBLE", [-1.0, 0.5, 5.0, 5.1, None], clamp("x")
    ) == [0.5, 0.5, 5.0, 5.0, None]


def test_nan_and_infinity_are_outside_rating_range(spark):
    values = [0.5, 5.0, 0.49, math.nan, math.inf]
    assert evaluate_expression(spark, "DOUBLE", values, is_in_rating_range("x")) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_rating_label_uses_shortest_decimal_representation(spark):
    rng = random.Random(1)
    values = [
        0.5,
        4.0,
        3.25,
        *(round(rng.uniform(0.5, 5), rng.randint(1, 17)) for _ in range(5000)),
    ]
    assert evaluate_expression(spark, "DOUBLE", values, rating_label("x")) == [
        repr(v).removesuffix(".0") for v in values
    ]


def test_split_fixed_pads_missing_fields_and_keeps_remainder(spark):
    fields = evaluate_expression(
        spark,
        "STRING",
        ["3::Short", "4::X::Y::Z", "", "a:::b"],
        split_fixed(F.col("x"), "::", 3),
    )
    assert fields == [
        ["3", "Short", ""],
        ["4", "X", "Y::Z"],
        ["", "", ""],
        ["a", ":b", ""],
    ]


def test_id_parsing_accepts_only_ascii_integers_within_64_bits(spark):
    raw_ids = [
        " -7 ",
        "+" + "0" * 30 + "7",
        str(2**63 - 1),
        str(2**63),
        "7.0",
        "1e3",
        "٧",
        "7\n",
        "\t7",
        "",
        None,
    ]
    parsed_ids = evaluate_expression(
        spark, "STRING", raw_ids, parse_number(F.col("x"), ID_PATTERN, "long")
    )
    assert parsed_ids == [-7, 7, 2**63 - 1, *[None] * 8]


def test_power_of_two_floor_is_exact(spark):
    counts = [1, 2, 3, 8, 2**53 - 1, 2**53]
    assert evaluate_expression(spark, "BIGINT", counts, power_of_two_floor("x")) == [
        1,
        2,
        2,
        8,
        2**52,
        2**53,
    ]


@pytest.mark.parametrize(
    "rows, expected",
    [([(1.0, 2.0), (5.0, 4.0)], 1.0), ([(1.0, 2.0), (5.0, None)], None), ([], None)],
)
def test_rmse_is_null_if_any_prediction_is_null(spark, rows, expected):
    assert (
        create_small_df(spark, rows, "rating DOUBLE, prediction DOUBLE")
        .select(rmse())
        .first()[0]
        == expected
    )


def test_standard_error_is_null_for_single_value(spark):
    assert evaluate_expression(spark, "DOUBLE", [4.0], standard_error("x")) == [None]
    assert evaluate_expression(spark, "DOUBLE", [2.0, 4.0], standard_error("x")) == [
        pytest.approx(1.0)
    ]


@pytest.mark.parametrize(
    "n_ratings, expected",
    [(0, 1), (720, 2), (721, 3), (9_000_000, 25_000), (10**12, 25_000)],
)
def test_min_support_scales_down_only_for_small_datasets(n_ratings, expected):
    assert scale_min_support(25_000, n_ratings) == expected
