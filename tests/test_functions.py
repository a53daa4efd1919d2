import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from joulebook.functions import aggregates, numbers, text
from joulebook.sources.tables import create_small_df


def apply_column_function(spark, function, values, data_type="string"):
    df = create_small_df(spark, enumerate(values), f"place int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("place", function(col("value"))).collect())
    ]


def check(spark, function, cases, data_type="string"):
    assert apply_column_function(spark, function, cases, data_type) == list(
        cases.values()
    )


def test_as_number_parses_padding_signs_and_exponents(spark):
    check(
        spark,
        text.as_number,
        {" 1.5 ": 1.5, "-2": -2.0, "+.5": 0.5, "5.": 5.0, "1E3": 1000.0, "007": 7.0},
    )


def test_as_number_returns_null_for_invalid_input(spark):
    invalid_values = [
        None,
        "",
        " ",
        ".",
        "Not Available",
        "NaN",
        "Infinity",
        "1e999",
        "1,240.5",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "٣",
    ]
    check(spark, text.as_number, dict.fromkeys(invalid_values))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789+-.eE d", max_size=6), min_size=60, max_size=60))
def test_numeric_parsing_matches_python(spark, texts):
    def parse_finite_float(value):
        try:
            number = float(value)
        except ValueError:
            return None
        return number if math.isfinite(number) else None

    assert apply_column_function(spark, text.as_number, texts) == [
        parse_finite_float(value) for value in texts
    ]
    assert apply_column_function(spark, text.as_integer, texts) == [
        int(v) if re.fullmatch(r" *[+-]?\d+ *", v) else None for v in texts
    ]


def test_as_integer_returns_null_for_overflow_or_non_integer_input(spark):
    check(
        spark,
        text.as_integer,
        {
            "2147483647": 2**31 - 1,
            "2147483648": None,
            "1.0": None,
            "1e2": None,
            " +3 ": 3,
        },
    )
    check(
        spark,
        lambda value: text.as_integer(value, "bigint"),
        {"2147483648": 2**31, "9" * 19: None},
    )


def test_leading_year_parses_first_four_characters(spark):
    check(
        spark,
        text.leading_year,
        {"2017-12-31T00:00:00.000": 2017, "12/31/2017": None, "17": 17, None: None},
    )


def test_title_case_follows_unicode_word_boundaries(spark):
    cases = {
        "OSTREY IS": "Ostrey Is",
        "ulvery-brask": "Ulvery-Brask",
        "PEDLAR'S WEND": "Pedlar's Wend",
        " évrane  bAY ": " Évrane  Bay ",
        None: None,
    }
    check(spark, text.title_case, cases)


def test_only_exact_sentinel_and_null_count_as_missing(spark):
    check(
        spark,
        text.is_reported,
        {
            "L1": True,
            "": True,
            "not available": True,
            "Not Available": False,
            None: False,
        },
    )


def test_bucketize_upper_bounds_are_inclusive(spark):
    cases = {53900.0: 1, 53901.0: 2, 80000.0: 2, 135575.0: 3, 135576.0: 4, None: None}
    check(
        spark,
        lambda area: numbers.bucketize(area, [53900, 80000, 135575]),
        cases,
        "double",
    )


def test_percent_text_rounds_half_to_even_and_avoids_negative_zero(spark):
    cases = {
        -0.464: "-46.4%",
        0.0025: "0.2%",
        0.0075: "0.8%",
        -0.0001: "0.0%",
        -0.0: "0.0%",
        None: None,
    }
    check(spark, numbers.percent_text, cases, "double")


def test_level_index_follows_given_order(spark):
    check(
        spark,
        lambda label: numbers.level_index(label, ["z", 'a"\\']),
        {'a"\\': 2, "z": 1, "other": None, None: None},
    )


def test_nullable_mean_propagates_nulls_unless_skipped(spark):
    df = create_small_df(spark, [(1.0,), (3.0,), (None,)], "x double")
    assert tuple(
        df.select(
            aggregates.nullable_mean("x"), aggregates.nullable_mean("x", True)
        ).first()
    ) == (None, 2.0)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(0.1, float(y)) for y in range(30)], None),
        ([(1.0, 2.0)], None),
        ([(5.0, 1.0), (5.0, 2.0), (6.0, None)], None),
        ([(1.0, -3.0), (2.0, -6.0), (4.0, -12.0), (None, 9.0)], pytest.approx(-1)),
    ],
)
def test_correlation_is_null_when_either_column_is_constant(spark, pairs, expected):
    df = create_small_df(spark, pairs, "x double, y double")
    assert df.select(aggregates.correlation(col("x"), col("y"))).first()[0] == expected
