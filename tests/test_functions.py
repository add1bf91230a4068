"""Tests for column expressions, checked against pure-Python reference implementations."""

import math
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from snapledger.functions.answers import mask_api_key
from snapledger.functions.dates import parse_date, utc_date
from snapledger.functions.numbers import (
    fits_money,
    line_total,
    parse_double,
    parse_int,
    to_money,
)
from snapledger.functions.text import (
    format_template,
    fold_label,
    is_too_long,
    parse_flag,
)
from tests.support import collect_dicts, create_dataframe, session_settings


def apply_column_function(
    spark, function, values: list, data_type: str = "string"
) -> list:
    df = create_dataframe(spark, [(value,) for value in values], f"value {data_type}")
    return [
        row["out"]
        for row in collect_dicts(df.select(function(col("value")).alias("out")))
    ]


def assert_function_outputs(
    spark, function, cases: dict, data_type: str = "string"
) -> None:
    assert (
        dict(zip(cases, apply_column_function(spark, function, list(cases), data_type)))
        == cases
    )


def try_parse_date(text: str) -> date | None:
    iso_match = re.fullmatch(
        r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)", text, re.ASCII
    )
    us_match = re.fullmatch(
        r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})", text, re.ASCII
    )
    if not (match := iso_match or us_match):
        return None
    try:
        return date(**{part: int(digits) for part, digits in match.groupdict().items()})
    except ValueError:
        return None


def cents(amount: float) -> Decimal | None:
    if not math.isfinite(amount) or abs(amount) > 1e9:
        return None
    rounded = Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**8 else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_matches_python_on_single_character_edits(spark, ansi):
    seeds = [
        "2024-02-29",
        "0001-01-01",
        "1582-10-10",
        "2025-12-31",
        "8/2/2025",
        "02/28/0001",
    ]
    texts = [
        seed[:position] + replacement + seed[position + num_deleted :]
        for seed in seeds
        for position, num_deleted, replacement in product(
            range(11), (0, 1), ["", *"0139-/+ T\t\n\x00é٢*"]
        )
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_function_outputs(
            spark,
            parse_date,
            {text: try_parse_date(text) for text in texts} | {None: None},
        )


def test_parse_date_uses_first_format_that_yields_valid_date(spark):
    cases = {
        "2/8/2025": date(2025, 8, 2),
        "8/23/2025": date(2025, 8, 23),
        "02.08.2025": date(2025, 8, 2),
        "2.8.2025": None,
        "2025-08-02": None,
    }
    assert_function_outputs(
        spark,
        lambda text: parse_date(text, ["d/M/yyyy", "M/d/yyyy", "dd.MM.yyyy"]),
        cases,
    )


@pytest.mark.parametrize(
    "date_format", ["yy-MM-dd", "yyyy-MM", "MMM d yyyy", "d/d/yyyy", ""]
)
def test_parse_date_rejects_unsupported_formats(spark, date_format):
    with pytest.raises(ValueError, match="unsupported date format"):
        parse_date(col("text"), [date_format])


def test_utc_date_ignores_session_time_zone(spark):
    cases = {
        datetime(2025, 4, 1, 23, 59, 59, 999_999, UTC): date(2025, 4, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC): date(1969, 12, 31),
    }
    assert_function_outputs(spark, utc_date, cases, "timestamp")


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats() | st.integers(-(10**11), 10**11).map(lambda n: n / 1000),
        min_size=50,
    )
)
def test_to_money_rounds_shortest_decimal_repr_half_away_from_zero(spark, amounts):
    amounts = [*amounts, 1.005, -0.125, 99999999.994, 99999999.995, -99999999.995]
    expected = [cents(amount) for amount in amounts]
    assert apply_column_function(spark, to_money, amounts, "double") == expected
    assert apply_column_function(spark, fits_money, amounts, "double") == [
        value is not None for value in expected
    ]


@pytest.mark.parametrize(
    ("price", "quantity", "total"),
    [
        (0.125, 1, 0.13),
        (0.125, -1, -0.13),
        (1.115, 3, 3.34),
        (1.005, 1, 1.01),
        (None, 2, None),
    ],
)
def test_line_total_multiplies_doubles_before_rounding(spark, price, quantity, total):
    assert_function_outputs(
        spark, lambda value: line_total(value, lit(quantity)), {price: total}, "double"
    )


def test_parse_int_accepts_only_signed_32_bit_integers(spark):
    invalid_values = [
        "2147483648",
        "2.5",
        "1e1",
        "",
        "+",
        "\t1",
        "1\n",
        "two",
        "٢",
        None,
    ]
    cases = {"+03": 3, "-2147483648": -(2**31), "0" * 30 + "7": 7} | dict.fromkeys(
        invalid_values
    )
    assert_function_outputs(spark, parse_int, cases)


def test_parse_double_accepts_exponents_but_not_type_suffixes(spark):
    invalid_values = ["1d", "0x1p3", "NaN", "Infinity", "1,5", ".", "e5", None]
    assert_function_outputs(
        spark,
        parse_double,
        {"1.0E8": 1e8, "-.5": -0.5, "3.": 3} | dict.fromkeys(invalid_values),
    )


def test_parse_flag_is_true_only_for_literal_true(spark):
    false_values = ["yes", "1", "t", "", "true\n", "false", None]
    assert_function_outputs(
        spark,
        parse_flag,
        {"true": True, " TRUE ": True} | dict.fromkeys(false_values, False),
    )


def test_is_too_long_counts_code_points_after_trimming_spaces(spark):
    cases = {
        "abc": False,
        "abcd": True,
        "🎈🎈🎈": False,
        "  abc  ": False,
        "abc\t": True,
    }
    assert_function_outputs(spark, lambda text: is_too_long(text, 3), cases)


def test_fold_label_normalizes_case_and_whitespace_but_preserves_accents(spark):
    cases = {
        " Home\xa0\t &\r\nGarden ": "home & garden",
        "CAFÉ": "café",
        "ЧАЙ": "чай",
        "\t": "",
    }
    assert_function_outputs(spark, fold_label, cases)


def test_format_template_propagates_nulls(spark):
    assert_function_outputs(
        spark,
        lambda name: format_template("Hi {who}!", who=name),
        {"{x}": "Hi {x}!", None: None},
    )


def test_mask_api_key_masks_only_key_parameter(spark):
    # These API keys are dummy test values.
    cases = {
        "/a?key=made-up&page=2": "/a?key=***&page=2",
        "at /a?p=1&key=one and /b?key=two": "at /a?p=1&key=*** and /b?key=***",
        "/a?monkey=1": "/a?monkey=1",
        None: None,
    }
    assert_function_outputs(spark, mask_api_key, cases)
