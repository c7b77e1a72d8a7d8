"""Tests for column expressions, using examples and pure-Python references. All malformed input is synthetic."""

import json
import random
import re
import sys
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions import dates, numbers, text
from starloom.session import override_settings, create_small_dataframe

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Return a helper that asserts an expression's output for each input, with ANSI mode on and off."""

    def assert_outputs(expression, cases, data_type="string"):
        df = create_small_dataframe(
            spark, [(value,) for value in cases], f"value {data_type}"
        ).repartition(2)
        with override_settings(spark, {"spark.sql.ansi.enabled": request.param}):
            assert (
                dict(df.select("value", expression(F.col("value"))).collect()) == cases
            )

    return assert_outputs


def number_like_texts(count: int) -> list[str]:
    rng = random.Random(7)

    def make_digits() -> str:
        alphabet = rng.choice(["0123456789", "9", "09", "0", "45"])
        return "".join(
            rng.choices(alphabet, k=rng.choice([0, 1, 2, 6, 7, 10, 18, 19, 20, 41]))
        )

    def make_exponent() -> str:
        return rng.choice(
            ["", "", f"e{rng.randint(-45, 25)}", f"E+{rng.randint(0, 20)}", "e"]
        )

    return [
        rng.choice(["", "", "-", "+", " "])
        + make_digits()
        + rng.choice(["", "."])
        + make_digits()
        + make_exponent()
        for _ in range(count)
    ]


def test_clean_id_canonicalizes_numeric_ids(check):
    variants = [
        "7",
        "007",
        "+7",
        "7.0",
        "7.",
        "7.9",
        "0.7e1",
        "70E-1",
        " 7\t",
        "7\xa0",
        "7." + "9" * 60,
    ]
    check(
        numbers.clean_id,
        dict.fromkeys(variants, "7") | {"-7.9": "-7", "-0.9": "0", None: None},
    )


def test_clean_id_only_trims_non_numeric_and_out_of_range_ids(check):
    unchanged_ids = [
        "CU-29",
        "inf",
        "1e19",
        "9223372036854775808",
        "9223372036854775808.0",
        "7 7",
        "12f",
        "\x017",
    ]
    check(
        numbers.clean_id,
        {value: value for value in unchanged_ids} | {" Ab ": "Ab", " ": ""},
    )


def test_clean_id_matches_exact_arithmetic(check):
    def compute_expected(value: str) -> str:
        value = value.strip()
        fits_int64 = (
            NUMBER_PATTERN.fullmatch(value) and -(2**63) <= int(Decimal(value)) < 2**63
        )
        return str(int(Decimal(value))) if fits_int64 else value

    cases = {value: compute_expected(value) for value in number_like_texts(5000)}
    check(numbers.clean_id, cases | {cleaned: cleaned for cleaned in cases.values()})


def test_safe_numeric_returns_null_for_invalid_input(check):
    invalid_values = [
        None,
        "",
        "error_amount",
        "N/A",
        "NaN",
        "inf",
        "12,50",
        "12f",
        ".",
        "1e18",
        "5\x00",
        "0x1",
    ]
    check(
        numbers.safe_numeric,
        dict.fromkeys(invalid_values) | {"123": 123, " 456.78\n": Decimal("456.78")},
    )


def test_safe_numeric_matches_exact_arithmetic(check):
    def compute_expected(value: str) -> Decimal | None:
        if not NUMBER_PATTERN.fullmatch(value.strip()):
            return None
        rounded = Decimal(value).quantize(
            Decimal("0.000001"), ROUND_HALF_UP, Context(prec=200)
        )
        return rounded if rounded.copy_abs() < 10**18 else None

    check(
        numbers.safe_numeric,
        {value: compute_expected(value) for value in number_like_texts(5000)},
    )


def test_numeric_parsing_handles_extreme_exponents(check):
    overflows = [
        "1e99999999",
        "1e2147483647",
        "11e2147483646",
        "1e99999999999999999999",
    ]
    near_zero = ["1e-99999999", "0e99999999", "1e-99999999999999999999"]
    check(numbers.safe_numeric, dict.fromkeys(overflows) | dict.fromkeys(near_zero, 0))
    check(
        numbers.clean_id,
        {value: value for value in overflows} | dict.fromkeys(near_zero, "0"),
    )


def test_safe_quantity_truncates_and_defaults_to_zero(check):
    cases = {
        "2.7": 2,
        "-0.5": 0,
        "-3": -3,
        "two": 0,
        None: 0,
        "2147483647.9": 2**31 - 1,
        "2147483648": 0,
    }
    check(numbers.safe_quantity, cases | {"2.9999999": 3})


def test_line_total_uses_unrounded_price(check):
    cases = {
        Decimal("0.335"): Decimal("1.01"),
        Decimal("-0.335"): Decimal("-1.01"),
        Decimal(10**16): None,
    }
    check(
        lambda price: numbers.line_total(F.lit(3), price),
        cases,
        numbers.EXACT_DECIMAL_TYPE,
    )


def test_format_decimal_keeps_at_least_one_decimal_place(check):
    cases = {
        Decimal(value): value for value in ("-5.0", "-12.345", "-0.000001", "-100.0")
    }
    check(numbers.format_decimal, cases, numbers.EXACT_DECIMAL_TYPE)


def test_safe_timestamp_parses_all_supported_formats(check):
    days = [
        "2024-03-13",
        "2024/3/13",
        "03/13/2024",
        "3-13-2024",
        "13.03.2024",
        "13-3-2024",
        "13/03/2024",
    ]
    times = {
        "": (),
        " 9:5": (9, 5),
        "T09:05:07Z": (9, 5, 7),
        " 09:05:07.25-03:00": (9, 5, 7, 250_000),
    }
    cases = {
        f"{padding}{day}{time}{padding}": datetime(2024, 3, 13, *fields)
        for day in days
        for time, fields in times.items()
        for padding in ("", "\xa0\n")
    }
    check(dates.safe_timestamp, cases | {"05.03.2024": datetime(2024, 5, 3)})


def test_safe_timestamp_returns_null_for_out_of_range_or_malformed_input(check):
    out_of_range = [
        "2025-99-99",
        "2023-02-29",
        "13/13/2024",
        "0000-01-01 00:00:00",
        "2024-03-13 24:00:00",
    ]
    malformed = [
        None,
        "",
        "invalid",
        "now",
        "2024",
        "2024.03.13",
        "2024-03/13",
        "2024-03-13 09",
        "1/2/24",
    ]
    check(
        dates.safe_timestamp,
        dict.fromkeys([*out_of_range, *malformed, "2024-03-13 09:05:00.1234567"]),
    )


def test_timestamps_in_session_time_zone_gap_are_preserved(check):
    check(dates.safe_timestamp, {"2011-12-30 12:00:00": datetime(2011, 12, 30, 12)})
    months = {datetime(2011, 12, 30): "2011-12", datetime(1, 2, 3): "0001-02"}
    check(dates.year_month, months, "timestamp_ntz")


def test_date_parts_start_the_week_on_monday(check):
    cases = {
        date(2024, 1, 1): (2024, 1, 1, 1, 1, "Monday", "January"),
        date(2023, 12, 31): (2023, 4, 12, 31, 7, "Sunday", "December"),
    }
    check(lambda day: F.struct(*dates.date_parts(day).values()), cases, "date")


def test_month_start_returns_null_for_invalid_month(check):
    cases = {2: date(2024, 2, 1), 0: None, 13: None, None: None}
    check(lambda month: dates.month_start(F.lit(2024), month), cases, "int")


def test_white_space_matches_unicode_property():
    python_only_whitespace = set("\x1c\x1d\x1e\x1f")
    python_whitespace = {
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    }
    assert set(text.WHITE_SPACE) == python_whitespace - python_only_whitespace


def test_clean_text_trims_only_leading_and_trailing_whitespace(check):
    padded = f"{text.WHITE_SPACE}a  B{text.WHITE_SPACE}"
    check(
        text.clean_text,
        {padded: "a  B", " ": None, None: None, "N/A": "N/A", "Рà": "Рà"},
    )
    check(text.clean_lower, {padded: "a  b", "ΟΔΟΣ": "οδος"})
    check(text.clean_upper, {padded: "A  B", "ß": "SS", "ﬁ": "FI"})


def test_parse_flag_is_strict(check):
    false_values = ["false", "yes", " true", "1.0", "", None]
    check(
        text.parse_flag,
        dict.fromkeys(["true", "TRUE", "T", "1"], True)
        | dict.fromkeys(false_values, False),
    )


def test_normalize_name_maps_homoglyphs(check):
    cases = {
        "Анна": "анна",
        "Аннa": "анна",
        "Anna": "аппа",
        "Ivan": "иvап",
        " Ивaн ": " иван ",
        None: "",
    }
    check(text.normalize_name, cases)


def test_row_to_json_keeps_nulls_and_microseconds(spark):
    df = create_small_dataframe(
        spark, [(None, datetime(2024, 1, 2, 3, 4, 5, 6))], "a string, b timestamp_ntz"
    )
    row_json = df.select(text.row_to_json(["a", "b"])).first()[0]
    assert json.loads(row_json) == {"a": None, "b": "2024-01-02T03:04:05.000006"}
