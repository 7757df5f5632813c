"""Test column expressions against explicit cases and Python reference implementations. Malformed inputs are synthetic."""

import math
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.support import rows
from tillroll.functions.money import rounded_ratio
from tillroll.functions.parsing import (
    is_unparseable,
    parse_date,
    parse_integer,
    read_money,
)
from tillroll.functions.text import is_all_digits, is_blank, normalize_for_matching
from tillroll.operators.calendar import look_up_dates


def make_text_df(spark, texts):
    return spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))


def assert_maps(spark, expression, expected):
    assert (
        dict(rows(make_text_df(spark, expected).select("text", expression))) == expected
    )


def reference_parse_date(text):
    month_first = re.fullmatch(
        r" *(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4}) *", text, re.ASCII
    )
    year_first = re.fullmatch(
        r" *(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d) *", text, re.ASCII
    )
    if not (match := month_first or year_first):
        return None
    try:
        return date(**{part: int(digits) for part, digits in match.groupdict().items()})
    except ValueError:
        return None


@pytest.fixture(scope="module")
def near_dates():
    parts = ["", "0", "1", "02", "002", "12", "13", "29", "31", "+1", "1 ", "1T", "١"]
    years = [
        "0000",
        "0001",
        "1582",
        "1900",
        "2020",
        "2021",
        "9999",
        "20",
        "02020",
        "-2020",
        "",
    ]
    templates = [
        "{m}/{d}/{y}",
        "{y}-{m}-{d}",
        " {m}/{d}/{y}  ",
        "{m}/{d}/{y}\n",
        "\t{y}-{m}-{d}",
        "{y}-{m}-{d} 10:00",
    ]
    texts = {
        template.format(m=m, d=d, y=y)
        for template, m, d, y in product(templates, parts, parts, years)
    }
    return {text: reference_parse_date(text) for text in texts} | {None: None}


def test_parse_date_accepts_only_valid_dates_in_default_formats(spark, near_dates):
    assert_maps(spark, parse_date("text"), near_dates)


def test_date_lookup_matches_parsing(spark, near_dates):
    joined_df, date_columns = look_up_dates(make_text_df(spark, near_dates), ["text"])
    actual = rows(joined_df.select("text", date_columns["text"]))
    assert len(actual) == len(near_dates)
    assert dict(actual) == near_dates


def test_parse_date_supports_custom_formats(spark):
    expected = {
        " 5.1.2020": date(2020, 1, 5),
        "20200106": date(2020, 1, 6),
        "1/5/2020": None,
    }
    assert_maps(spark, parse_date("text", ["d.M.yyyy", "yyyyMMdd"]), expected)


def test_read_money_parses_to_nearest_cent(spark):
    valid_cases = {
        "$1,299.50 ": "1299.50",
        "-$4.50": "-4.50",
        "$-12.00": "-12",
        " $ 25.50": "25.5",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "+.5": "0.5",
        "9,999,999,999.99": "9999999999.99",
    }
    invalid_inputs = [
        "abc",
        "$",
        "1e3",
        "1 000",
        "NaN",
        "--1",
        "1.2.3",
        "10000000000",
        "5\t",
        "",
        None,
    ]
    expected = {
        text: Decimal(amount) for text, amount in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert_maps(spark, read_money("text"), expected)


def test_parse_integer_accepts_only_in_range_ascii_integers(spark):
    invalid_inputs = ["2147483648", "1.0", "1e2", "١", "7\t", "1 2", "-", " "]
    expected = {" 007 ": 7, "+3": 3, "-2147483648": -(2**31)} | dict.fromkeys(
        invalid_inputs
    )
    assert_maps(spark, parse_integer("text", "int"), expected)


def test_is_unparseable_ignores_missing_values(spark):
    expected = {
        None: False,
        "": False,
        "  ": False,
        "1/5/2020": False,
        "\t": True,
        "2/30/2020": True,
    }
    assert_maps(spark, is_unparseable("text", parse_date("text")), expected)


def test_text_functions_handle_unicode(spark):
    assert_maps(
        spark, is_blank("text"), {"": True, "\t\xa0 \n": True, " a": False, None: None}
    )
    assert_maps(
        spark,
        is_all_digits("text"),
        {"01234": True, "١٢": True, "12²": False, "12\n": False, "": False},
    )
    assert_maps(
        spark, normalize_for_matching("text"), {" Zoë\xa0LEE ": "zoëlee", " \t": None}
    )


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    def reference_ratio(numerator, denominator):
        if denominator == 0:
            return None
        hundredths = Fraction(100 * numerator, denominator)
        return (
            math.floor(abs(hundredths) + Fraction(1, 2))
            * (1 if hundredths > 0 else -1)
            / 100
        )

    pairs = list(
        product(
            [*range(-410, 411), 1_004_999_999_999_999_999],
            [-200, -8, 0, 3, 200, 10**18],
        )
    )
    pairs = [(num, denom) for num, denom in pairs if num < 1000 or denom == 10**18]
    pairs_df = spark.createDataFrame(
        pa.table(dict(zip(["top", "bottom"], zip(*pairs, strict=True), strict=True)))
    )
    ratios = rows(pairs_df.select("top", "bottom", rounded_ratio("top", col("bottom"))))
    assert ratios == [(num, denom, reference_ratio(num, denom)) for num, denom in pairs]
