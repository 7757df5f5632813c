"""Parse dates, monetary amounts and integers from exported text.

Text is *missing* when it is null, empty or all spaces, and *unparseable* when it is present but is not
a valid value of the target type. Every parser returns null for both; `is_unparseable` distinguishes them.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    regexp_replace,
    rlike,
    translate,
    trim,
    try_to_date,
    when,
)

from tillroll.schemas import DATE, MONEY

_MONTH_FIRST_PATTERN = r"(\d\d?)/(\d\d?)/(?!0000)(\d{4})"
_ISO_DATE_PATTERN = r"(?!0000)(\d{4})-(\d\d)-(\d\d)"
# Normalizes both formats to year-month-day. Any other text matches the last branch, which captures no
# groups and so becomes "--". One regex pass and a cast are much cheaper than trying each format in turn.
_DATE_OR_ANY_TEXT_PATTERN = (
    rf"(?s)\A *(?:{_MONTH_FIRST_PATTERN}|{_ISO_DATE_PATTERN}) *\z|\A.+"
)
_YEAR_MONTH_DAY_REPLACEMENT = "$3$4-$1$5-$2$6"

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++) *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"


def parse_date(text: Column | str, formats: Sequence[str] | None = None) -> Column:
    """Parse a date using the first matching pattern in `formats`, or `M/d/yyyy` and `yyyy-MM-dd` by default."""
    if formats:
        return coalesce(*(try_to_date(trim(text), pattern) for pattern in formats))
    return regexp_replace(
        text, _DATE_OR_ANY_TEXT_PATTERN, _YEAR_MONTH_DAY_REPLACEMENT
    ).try_cast(DATE)


def read_money(text: Column | str) -> Column:
    """Parse an amount such as `$1,299.50`, rounding half away from zero to the nearest cent."""
    numeric_text = translate(text, "$,", "")
    return when(numeric_text.rlike(_DECIMAL_PATTERN), numeric_text).try_cast(MONEY)


def parse_integer(text: Column | str, data_type: str) -> Column:
    """Parse an integer written in ASCII digits. Return null if it is invalid or overflows `data_type`."""
    return when(rlike(text, lit(_INTEGER_PATTERN)), trim(text)).try_cast(data_type)


def parse_as(text: Column, data_type: str) -> Column:
    """Parse `text` with the parser for `data_type`."""
    if data_type == DATE:
        return parse_date(text)
    if data_type == MONEY:
        return read_money(text)
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    return text.try_cast(data_type)


def is_present(text: Column | str) -> Column:
    """Check whether `text` contains anything other than spaces. Never returns null."""
    return coalesce(trim(text) != "", lit(False))


def is_unparseable(text: Column | str, parsed: Column) -> Column:
    """Check whether `text` is present but its `parsed` value is null. Never returns null."""
    return is_present(text) & parsed.isNull()


def fail_if_unparseable(column: str, parsed: Column) -> Column:
    """Return the `parsed` value of `column`, failing the job on the first unparseable value."""
    parse_error = raise_error(format_string(f"Unreadable {column}: '%s'", col(column)))
    return coalesce(parsed, when(is_present(column), parse_error))
