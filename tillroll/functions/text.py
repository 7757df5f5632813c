"""Predicates and normalization for free text. Whitespace and digit matching is Unicode-aware."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, nullif, regexp_replace


def is_blank(column: str) -> Column:
    """Check whether the text is empty or only whitespace. Returns null for null input."""
    return col(column).rlike(r"(?U)\A\s*\z")


def is_all_digits(column: str) -> Column:
    """Check whether the untrimmed text consists entirely of decimal digits. Returns null for null input."""
    return col(column).rlike(r"\A\p{Nd}+\z")


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including the tabs and line breaks that Spark's `trim` leaves."""
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def normalize_for_matching(column: str) -> Column:
    """Lowercase the text and remove all whitespace. Returns null if the result is empty."""
    return nullif(lower(regexp_replace(column, r"(?U)\s+", "")), lit(""))
