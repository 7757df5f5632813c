"""Column expressions for calendar month arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, make_date, month, trunc, year


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index, for use in month differences and window ranges."""
    return year(date_col) * 12 + month(date_col) - 1


def month_from_index(index: Column) -> Column:
    """Convert a `month_index` back to the first day of that month."""
    return make_date(floor(index / 12), index % 12 + 1, lit(1))
