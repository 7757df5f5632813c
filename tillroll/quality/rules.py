"""Row-level data quality checks. The load counts violations; these functions return the failing rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    localtimestamp,
    struct,
    when,
)

from tillroll.functions.parsing import is_unparseable
from tillroll.functions.text import is_all_digits, is_blank
from tillroll.operators.cleaning import clean
from tillroll.schemas import DATE, MONEY, ONLINE, TableSpec


def row_checks(table_name: str, as_of: datetime | None = None) -> dict[str, Column]:
    """Return a cleaned table's check predicates by name. Each is true for rows that fail the check."""
    match table_name:
        case "products":
            return {"nonpositive_prices": _has_nonpositive_price()}
        case "customers":
            return {
                "missing_state_code": isnull("state_code"),
                "missing_zip": isnull("zip_code"),
                "blank_zip": is_blank("zip_code"),
                "non_numeric_zip": ~is_all_digits("zip_code"),
            }
        case "stores":
            return {
                "missing_area": isnull("square_meters"),
                "invalid_area": _has_invalid_area(),
                "missing_open_date": isnull("open_date"),
                "future_open_date": _is_future("open_date", as_of),
            }
        case "exchange_rates":
            return {"nonpositive_rates": _has_nonpositive_rate()}
    return {}


def rows_with_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is null."""
    return df.filter(isnull(column))


def nonpositive_prices(products: DataFrame) -> DataFrame:
    """Return products whose cost or price is zero or negative. A null amount alone is not a violation."""
    return products.filter(_has_nonpositive_price())


def non_numeric_zips(customers: DataFrame) -> DataFrame:
    """Return non-null, non-numeric postal codes with their country, since they are valid in some countries."""
    return customers.filter(~is_all_digits("zip_code")).select("zip_code", "country")


def missing_and_blank_counts(df: DataFrame, column: str) -> DataFrame:
    """Return one row with separate counts of a string column's null and blank (empty or whitespace) values."""
    return df.agg(
        count_if(isnull(column)).alias("missing_count"),
        count_if(is_blank(column)).alias("blank_count"),
    )


def invalid_store_area(stores: DataFrame) -> DataFrame:
    """Return physical stores whose floor area is zero or negative. Stores with a null state count as physical."""
    return stores.filter(_has_invalid_area())


def future_dated_rows(
    df: DataFrame, column: str, as_of: datetime | None = None
) -> DataFrame:
    """Return rows whose date starts at or after `as_of` (default: now). A day already in progress is excluded."""
    return df.filter(_is_future(column, as_of))


def suspicious_stores(stores: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return one row per store and `finding`: a missing or invalid area, or a missing or future opening date."""
    findings = [
        when(check, name) for name, check in row_checks("stores", as_of).items()
    ]
    return stores.withColumn("finding", explode(array_compact(array(*findings))))


def nonpositive_rates(rates: DataFrame) -> DataFrame:
    """Return exchange rates that are zero or negative."""
    return rates.filter(_has_nonpositive_rate())


def unreadable_values(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return an export's unparseable date and money strings, with their counts and a `fails_load` flag."""
    columns = spec.columns_of(DATE, MONEY)
    cleaned_df = clean(raw_df.withColumn("text", struct(*columns)), spec)
    unparseable_df = cleaned_df.select(
        *(
            when(is_unparseable(f"text.{name}", col(name)), col(f"text.{name}")).alias(
                name
            )
            for name in columns
        )
    )
    return (
        unparseable_df.unpivot([], columns, "column_name", "raw_text")
        .dropna()
        .groupBy("column_name", "raw_text")
        .agg(count("*").alias("n"), lit(spec.strict).alias("fails_load"))
    )


def _has_nonpositive_price() -> Column:
    return (col("unit_cost_usd") <= 0) | (col("unit_price_usd") <= 0)


def _has_invalid_area() -> Column:
    return (col("square_meters") <= 0) & ~col("state").eqNullSafe(ONLINE)


def _has_nonpositive_rate() -> Column:
    return col("exchange") <= 0


def _is_future(date_column: str, as_of: datetime | None) -> Column:
    cutoff = (
        localtimestamp()
        if as_of is None
        else lit(as_of.isoformat()).cast("timestamp_ntz")
    )
    return col(date_column).cast("timestamp_ntz") >= cutoff
