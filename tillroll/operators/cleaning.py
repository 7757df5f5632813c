"""Convert raw exports to typed tables. Cleaning never shuffles, drops or adds rows, and never imputes values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, datediff, isnan, when

from tillroll.functions.parsing import fail_if_unparseable, parse_date, read_money
from tillroll.operators.calendar import look_up_dates
from tillroll.operators.frames import quoted
from tillroll.schemas import DATE, KEY_RENAMES, MONEY, SALES, TableSpec

# Audit columns: comma-separated names of a row's fields that held a null token, or a date in a fallback format.
NULLED, RESPELLED = "_nulled", "_respelled"


def standardize_columns(
    df: DataFrame, renames: Mapping[str, str] = KEY_RENAMES
) -> DataFrame:
    """Trim and lowercase column names, replace spaces with `_`, then apply `renames`."""
    names = (name.strip().lower().replace(" ", "_") for name in df.columns)
    return df.toDF(*(renames.get(name, name) for name in names))


def parse_dates_strict(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str] | None = None
) -> DataFrame:
    """Parse string columns as dates. Missing values become null; unparseable values fail the job."""
    return df.withColumns(
        {name: fail_if_unparseable(name, parse_date(name, formats)) for name in columns}
    )


def parse_dates_lenient(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str] | None = None
) -> DataFrame:
    """Parse string columns as dates. Missing and unparseable values both become null."""
    return df.withColumns({name: parse_date(name, formats) for name in columns})


def parse_money(
    df: DataFrame, columns: Sequence[str], strict: bool = True
) -> DataFrame:
    """Parse strings such as `$1,299.50` as decimals. Unparseable values fail the job if `strict`."""
    amounts = {name: read_money(name) for name in columns}
    if strict:
        amounts = {
            name: fail_if_unparseable(name, amount) for name, amount in amounts.items()
        }
    return df.withColumns(amounts)


def nan_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as a value greater than all others rather than as missing."""
    return df.withColumns({name: when(~isnan(name), col(name)) for name in columns})


def tokens_to_null(
    df: DataFrame, null_tokens: Sequence[str], audited_cols: Sequence[str]
) -> DataFrame:
    """Replace exact matches of `null_tokens` with null. `NULLED` lists which of `audited_cols` were affected."""
    is_null_token = {
        name: col(quoted(name)).isin(list(null_tokens)) for name in df.columns
    }
    cleaned_cols = (
        when(~is_null_token[name], col(quoted(name))).alias(name) for name in df.columns
    )
    return df.select(
        *cleaned_cols,
        _matching_condition_names(
            {name: is_null_token[name] for name in audited_cols}
        ).alias(NULLED),
    )


def add_delivery_time(sales: DataFrame) -> DataFrame:
    """Add `delivery_time`, the days from order to delivery. It may be negative, and is null if either date is null."""
    return sales.withColumn("delivery_time", datediff("delivery_date", "order_date"))


def add_delivered_flag(sales: DataFrame) -> DataFrame:
    """Add a `delivered` flag indicating whether the line has a delivery date."""
    return sales.withColumn("delivered", col("delivery_date").isNotNull())


def clean(
    raw_df: DataFrame,
    spec: TableSpec,
    strict: bool = False,
    date_formats: Sequence[str] = (),
    audit: bool = False,
) -> DataFrame:
    """Convert a batch or streaming export to its warehouse types. Other columns pass through.

    Dates that match neither default format fall back to `date_formats`, in order. Unparseable values become
    null. With `strict`, they fail the job instead in the tables that revenue depends on. The error is raised by
    the first action that reads the value, usually the write, so validation needs no extra pass.
    With `audit`, the `RESPELLED` column lists the date fields that only `date_formats` could parse.
    """
    strict = strict and spec.strict
    df, dates = raw_df, {name: parse_date(name) for name in spec.columns_of(DATE)}
    if spec is SALES:
        df, dates = look_up_dates(raw_df, list(dates))
    output_cols = list(raw_df.columns)
    used_fallback = {}
    if date_formats:
        fallback_dates = {name: parse_date(name, date_formats) for name in dates}
        used_fallback = {
            name: when(parsed.isNull(), fallback_dates[name].isNotNull())
            for name, parsed in dates.items()
        }
        dates = {
            name: coalesce(parsed, fallback_dates[name])
            for name, parsed in dates.items()
        }
    if audit:
        df = df.withColumn(RESPELLED, _matching_condition_names(used_fallback))
        output_cols = [*output_cols, RESPELLED]
    if strict:
        dates = {
            name: fail_if_unparseable(name, parsed) for name, parsed in dates.items()
        }
    if dates:
        df = df.withColumns(dates).select(*map(quoted, output_cols))
    if money_cols := spec.columns_of(MONEY):
        df = parse_money(df, money_cols, strict)
    if double_cols := spec.columns_of("double"):
        df = nan_to_null(df, double_cols)
    return add_delivered_flag(add_delivery_time(df)) if spec is SALES else df


def _matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
