"""Query entry points for profiling and audits. Each takes a session and an export directory, `source`.

Queries on cleaned data also accept a warehouse directory as `source`.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.concurrency import run_concurrently
from tillroll.operators import duplicates
from tillroll.operators.frames import stack_labelled
from tillroll.quality import files, integrity, rules, sketches
from tillroll.schemas import SALES, TABLES
from tillroll.sources.exports import read_branch_files, read_export, read_exports
from tillroll.sources.warehouse import open_star

# Reference time for auditing the year-end exports. A fixed timestamp keeps the results reproducible.
YEAR_END_AUDIT = datetime(2025, 1, 1, 12)

_GROUPED_LABELS = {
    "sales": ["currency_code"],
    "products": ["product_name", "category"],
    "customers": ["gender", "country"],
    "stores": ["country", "state"],
    "exchange_rates": ["currency"],
}


def approx_numeric_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate quartiles for every numeric sales column."""
    return sketches.approx_numeric_summary(read_export(spark, source, "sales"))


def approx_column_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of each exported column to identify keys and categorical columns."""
    return _report_per_table(
        read_exports(spark, source), sketches.approx_column_cardinality
    )


def duplicate_key_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows with duplicate keys in each table, excluding each key's first occurrence."""
    tables = open_star(spark, source).tables()
    counts = {
        name: duplicates.duplicate_key_count(df, TABLES[name].key)
        for name, df in tables.items()
    }
    return stack_labelled("table_name", counts)


def duplicate_row_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the exact duplicate rows in each table.

    Exact duplicates share a key, so only rows with duplicate keys are compared in full.
    """
    tables = open_star(spark, source).tables()
    tasks = {
        name: partial(duplicates.duplicate_key_rows, df, TABLES[name].key)
        for name, df in tables.items()
    }
    return _report_per_table(run_concurrently(tasks), duplicates.duplicate_row_count)


def duplicate_sales_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return order lines that occur more than once. A single version means they are exact duplicates."""
    return duplicates.repeated_keys(
        open_star(spark, source).sales.select(*SALES.columns), SALES.key
    )


def duplicate_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return exact duplicate customer rows, excluding the first occurrence of each."""
    return duplicates.duplicate_rows(open_star(spark, source).customers)


def duplicate_key_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return all customer rows with a duplicate key so that their versions can be compared."""
    return duplicates.duplicate_key_rows(
        open_star(spark, source).customers, ["customer_key"]
    )


def rows_with_null(spark: SparkSession, source: str) -> DataFrame:
    """Return customers with a null state code."""
    return rules.rows_with_null(open_star(spark, source).customers, "state_code")


def nonpositive_prices(spark: SparkSession, source: str) -> DataFrame:
    """Return products whose cost or price is zero or negative."""
    return rules.nonpositive_prices(open_star(spark, source).products)


def non_numeric_zips(spark: SparkSession, source: str) -> DataFrame:
    """Return non-numeric postal codes with their country."""
    return rules.non_numeric_zips(open_star(spark, source).customers)


def missing_and_blank_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count null and blank postal codes separately."""
    return rules.missing_and_blank_counts(
        open_star(spark, source).customers, "zip_code"
    )


def future_dated_rows(
    spark: SparkSession, source: str, as_of: datetime = YEAR_END_AUDIT
) -> DataFrame:
    """Return customers whose birth date is in the future."""
    return rules.future_dated_rows(
        open_star(spark, source).customers, "birthday", as_of
    )


def suspicious_stores(
    spark: SparkSession, source: str, as_of: datetime = YEAR_END_AUDIT
) -> DataFrame:
    """Return stores with a missing or invalid floor area, or a missing or future opening date."""
    return rules.suspicious_stores(open_star(spark, source).stores, as_of)


def nonpositive_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return exchange rates that are zero or negative."""
    return rules.nonpositive_rates(open_star(spark, source).exchange_rates)


def unreadable_values(spark: SparkSession, source: str) -> DataFrame:
    """Return unparseable date and money strings that would fail a load or silently become null."""
    exports = read_exports(spark, source)
    findings = {
        name: rules.unreadable_values(df, TABLES[name]) for name, df in exports.items()
    }
    return stack_labelled("table_name", findings)


def branch_file_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each branch file's invalid records, missing or extra columns, and whether it is a duplicate."""
    return files.branch_file_report(read_branch_files(spark, source))


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer, store and product keys in sales that have no dimension row."""
    return integrity.orphan_keys(open_star(spark, source))


def inconsistent_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return orders with conflicting lines or a delivery before the order date."""
    return integrity.inconsistent_orders(open_star(spark, source).sales)


def exchange_rate_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return the date ranges without a valid rate per currency, with the number of affected sales rows."""
    star = open_star(spark, source)
    return integrity.exchange_rate_gaps(star.exchange_rates, star.sales)


def store_trading_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return the gaps in each store's sales that are unusually long for that store."""
    return integrity.store_trading_gaps(open_star(spark, source).sales)


def revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Summarize sales rows by month and join outcome: dropped, reported once, or duplicated."""
    return integrity.revenue_reconciliation(open_star(spark, source))


def _report_per_table(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return stack_labelled(
        "table_name", {name: report_fn(df) for name, df in tables.items()}
    )
