"""Cluster sales and exchange rates to enable data skipping on date and key filters."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from tillroll.concurrency import run_concurrently
from tillroll.functions.months import month_start
from tillroll.operators.frames import stack_labelled
from tillroll.operators.star import Star
from tillroll.sources.warehouse import Warehouse

# The date column and most common lookup key of each clustered table.
_DATE_AND_KEY_COLUMNS = {
    "sales": ("order_date", "customer_key"),
    "exchange_rates": ("rate_date", "currency"),
}


def write_clustered(star: Star, warehouse: Warehouse) -> None:
    """Rewrite the sales and exchange rate tables with the same rows, clustered for lookups.

    Sales are partitioned by order month, sorted by store and product within each partition, and have Bloom
    filters on customer and product. Rates are sorted by date and currency. `star` may read from the
    same warehouse.
    """
    run_concurrently(
        {
            name: partial(warehouse.replace_clustered, name, star.table(name))
            for name in _DATE_AND_KEY_COLUMNS
        }
    )


def monthly_table_stats(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct lookup keys per month in the stored sales and rates, to check for skew."""
    stats = {
        name: warehouse.read(name)
        .groupBy(month_start(date_column).alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(key_column).alias("distinct_keys"),
        )
        for name, (date_column, key_column) in _DATE_AND_KEY_COLUMNS.items()
    }
    return stack_labelled("table_name", stats)
