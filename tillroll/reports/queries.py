"""Report query entry points. Each takes a session and a `source`: a warehouse or a directory of exports.

To change a report's parameters or run it on your own DataFrames, call the function of the same
name in its module.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.reports import (
    dashboard,
)
from tillroll.sources.warehouse import Warehouse, open_star

# The day after the year-end exports. A fixed date keeps reports reproducible.
AFTER_YEAR_END = date(2025, 1, 1)


def kpi_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the two headline KPIs: repeat rate and mean delivery time."""
    return dashboard.kpi_summary(open_star(spark, source))


def revenue_drilldown(
    spark: SparkSession,
    source: str,
    years: Collection[int] | None = None,
    category_names: Collection[str] | None = None,
    customer_keys: Collection[int] | None = None,
) -> DataFrame:
    """Return revenue by year, category and customer, with subtotals and a grand total, optionally filtered."""
    return dashboard.revenue_drilldown(
        open_star(spark, source), years, category_names, customer_keys
    )


def approx_buyer_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write buyer sketches to the `target` warehouse and use them to estimate distinct buyers for every filter."""
    sketch_table = Warehouse(spark, target).table("buyer_sketches")
    sketch_table.replace(dashboard.buyer_sketches(open_star(spark, source)))
    return dashboard.approx_buyer_counts(sketch_table.read())
