"""Incrementally maintained summary table of monthly revenue per category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from tillroll.functions.money import usd
from tillroll.operators.frames import stack_labelled, union_all
from tillroll.operators.star import Star
from tillroll.sizing import bounded_tasks
from tillroll.sources.tables import changed_partitions
from tillroll.sources.warehouse import Warehouse, month_partition

MONTHLY_REVENUE = "monthly_revenue"


def refresh_monthly_revenue(warehouse: Warehouse) -> DataFrame:
    """Refresh the `monthly_revenue` table from the sales table and return it.

    The table records the source versions it was built from. Only the monthly sales partitions written
    since then are recomputed, regardless of which or how many jobs wrote them. A new version of products
    or stores can affect every month, so it triggers a full rebuild.
    """
    summary = warehouse.table(MONTHLY_REVENUE)
    sales = warehouse.table("sales")
    versions = {
        name: warehouse.table(name).version()
        for name in ("sales", "products", "stores")
    }
    version_numbers = {name: version.number for name, version in versions.items()}
    star = Star(lambda name: warehouse.table(name).read(version=versions[name]))
    if not summary.has(
        {name: version_numbers[name] for name in ("products", "stores")}
    ):
        with bounded_tasks(warehouse.spark, star.sales.count()):
            summary.replace(_monthly_revenue(star), version_numbers)
    elif not summary.has(version_numbers):
        changed_months = changed_partitions(
            sales.version(summary.version().marks["sales"]), versions["sales"]
        )
        unchanged_df = summary.read().filter(
            ~month_partition("month_start").isin(list(changed_months))
        )
        changed_star = star.with_sales(sales.read(changed_months, versions["sales"]))
        with bounded_tasks(warehouse.spark, changed_star.sales.count()):
            summary.replace(
                union_all([unchanged_df, _monthly_revenue(changed_star)]),
                version_numbers,
            )
    return summary.read()


def restatement(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two `monthly_revenue` snapshots side by side, filling missing values with 0."""

    def sum_for_state(column: str, state: str) -> Column:
        return zeroifnull(F.sum(when(col("state") == state, col(column))))

    return (
        stack_labelled("state", {"before": before_df, "after": after_df})
        .groupBy("month_start", "category")
        .agg(
            sum_for_state("line_count", "before").alias("lines_before"),
            sum_for_state("line_count", "after").alias("lines_after"),
            usd(sum_for_state("revenue_cents", "before")).alias("revenue_before_usd"),
            usd(sum_for_state("revenue_cents", "after")).alias("revenue_after_usd"),
        )
    )


def _monthly_revenue(star: Star) -> DataFrame:
    return (
        star.lines("category")
        .groupBy("month_start", "category")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
    )
