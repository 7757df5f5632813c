"""KPIs and drill-downs, precomputed for every combination of dashboard filters."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from tillroll.functions.money import rounded_percent, rounded_ratio, usd
from tillroll.functions.orders import has_several_orders
from tillroll.functions.sketches import distinct_count_sketch
from tillroll.operators.frames import union_all
from tillroll.operators.star import Star
from tillroll.reports.delivery import timed_lines, total_delivery_days


def kpi_summary(star: Star) -> DataFrame:
    """Return one row with the repeat purchase rate and mean delivery time."""
    buyers = (
        star.lines()
        .groupBy("customer_key")
        .agg(
            has_several_orders().alias("repeats"),
            total_delivery_days().alias("days"),
            timed_lines().alias("timed"),
        )
    )
    return buyers.agg(*_kpi_aggregates(count("*")))


def kpi_cards(star: Star) -> DataFrame:
    """Compute revenue, buyer count, repeat rate and mean delivery time for every year and category filter.

    `grouping_level` is 0 for year and category, 1 for year, 2 for category and 3 for the grand total,
    which is returned even without sales. Distinct buyer counts are not additive, so each level is
    aggregated separately from one summary row per buyer, year and category.
    """
    summaries = (
        star.lines("category")
        .groupBy("order_year", "category", "customer_key")
        .agg(
            F.min("order_number").alias("lowest_order"),
            F.max("order_number").alias("highest_order"),
            F.sum("revenue_cents").alias("revenue"),
            total_delivery_days().alias("days"),
            timed_lines().alias("timed"),
        )
    )
    level = col("grouping_level")
    dimensions = [
        when(level.isin(0, 1), col("order_year")).alias("order_year"),
        when(level.isin(0, 2), col("category")).alias("category"),
    ]
    # Grouping sets would shuffle four copies of each row. Exploding after the repartition keeps them co-located.
    exploded_df = summaries.repartition("customer_key").withColumn(
        "grouping_level", explode(lit([0, 1, 2, 3]))
    )
    buyers = exploded_df.groupBy("customer_key", level, *dimensions).agg(
        has_several_orders("lowest_order", "highest_order").alias("repeats"),
        *(F.sum(name).alias(name) for name in ("revenue", "days", "timed")),
    )
    total_placeholder = star.sales.sparkSession.sql("SELECT 3 AS grouping_level")
    combined_df = union_all([buyers.withColumn("buyer", lit(True)), total_placeholder])
    buyer_count = count("buyer")
    return combined_df.groupBy("grouping_level", "order_year", "category").agg(
        usd(F.sum("revenue")).alias("revenue_usd"),
        buyer_count.alias("buyers"),
        *_kpi_aggregates(buyer_count),
    )


def revenue_drilldown(
    star: Star,
    years: Collection[int] | None = None,
    categories: Collection[str] | None = None,
    customers: Collection[int] | None = None,
) -> DataFrame:
    """Roll up revenue by year, category and customer, optionally filtered to the given values.

    `grouping_level` is 0 for customer, 1 for category, 3 for year and 7 for the grand total. It distinguishes
    rolled-up columns from nulls in the data. Subtotals are aggregated from the finest grain and reuse
    its shuffle, which avoids expanding every line into four copies.
    """
    filters = {"order_year": years, "category": categories, "customer_key": customers}
    if years is not None:
        star = star.during([(date(year, 1, 1), date(year, 12, 31)) for year in years])
    lines = star.lines("category")
    for name, values in filters.items():
        if values is not None:
            lines = lines.filter(col(name).isin(list(values)))
    totals, levels = lines, []
    for rollup_depth in range(len(filters) + 1):
        group_columns = list(filters)[: len(filters) - rollup_depth]
        totals = totals.groupBy(*group_columns).agg(
            F.sum("revenue_cents").alias("revenue_cents")
        )
        levels.append(totals.withColumn("grouping_level", lit(2**rollup_depth - 1)))
    return union_all(levels).select(
        *filters, "grouping_level", usd("revenue_cents").alias("revenue_usd")
    )


def buyer_sketches(star: Star) -> DataFrame:
    """Compute `line_count` and a compact, mergeable HLL sketch of `buyers` per year, store country and category."""
    return (
        star.lines("country", "category")
        .filter(col("customer_key").isNotNull())
        .groupBy("order_year", "country", "category")
        .agg(
            F.sum("line_count").alias("line_count"),
            distinct_count_sketch("customer_key").alias("buyers"),
        )
    )


def approx_buyer_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers for every filter combination from `buyer_sketches`, without scanning sales.

    `grouping_level` is a bitmask of the rolled-up columns: 4 for year, 2 for country and 1 for category.
    """
    dimensions = ["order_year", "country", "category"]
    counts = sketches.cube(*dimensions).agg(
        grouping_id().cast("int").alias("grouping_level"),
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )
    return counts.select("grouping_level", *dimensions, "line_count", "approx_buyers")


def _kpi_aggregates(buyer_count: Column) -> list[Column]:
    return [
        rounded_percent(count_if("repeats"), buyer_count).alias("repeat_pct"),
        rounded_ratio(F.sum("days"), F.sum("timed")).alias("avg_delivery_days"),
    ]
