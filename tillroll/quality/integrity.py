"""Integrity checks across rows and tables: orphan keys, inconsistent orders, and gaps in rates and sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnull,
    last,
    lead,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.money import usd
from tillroll.functions.months import month_start
from tillroll.operators.frames import stack_labelled
from tillroll.operators.joins import lookup
from tillroll.operators.star import Star
from tillroll.sources.scratch import materialize

_DIMENSIONS = {
    "customer_key": "customers",
    "store_key": "stores",
    "product_key": "products",
}

# Columns that should match across all lines of an order, mapped to the aliases of their distinct counts.
_ORDER_ATTRIBUTES = {
    "order_date": "order_dates",
    "customer_key": "customers",
    "store_key": "stores",
    "currency_code": "currencies",
}


def orphan_keys(star: Star) -> DataFrame:
    """Return the customer, store and product keys in sales that have no dimension row, including null keys.

    `sales_rows` and `orders` count the affected rows and orders for each key.
    """

    def find_orphans(key: str, dimension: str) -> DataFrame:
        dim_keys = star.table(dimension).select(key).distinct()
        return lookup(star.sales, dim_keys, key, "left_anti").select(
            col(key).alias("missing_key"), "order_number"
        )

    orphans = stack_labelled(
        "column_name",
        {key: find_orphans(key, table) for key, table in _DIMENSIONS.items()},
    )
    return orphans.groupBy("column_name", "missing_key").agg(
        count("*").alias("sales_rows"), count_distinct("order_number").alias("orders")
    )


def inconsistent_orders(sales: DataFrame) -> DataFrame:
    """Return orders with conflicting dates, customers, stores or currencies, or a delivery before the order date.

    Null counts as a distinct value. The four distinct counts expand their input fourfold, so they run only
    on the few orders already known to have conflicting attributes or an early delivery.
    """
    is_early = col("delivery_time") < 0
    flagged_orders = materialize(
        sales.filter(col("order_number").isNotNull())
        .groupBy("order_number", *_ORDER_ATTRIBUTES)
        .agg(bool_or(is_early).alias("early"))
        .groupBy("order_number")
        .agg(((count("*") > 1) | bool_or("early")).alias("suspect"))
        .filter("suspect")
    )
    return (
        lookup(sales, flagged_orders, "order_number", "left_semi")
        .groupBy("order_number")
        .agg(
            count("*").alias("sales_rows"),
            *(
                count_distinct(struct(name)).alias(alias)
                for name, alias in _ORDER_ATTRIBUTES.items()
            ),
            count_if(is_early).alias("early_deliveries"),
        )
    )


def exchange_rate_gaps(rates: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the date gaps between consecutive positive rates per currency, with the `sales_rows` in each gap."""
    quotes = (
        rates.filter(col("exchange") > 0)
        .select("currency", "rate_date")
        .dropna()
        .distinct()
    )
    next_quote_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    gap = struct(
        date_add("rate_date", 1).alias("gap_start"),
        date_sub(next_quote_date, 1).alias("gap_end"),
    )
    sales_days = sales.groupBy(
        col("currency_code").alias("currency"), col("order_date").alias("rate_date")
    ).count()
    # Union quotes and daily sales counts into one timeline per currency, then forward-fill each quote's gap.
    fill_window = Window.partitionBy("currency").orderBy("rate_date")
    timeline = quotes.withColumn("gap", gap).unionByName(
        sales_days, allowMissingColumns=True
    )
    filled_df = timeline.withColumn(
        "gap", last("gap", ignorenulls=True).over(fill_window)
    ).select("*", "gap.*")
    sales_in_gap = when(
        col("rate_date").between(col("gap_start"), col("gap_end")), col("count")
    )
    return (
        filled_df.filter(col("gap_start") <= col("gap_end"))
        .groupBy(
            "currency",
            "gap_start",
            "gap_end",
            (datediff("gap_end", "gap_start") + 1).alias("gap_days"),
        )
        .agg(zeroifnull(F.sum(sales_in_gap)).alias("sales_rows"))
    )


def store_trading_gaps(sales: DataFrame, min_missed_days: float = 10.0) -> DataFrame:
    """Return unusually long gaps between a store's sales dates, which suggest closures or missing exports.

    `missed_days` is the gap length times the fraction of days on which the store has sales. A gap is reported
    once this reaches `min_missed_days`, so stores with infrequent sales are allowed longer gaps.
    """
    trading_days = sales.select("store_key", "order_date").dropna().distinct()
    store_window = Window.partitionBy("store_key")
    span_days = (
        datediff(
            F.max("order_date").over(store_window),
            F.min("order_date").over(store_window),
        )
        + 1
    )
    next_order_date = lead("order_date").over(store_window.orderBy("order_date"))
    gap_days = datediff(next_order_date, "order_date") - 1
    return trading_days.select(
        "store_key",
        date_add("order_date", 1).alias("gap_start"),
        date_sub(next_order_date, 1).alias("gap_end"),
        gap_days.alias("gap_days"),
        (gap_days * count("*").over(store_window) / span_days).alias("missed_days"),
    ).filter(col("missed_days") >= min_missed_days)


def revenue_reconciliation(star: Star) -> DataFrame:
    """Reconcile exported sales with the reports by grouping every sales row by month and join `outcome`.

    A row is dropped (`no_product`, else `no_store`), reported `once`, or `multiplied` by a duplicate join key.
    """
    with_stores = lookup(star.sales, star.store_totals(), "store_key", "left")
    sales = lookup(with_stores, star.product_totals(), "product_key", "left")
    fanout = col("product_rows") * col("store_rows")
    outcome = (
        when(isnull("product_rows"), "no_product")
        .when(isnull("store_rows"), "no_store")
        .when(fanout == 1, "once")
        .otherwise("multiplied")
    )
    return sales.groupBy(
        month_start("order_date").alias("month_start"), outcome.alias("outcome")
    ).agg(
        count("*").alias("sales_rows"),
        zeroifnull(F.sum(fanout)).alias("view_lines"),
        usd(F.sum(col("quantity") * col("store_rows") * col("unit_price_cents"))).alias(
            "revenue_usd"
        ),
    )
