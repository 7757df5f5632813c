"""Represent orders as baskets of distinct products, split by size so large baskets are never stored in one row."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from tillroll.operators.joins import lookup
from tillroll.sizing import bounded_tasks
from tillroll.sources.scratch import materialize

# Maximum number of lines for an order to be processed as a single row. Affects performance only, not results.
MAX_SMALL_BASKET_LINES = 200
_PRODUCTS_PER_BLOCK = 500


@dataclass(frozen=True)
class Baskets:
    """All baskets, split by size into two DataFrames.

    `small` has one row per basket with its sorted `products`, so the work per row is bounded.
    `large` has one row per `order_number` and `product_key`, with the basket's `size`, and is distributed
    across the cluster regardless of order size. It is `None` when there are no large orders.
    """

    small: DataFrame
    large: DataFrame | None

    def count(self) -> int:
        """Return the number of baskets."""
        large_count = (
            0
            if self.large is None
            else self.large.select("order_number").distinct().count()
        )
        return self.small.count() + large_count

    def pair_count(self) -> int:
        """Count the product pairs in small baskets, including duplicates across baskets."""
        size = F.size("products").cast("long")
        return (self.small.agg(F.sum(size * (size - 1))).first()[0] or 0) // 2

    def product_counts(self) -> DataFrame:
        """Count the `orders` containing each `product_key`."""
        items = self.small.select(explode("products").alias("product_key"))
        if self.large is not None:
            items = items.union(self.large.select("product_key"))
        return items.groupBy("product_key").agg(F.count("*").alias("orders"))


def build_baskets(
    sales: DataFrame, small_basket_lines: int = MAX_SMALL_BASKET_LINES
) -> Baskets:
    """Build baskets from all sales rows with a non-null order and product, regardless of quantity."""
    with bounded_tasks(sales.sparkSession, sales.count()):
        return _split_by_size(
            sales.select("order_number", "product_key").dropna(), small_basket_lines
        )


def _split_by_size(items: DataFrame, small_basket_lines: int) -> Baskets:
    large_orders = materialize(
        items.groupBy("order_number").count().filter(col("count") > small_basket_lines)
    )
    large_baskets = None
    if not large_orders.isEmpty():
        large_baskets = lookup(
            items, large_orders, "order_number", "left_semi"
        ).distinct()
        sizes = large_baskets.groupBy("order_number").agg(F.count("*").alias("size"))
        large_baskets = materialize(lookup(large_baskets, sizes, "order_number"))
        items = lookup(items, large_orders, "order_number", "left_anti")
    small_baskets = items.groupBy("order_number").agg(
        sort_array(collect_set("product_key")).alias("products")
    )
    return Baskets(materialize(small_baskets.select("products")), large_baskets)


def explode_next_product(baskets: DataFrame, output_column: str) -> DataFrame:
    """Explode `products` into `output_column`, leaving only the subsequent elements in each row's `products`."""
    exploded = baskets.select(
        "*", posexplode("products").alias("_index", output_column)
    )
    return exploded.withColumn(
        "products", F.slice("products", col("_index") + 2, F.size("products"))
    ).drop("_index")


def product_block_id(product_column: str) -> Column:
    """Hash a product to a block of its large basket. Each block has a few hundred products, regardless of `size`."""
    return pmod(xxhash64(product_column), _blocks())


def explode_block_ids() -> Column:
    """Generate one row per block of a large basket."""
    return explode(sequence(lit(0), _blocks() - 1))


def repartition_for_join(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out join, since adaptive query execution would size partitions by the smaller input."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)


def _blocks() -> Column:
    return ceil(col("size") / _PRODUCTS_PER_BLOCK)
