"""Exact frequent itemset mining over order baskets of any size.

Uses Apriori (Agrawal and Srikant, 1994): itemsets grow one product at a time, and only frequent itemsets
are extended. Small baskets enumerate their itemsets directly, while large baskets are checked against
existing candidates. Within large baskets, pairs are generated only for products that occur in several of them.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    desc,
    lit,
    pmod,
    row_number,
    zeroifnull,
)

from tillroll.models.baskets import (
    Baskets,
    explode_block_ids,
    product_block_id,
    repartition_for_join,
    explode_next_product,
)
from tillroll.operators.frames import union_all
from tillroll.operators.joins import lookup
from tillroll.sizing import bounded_tasks
from tillroll.sources.scratch import materialize

# Each deferred basket costs one lookup per pair, so only a product's largest baskets are worth deferring.
_MAX_DEFERRED_BASKETS = 8
# One megabyte of stored baskets expands to about 500,000 pairs, which the task aggregates in memory.
_TASK_MEGABYTES = 4


def basket_pairs(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` baskets, with confidence and lift."""
    with bounded_tasks(
        baskets.small.sparkSession, baskets.pair_count(), _TASK_MEGABYTES
    ):
        frequent_products = _find_frequent_products(baskets, min_orders)
        pairs = materialize(
            _mine_next_level(baskets, [frequent_products], min_orders)
        ).toDF("product_a", "product_b", "orders")
    for side in "ab":
        pairs = lookup(
            pairs,
            frequent_products.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    confidence = col("orders") / col("orders_a")
    return pairs.select(
        "product_a",
        "product_b",
        "orders",
        confidence.alias("confidence_ab"),
        (col("orders") / col("orders_b")).alias("confidence_ba"),
        (confidence * baskets.count() / col("orders_b")).alias("lift"),
    )


def frequent_baskets(
    baskets: Baskets,
    min_orders: int = 5,
    min_support: Fraction = Fraction(5, 10_000),
    max_size: int = 4,
) -> DataFrame:
    """Return itemsets of two to `max_size` products that meet both `min_orders` and `min_support`."""
    basket_count = baskets.count()
    threshold = max(min_orders, math.ceil(min_support * basket_count))
    with bounded_tasks(
        baskets.small.sparkSession, baskets.pair_count(), _TASK_MEGABYTES
    ):
        levels = [_find_frequent_products(baskets, threshold)]
        while len(levels) < max_size:
            levels.append(materialize(_mine_next_level(baskets, levels, threshold)))
    itemsets = union_all(
        level.select(array(*_item_columns(level)).alias("product_keys"), "orders")
        for level in levels[1:]
    )
    return itemsets.select(
        "product_keys",
        F.size("product_keys").alias("set_size"),
        "orders",
        (col("orders") / basket_count).alias("support"),
    )


def generate_large_basket_pairs(large_baskets: DataFrame) -> DataFrame:
    """Generate product pairs within large baskets, partitioning by block pair so no task gets a whole basket."""
    tile_keys = ["order_number", "block_1", "block_2"]
    block_id = product_block_id("product_key")
    all_block_ids = explode_block_ids()
    left = repartition_for_join(
        large_baskets.select(
            "order_number", block_id, all_block_ids, "product_key"
        ).toDF(*tile_keys, "item_1"),
        *tile_keys,
    )
    right = repartition_for_join(
        large_baskets.select(
            "order_number", all_block_ids, block_id, "product_key"
        ).toDF(*tile_keys, "item_2"),
        *tile_keys,
    )
    return left.join(right, tile_keys).filter("item_1 < item_2")


def _find_frequent_products(baskets: Baskets, min_orders: int) -> DataFrame:
    return materialize(
        baskets.product_counts()
        .filter(col("orders") >= min_orders)
        .toDF("item_1", "orders")
    )


def _item_columns(itemsets: DataFrame) -> list[str]:
    """Return the column names `item_1`, `item_2`, ..., which hold an itemset's products in ascending order."""
    return sorted(
        (name for name in itemsets.columns if name.startswith("item_")),
        key=lambda name: int(name[5:]),
    )


def _mine_next_level(
    baskets: Baskets, levels: Sequence[DataFrame], min_orders: int
) -> DataFrame:
    """Return the frequent itemsets one product larger than those in `levels[-1]`, with their `orders` counts."""
    occurrences = baskets.small.filter(F.size("products") > len(levels))
    for size, frequent in enumerate(levels, start=1):
        occurrences = lookup(
            explode_next_product(occurrences, f"item_{size}"),
            frequent,
            _item_columns(frequent),
            "left_semi",
        )
    occurrences = explode_next_product(occurrences, f"item_{len(levels) + 1}")
    item_cols = _item_columns(occurrences)
    counts = occurrences.groupBy(*item_cols).agg(count("*").alias("orders"))
    if baskets.large is not None:
        large_baskets = lookup(
            baskets.large,
            levels[0].toDF("product_key", "orders"),
            "product_key",
            "left_semi",
        )
        if len(levels) == 1:
            counts = _add_large_basket_pairs(counts, large_baskets, min_orders)
        else:
            counts = _add_order_counts(
                counts,
                _find_containing_orders(
                    _generate_candidate_itemsets(levels[-1]),
                    item_cols,
                    large_baskets,
                    large_baskets,
                ),
            )
    return counts.filter(col("orders") >= min_orders)


def _add_large_basket_pairs(
    counts: DataFrame, large_baskets: DataFrame, min_orders: int
) -> DataFrame:
    """Add pair occurrences from large baskets to the `counts` from small baskets.

    Each product's largest baskets, fewer than `min_orders` of them, are deferred. A frequent pair shares
    at least `min_orders` baskets, and the smallest of those is deferred for neither product, so the pair
    is still generated. Deferred baskets are then checked only for pairs that can still become frequent.
    """
    size_window = Window.partitionBy("product_key").orderBy(
        desc("size"), "order_number"
    )
    ranked = large_baskets.withColumn("rank", row_number().over(size_window))
    is_deferred = col("rank") <= min(min_orders - 1, _MAX_DEFERRED_BASKETS)
    deferred = materialize(
        ranked.filter(is_deferred).select("order_number", "product_key")
    )
    non_deferred = materialize(
        large_baskets.join(deferred, deferred.columns, "left_anti")
    )
    candidates = materialize(
        _prune_by_support_bound(
            _add_order_counts(counts, generate_large_basket_pairs(non_deferred)),
            large_baskets,
            deferred,
            min_orders,
        )
    )
    return _add_order_counts(
        candidates,
        _find_containing_orders(
            candidates, ["item_1", "item_2"], deferred, large_baskets
        ),
        _find_containing_orders(
            candidates, ["item_2", "item_1"], deferred, non_deferred
        ),
    )


def _prune_by_support_bound(
    pairs: DataFrame, large_baskets: DataFrame, deferred: DataFrame, min_orders: int
) -> DataFrame:
    """Keep pairs that reach `min_orders` when counting every deferred basket that may contain both products.

    Each product's large baskets are hashed into a bitmask. Collisions can keep extra pairs but never drop valid ones.
    """

    def order_bit(order: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), pmod(F.hash(order), lit(64))
        )

    masks = large_baskets.groupBy("product_key").agg(
        bit_or(order_bit(col("order_number")))
    )
    products = masks.join(
        deferred.groupBy("product_key").agg(collect_list("order_number")),
        "product_key",
        "left",
    )
    products, enriched_pairs = materialize(products.toDF("item", "mask", "held")), pairs
    for side in "12":
        renamed = products.toDF(*(f"{name}_{side}" for name in products.columns))
        enriched_pairs = enriched_pairs.join(renamed, f"item_{side}", "left")
    shared_mask = col("mask_1").bitwiseAND(col("mask_2"))
    candidate_orders = F.filter(
        array_union("held_1", "held_2"),
        lambda order: shared_mask.bitwiseAND(order_bit(order)) != 0,
    )
    return enriched_pairs.filter(
        col("orders") + zeroifnull(array_size(candidate_orders)) >= min_orders
    ).select(*pairs.columns)


def _generate_candidate_itemsets(frequent: DataFrame) -> DataFrame:
    """Generate the (k + 1)-itemsets whose k-item subsets are all in `frequent`."""
    itemsets = frequent.select(*_item_columns(frequent))
    item_cols = [f"item_{position}" for position in range(1, len(itemsets.columns) + 2)]
    candidates = itemsets.join(itemsets.toDF(*item_cols[1:]), item_cols[1:-1])
    for excluded_col in item_cols[1:-1]:
        subset = [name for name in item_cols if name != excluded_col]
        candidates = candidates.join(itemsets.toDF(*subset), subset, "left_semi")
    return candidates


def _find_containing_orders(
    itemsets: DataFrame,
    item_cols: Sequence[str],
    first_item_baskets: DataFrame,
    other_item_baskets: DataFrame,
) -> DataFrame:
    """Return one row per itemset and order with the first item in `first_item_baskets` and the rest in `other_item_baskets`."""

    def select_as_item(basket_items: DataFrame, item_col: str) -> DataFrame:
        return basket_items.select("order_number", col("product_key").alias(item_col))

    matches = itemsets.select(*item_cols).join(
        select_as_item(first_item_baskets, item_cols[0]), item_cols[0]
    )
    for item_col in item_cols[1:]:
        matches = matches.join(
            select_as_item(other_item_baskets, item_col),
            ["order_number", item_col],
            "left_semi",
        )
    return matches


def _add_order_counts(counts: DataFrame, *occurrences: DataFrame) -> DataFrame:
    item_cols = _item_columns(counts)
    increments = (df.select(*item_cols, lit(1).alias("orders")) for df in occurrences)
    return (
        union_all([counts, *increments])
        .groupBy(*item_cols)
        .agg(F.sum("orders").alias("orders"))
    )
