"""Recommend products that a buyer has not purchased yet.

Buyers tend to return to the same subcategories, so each product is ranked by buyer count in two groups
(the `shelf` column): its subcategory and the whole catalogue. A product's score for a buyer is its share
of subcategory purchases times the buyer's purchases there, plus a small multiple of its catalogue share.
Scores never increase further down a group's ranking, so only the top few unpurchased products in each
of a buyer's groups are candidates. This avoids a cross join between buyers and the catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_count,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    when,
)

from tillroll.operators.joins import broadcast_if_small, lookup
from tillroll.operators.ranking import with_running_totals
from tillroll.operators.star import Star
from tillroll.sizing import bounded_tasks, partitions_for
from tillroll.sources.scratch import materialize

# Groups are identified by subcategory key; this sentinel represents the whole catalogue.
_CATALOGUE_GROUP_KEY = -(2**63)
# Weight of overall popularity, as an equivalent number of the buyer's own purchases.
_CATALOGUE_WEIGHT = 3.0
# A buyer's purchases among this many top ranks of a group fit in a single integer bitmask.
_BITMASK_WIDTH = 62
_BUYER_GROUP_KEYS = ["customer_key", "shelf"]
_GROUP_RANK_KEYS = ["shelf", "place"]


def product_recommendations(star: Star, cutoff: date, n: int = 5) -> DataFrame:
    """Return the top `n` unpurchased products, ranked by `position`, for each buyer with purchases before `cutoff`.

    A buyer gets fewer than `n` only if there are not enough unpurchased products.
    """
    # Each purchase appears in two groups: its subcategory and the catalogue.
    with bounded_tasks(star.sales.sparkSession, 2 * star.sales.count(), megabytes=4):
        return _top_unpurchased_products(star, cutoff, n)


def _top_unpurchased_products(star: Star, cutoff: date, n: int) -> DataFrame:
    history = materialize(
        star.sales.filter(col("order_date") < cutoff)
        .select("customer_key", "product_key")
        .dropna()
        .distinct()
    )
    rankings = _rank_products_by_group(history, star.products)
    candidates = _unpurchased_candidates(
        history.join(rankings, "product_key"), rankings, n
    )
    affinity = when(col("shelf") == _CATALOGUE_GROUP_KEY, 0.0).otherwise(
        col("owned") / col("buyers_total")
    )
    score = col("buyers") * (affinity + _CATALOGUE_WEIGHT / max(history.count(), 1))
    score_window = Window.partitionBy("customer_key").orderBy(
        desc("score"), "product_key"
    )
    return (
        candidates.groupBy("customer_key", "product_key")
        .agg(F.max(score).alias("score"))
        .select(
            "customer_key",
            row_number().over(score_window).alias("position"),
            "product_key",
        )
        .filter(col("position") <= n)
    )


def _rank_products_by_group(history: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sold product's zero-based rank (`place`) per group, with its buyer count and the group total."""
    subcategories = products.groupBy("product_key").agg(
        F.min("subcategory_key").alias("subcategory")
    )
    popularity = history.groupBy("product_key").agg(count("*").alias("buyers"))
    product_groups = popularity.join(subcategories, "product_key", "left").select(
        explode(
            array_distinct(
                array_compact(array("subcategory", lit(_CATALOGUE_GROUP_KEY)))
            )
        ).alias("shelf"),
        "product_key",
        "buyers",
        lit(1).alias("products"),
    )
    ranked = with_running_totals(
        product_groups,
        [desc("buyers"), "product_key"],
        ["products", "buyers"],
        ["shelf"],
    )
    return materialize(
        ranked.select(
            "shelf",
            col("products_before").alias("place"),
            "product_key",
            "buyers",
            "buyers_total",
        )
    )


def _unpurchased_candidates(
    purchases: DataFrame, rankings: DataFrame, n: int
) -> DataFrame:
    """Return each buyer's top `n` unpurchased products in every group they have purchased from.

    These nearly always fall within the top ranks covered by the bitmask. The remaining ranks are searched
    only for buyers who purchased almost all of those. Most buyers need the same few ranks, so the required
    ranks are counted and broadcast to avoid shuffling buyers on a skewed join key.
    """
    purchased_mask = expr(
        f"bit_or(if(place < {_BITMASK_WIDTH}, shiftleft(1L, int(place)), 0L))"
    )
    unpurchased_mask = lit(2**_BITMASK_WIDTH - 1) - purchased_mask
    masks = materialize(
        purchases.groupBy(*_BUYER_GROUP_KEYS).agg(
            count("*").alias("owned"), unpurchased_mask.alias("free")
        )
    )
    has_enough_candidates = bit_count("free") >= n
    fallback_groups = masks.filter(~has_enough_candidates).drop("free")
    is_in_bitmask = col("place") < _BITMASK_WIDTH
    group_candidates = _lowest_unset_bits(masks.filter(has_enough_candidates), n)
    rank_lookup = rankings.filter(is_in_bitmask)
    if not fallback_groups.isEmpty():
        fallback_candidates = materialize(
            _unpurchased_ranks_fallback(purchases, materialize(fallback_groups), n)
        )
        required_ranks = fallback_candidates.select(
            "shelf", explode("places").alias("place")
        )
        rank_lookup = materialize(
            rank_lookup.unionByName(
                rankings.filter(~is_in_bitmask).join(
                    required_ranks, _GROUP_RANK_KEYS, "left_semi"
                )
            )
        )
        group_candidates = group_candidates.unionByName(fallback_candidates)
    # Repartition by buyer before exploding the candidates, to shuffle n times fewer rows.
    by_buyer = group_candidates.repartition(
        partitions_for(purchases.sparkSession, n * masks.count()), "customer_key"
    )
    candidate_ranks = by_buyer.select(
        *_BUYER_GROUP_KEYS, "owned", explode("places").alias("place")
    )
    return candidate_ranks.join(
        broadcast_if_small(rank_lookup, rank_lookup.count()), _GROUP_RANK_KEYS
    )


def _lowest_unset_bits(masks: DataFrame, n: int) -> DataFrame:
    for step in range(n):
        masks = masks.withColumns(
            {
                f"place_{step}": expr("bit_count(free ^ (free - 1)) - 1"),
                "free": expr("free & (free - 1)"),
            }
        )
    return masks.select(
        *_BUYER_GROUP_KEYS,
        "owned",
        array(*(f"place_{step}" for step in range(n))).alias("places"),
    )


def _unpurchased_ranks_fallback(
    purchases: DataFrame, fallback_groups: DataFrame, n: int
) -> DataFrame:
    """Find the first `n` unpurchased ranks per buyer and group without using the bitmask.

    Each is at most `n` past a purchased rank or the start of the group, so only those ranges are searched.
    """
    purchased_ranks = lookup(
        purchases.select(*_BUYER_GROUP_KEYS, "place"),
        fallback_groups,
        _BUYER_GROUP_KEYS,
    )
    start_ranks = purchased_ranks.unionByName(
        fallback_groups.withColumn("place", lit(-1))
    )
    candidate_ranks = start_ranks.withColumn(
        "place", explode(sequence(col("place") + 1, col("place") + n))
    )
    unpurchased_ranks = candidate_ranks.join(
        purchased_ranks, [*_BUYER_GROUP_KEYS, "place"], "left_anti"
    ).distinct()
    rank_window = Window.partitionBy(*_BUYER_GROUP_KEYS).orderBy("place")
    top_ranks = unpurchased_ranks.withColumn(
        "turn", row_number().over(rank_window)
    ).filter(col("turn") <= n)
    return top_ranks.groupBy(*_BUYER_GROUP_KEYS, "owned").agg(
        collect_list("place").alias("places")
    )
