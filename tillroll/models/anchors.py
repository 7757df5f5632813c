"""Rank products by their centrality in the co-purchase graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    explode,
    lit,
    size,
    xxhash64,
)

from tillroll.models.baskets import (
    Baskets,
    explode_block_ids,
    product_block_id,
    repartition_for_join,
    explode_next_product,
)
from tillroll.models.link_matrix import POSITION_COLUMNS, AdjacencyMatrix
from tillroll.operators.frames import union_all
from tillroll.operators.joins import lookup
from tillroll.operators.ranking import with_running_totals
from tillroll.sizing import bounded_tasks
from tillroll.sources.scratch import IterationCheckpoints, materialize


def rank_anchor_products(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the degree (`partners`) and weighted PageRank `score` of each co-purchased product.

    An edge's weight is the number of baskets containing both products. Small baskets are aggregated into
    explicit edges. For a large basket, each product instead receives the sum of all products' rank shares
    minus its own, which gives the same contributions in linear time.
    """
    spark = baskets.small.sparkSession
    small_baskets = baskets.small.filter(size("products") > 1)
    large_baskets = (
        None if baskets.large is None else baskets.large.filter(col("size") > 1)
    )
    pairs = explode_next_product(explode_next_product(small_baskets, "a"), "b").select(
        "a", "b"
    )
    pair_count = baskets.pair_count()
    with bounded_tasks(spark, pair_count):
        vertices = materialize(
            Baskets(small_baskets, large_baskets).product_counts().select("product_key")
        )
    adjacency = AdjacencyMatrix(pairs, pair_count, vertices)
    products = materialize(_compute_degrees(adjacency, pairs, large_baskets))
    if large_baskets is not None:
        large_baskets = materialize(
            lookup(
                large_baskets,
                products.select("product_key", *POSITION_COLUMNS),
                "product_key",
            )
        )
    uniform_score = 1 / max(adjacency.size, 1)

    share = (col("score") / col("strength")).alias("share")
    # Edges are undirected, so a product's incoming weights sum to its strength (weighted degree).
    strength = F.sum("weight").alias("strength")
    score = ((1 - damping) * uniform_score + damping * F.sum("amount")).alias("score")
    scores = products.withColumn("score", lit(uniform_score))
    checkpoints = IterationCheckpoints()
    for _ in range(iterations):
        contributions = _compute_rank_contributions(
            scores.select(*POSITION_COLUMNS, share), adjacency, large_baskets
        )
        scores = checkpoints.advance(
            contributions.repartition("block")
            .groupBy(*POSITION_COLUMNS)
            .agg(strength, score)
        )
    return products.join(
        scores.select(*POSITION_COLUMNS, "score").hint("merge"), POSITION_COLUMNS
    ).select("product_key", "partners", "score")


def _compute_rank_contributions(
    shares: DataFrame, adjacency: AdjacencyMatrix, large_baskets: DataFrame | None
) -> DataFrame:
    """Compute incoming rank `amount`s by matrix position, given each product's `share` per unit of edge `weight`."""
    contributions = adjacency.flows(shares)
    if large_baskets is None:
        return contributions
    item_shares = lookup(large_baskets, shares, POSITION_COLUMNS)
    basket_totals = item_shares.groupBy("order_number").agg(
        F.sum("share").alias("pool")
    )
    return contributions.union(
        lookup(item_shares, basket_totals, "order_number").selectExpr(
            *POSITION_COLUMNS, "size - 1", "pool - share"
        )
    )


def _compute_degrees(
    adjacency: AdjacencyMatrix, pairs: DataFrame, large_baskets: DataFrame | None
) -> DataFrame:
    """Return each product's matrix position, degree (`partners`) and total edge weight (`strength`)."""
    positions = adjacency.places().hint("merge")
    partial_degrees = [adjacency.degrees()]
    if large_baskets is not None:
        degree_deltas = union_all(
            df.select("product_key", "new_partners", "weight")
            for df in _compute_large_basket_degrees(pairs, large_baskets)
        )
        partial_degrees.append(
            degree_deltas.join(positions, "product_key").selectExpr(
                *POSITION_COLUMNS, "new_partners AS partners", "weight"
            )
        )
    aggregations = F.sum("partners").alias("partners"), F.sum("weight").alias(
        "strength"
    )
    return (
        union_all(partial_degrees)
        .groupBy(*POSITION_COLUMNS)
        .agg(*aggregations)
        .join(positions, POSITION_COLUMNS)
    )


def _compute_large_basket_degrees(
    pairs: DataFrame, large_baskets: DataFrame
) -> list[DataFrame]:
    """Compute each product's degree and weight from large baskets, subtracting neighbours already in `pairs`.

    Products in exactly the same large baskets have the same neighbour count there, so it is computed once
    per group. Groups are identified by a 128-bit fingerprint of their set of baskets.
    """
    fingerprint = {
        f"hash_{seed}": bit_xor(xxhash64(lit(seed), "order_number")) for seed in (1, 2)
    }
    members = large_baskets.groupBy("product_key").agg(
        F.sum(col("size") - 1).alias("weight"),
        *(value.alias(name) for name, value in fingerprint.items()),
    )
    groups = members.groupBy(*fingerprint).agg(F.min("product_key").alias("group"))
    members = materialize(lookup(members, groups, list(fingerprint)))
    neighbour_counts = _count_large_basket_neighbours(
        large_baskets,
        members.filter(col("product_key") == col("group")).select("product_key"),
    )

    basket_items = large_baskets.select("order_number", "product_key")
    edge_columns = ["product_key", "partner"]
    for endpoint in pairs.columns:
        pairs = pairs.join(
            members.select(col("product_key").alias(endpoint)), endpoint, "left_semi"
        )
    candidate_edges = (
        pairs.distinct().toDF(*edge_columns).join(basket_items, "product_key")
    )
    duplicate_edges = candidate_edges.join(
        basket_items.toDF("order_number", "partner"),
        ["order_number", "partner"],
        "left_semi",
    )
    double_counted = (
        duplicate_edges.select(*edge_columns)
        .distinct()
        .select(explode(array(*edge_columns)).alias("product_key"))
    )
    return [
        lookup(members, neighbour_counts, "group"),
        double_counted.withColumns({"new_partners": lit(-1), "weight": lit(0)}),
    ]


def _count_large_basket_neighbours(
    large_baskets: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Count the distinct other products that share a large basket with each `group`'s representative product.

    Products get dense indices, and each basket is encoded as one bitmap per bucket of 32,768 indices. A group's
    bitmaps are ORed together and the set bits counted, which avoids enumerating product pairs.
    """
    products = large_baskets.select("product_key").distinct().withColumn("n", lit(1))
    product_indices = with_running_totals(products, ["product_key"], ["n"]).select(
        "product_key", "n_before"
    )
    product_index = col("n_before") + 1
    bitmaps = (
        lookup(large_baskets, product_indices, "product_key")
        .groupBy(
            "order_number", "size", bitmap_bucket_number(product_index).alias("range")
        )
        .agg(bitmap_construct_agg(bitmap_bit_position(product_index)).alias("bits"))
        .select("order_number", explode_block_ids().alias("block"), "range", "bits")
    )
    representative_items = large_baskets.join(
        representatives, "product_key"
    ).withColumn("block", product_block_id("product_key"))
    return (
        repartition_for_join(representative_items, "order_number", "block")
        .join(bitmaps.hint("merge"), ["order_number", "block"])
        .groupBy(col("product_key").alias("group"), "range")
        .agg(bitmap_count(bitmap_or_agg("bits")).alias("reached"))
        .groupBy("group")
        .agg((F.sum("reached") - 1).alias("new_partners"))
    )
