"""Tests comparing basket mining with brute force when no, some or nearly all baskets are classified as large."""

from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import make_input_df, rows, make_sale, settings, sorted_rows
from tillroll.models.anchors import rank_anchor_products
from tillroll.models.baskets import build_baskets
from tillroll.models.bundles import (
    basket_pairs,
    frequent_baskets,
    generate_large_basket_pairs,
)
from tillroll.sources.scratch import materialize


@pytest.fixture(scope="module")
def orders():
    rng = Random(3)
    small_orders = [
        sorted(rng.sample(range(rng.choice([7, 25])), rng.randint(1, 6)))
        for _ in range(90)
    ]
    return [
        *small_orders,
        list(range(40)),
        list(range(10, 45)),
        list(range(30, 50)),
        [77],
    ]


@pytest.fixture(scope="module", params=[200, 6, 1])
def baskets(spark, orders, request):
    lines = [
        make_sale(order_number=number, product_key=key)
        for number, keys in enumerate(orders)
        for key in keys
    ]
    duplicates = [*lines[::9], lines[-1]]
    null_key_lines = [
        make_sale(order_number=None),
        make_sale(order_number=None, product_key=2),
        make_sale(product_key=None),
    ]
    return build_baskets(
        make_input_df(spark, "sales", lines + duplicates + null_key_lines),
        small_basket_lines=request.param,
    )


def count_itemsets(orders, size):
    return Counter(itemset for keys in orders for itemset in combinations(keys, size))


def test_basket_pairs_match_brute_force(baskets, orders):
    item_counts = count_itemsets(orders, 1)
    expected = [
        pytest.approx(
            (
                a,
                b,
                n,
                n / item_counts[a,],
                n / item_counts[b,],
                n * len(orders) / item_counts[a,] / item_counts[b,],
            )
        )
        for (a, b), n in sorted(count_itemsets(orders, 2).items())
        if n >= 3
    ]
    assert sorted_rows(basket_pairs(baskets)) == expected


def test_frequent_itemsets_match_brute_force(baskets, orders):
    counts = sum((count_itemsets(orders, size) for size in (2, 3, 4)), Counter())
    expected = [
        (list(keys), len(keys), n, n / len(orders))
        for keys, n in sorted(counts.items())
        if n >= 5
    ]
    assert any(size == 4 for _, size, _, _ in expected)
    assert sorted_rows(frequent_baskets(baskets)) == expected


def test_anchor_scores_match_reference_pagerank(baskets, orders):
    links = defaultdict(Counter)
    for keys in orders:
        for key, neighbor in permutations(keys, 2):
            links[key][neighbor] += 1
    iterations = 20 if baskets.large is None else 5
    scores = dict.fromkeys(links, 1 / len(links))
    for _ in range(iterations):
        contributions = {key: scores[key] / links[key].total() for key in links}
        incoming = {
            key: sum(contributions[neighbor] * n for neighbor, n in links[key].items())
            for key in links
        }
        scores = {key: 0.15 / len(links) + 0.85 * incoming[key] for key in links}
    expected = [
        (key, len(links[key]), pytest.approx(scores[key], rel=1e-11))
        for key in sorted(links)
    ]
    assert sorted_rows(rank_anchor_products(baskets, iterations)) == expected


def test_full_catalog_orders_are_not_expanded_into_pairs(spark):
    num_products = 100_000
    large_orders = spark.range(num_products).selectExpr(
        "explode(array(1L, 2L)) AS order_number", "id AS product_key"
    )
    baskets = build_baskets(large_orders.union(spark.sql("VALUES (3L, 5L), (3L, 6L)")))
    assert rows(basket_pairs(baskets), "product_a", "product_b", "orders") == [
        (5, 6, 3)
    ]
    anchors = rank_anchor_products(baskets, iterations=1).agg(
        F.min("partners"), F.max("partners"), F.sum("score")
    )
    assert rows(anchors) == [(num_products - 1, num_products - 1, pytest.approx(1))]


def test_overlapping_large_orders_match_cooccurrence_matrix(spark):
    incidence = np.random.default_rng(1).random((20, 5000)) < 0.11
    order_numbers, products = np.nonzero(incidence)
    baskets = build_baskets(
        spark.createDataFrame(
            pa.table({"order_number": order_numbers, "product_key": products})
        )
    )
    cooccurrence = (incidence.T.astype(np.float32) @ incidence).astype(np.int8)
    np.fill_diagonal(cooccurrence, 0)

    pairs = basket_pairs(baskets).select("product_a", "product_b", "orders").toPandas()
    expected = np.argwhere(np.triu(cooccurrence) >= 3)
    assert np.array_equal(
        pairs.sort_values(list(pairs)),
        np.column_stack([expected, cooccurrence[tuple(expected.T)]]),
    )
    partner_counts = dict(
        rows(rank_anchor_products(baskets, iterations=1), "product_key", "partners")
    )
    assert partner_counts == {
        key: n for key, n in enumerate((cooccurrence > 0).sum(axis=1)) if n
    }


def test_pairs_from_single_order_are_distributed_across_partitions(spark):
    order = materialize(
        spark.range(2000).selectExpr(
            "1L AS order_number", "id AS product_key", "2000L AS size"
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_sizes = dict(
            rows(
                generate_large_basket_pairs(order).groupBy(spark_partition_id()).count()
            )
        )
    assert sum(partition_sizes.values()) == 2000 * 1999 // 2
    assert max(partition_sizes.values()) < sum(partition_sizes.values()) / 2
