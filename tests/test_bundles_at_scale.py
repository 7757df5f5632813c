"""Tests for product pair generation when there are too many baskets for a single task."""

from tests.support import rows, settings
from tests.workload import SINGLE_SHUFFLE_PARTITION_CONF, generate_star, recorded
from tillroll.models.baskets import build_baskets
from tillroll.models.bundles import basket_pairs


def test_task_count_scales_with_pair_count(spark, tmp_path):
    known_pair_lines = spark.range(-3, 0).selectExpr("id", "explode(array(-2L, -1L))")
    sales = (
        generate_star(spark, 1_000_000)
        .sales.select("order_number", "product_key")
        .union(known_pair_lines)
    )
    with settings(spark, SINGLE_SHUFFLE_PARTITION_CONF), recorded(
        spark, tmp_path
    ) as metrics:
        pairs = rows(
            basket_pairs(build_baskets(sales)), "product_a", "product_b", "orders"
        )
    assert (-2, -1, 3) in pairs
    assert metrics.most_rows_shuffled_to_a_task() < 800_000
