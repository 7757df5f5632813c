"""Tests for load-time duplicate detection when there are too many duplicate keys to broadcast."""

from tests.support import settings
from tests.workload import NO_BROADCAST_CONF, generate_star, recorded
from tillroll.operators.duplicates import find_duplicates
from tillroll.schemas import SALES


def test_shuffles_only_keys_for_unique_rows(spark, tmp_path):
    sales = generate_star(spark, 40_000).sales
    with settings(spark, NO_BROADCAST_CONF), recorded(spark, tmp_path) as metrics:
        duplicates = find_duplicates(
            sales.union(sales.filter("customer_key < 100")), SALES.key
        )
    assert (
        duplicates.duplicate_keys,
        duplicates.duplicate_rows,
        duplicates.versions.count(),
    ) == (100, 100, 100)
    assert metrics.shuffled_rows() < 45_000
