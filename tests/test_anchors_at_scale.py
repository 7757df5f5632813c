"""Tests for product ranking when there are too many products for a regular broadcast join."""

import pytest

from tests.support import settings, sorted_rows
from tests.workload import NO_BROADCAST_CONF, recorded
from tillroll.models.anchors import rank_anchor_products
from tillroll.models.baskets import build_baskets


@pytest.fixture(scope="module")
def baskets(spark):
    lines = spark.range(8000).selectExpr(
        "id div 20 AS order_number", "pmod(xxhash64(id), 500) - 250 AS product_key"
    )
    return build_baskets(lines)


def test_links_are_not_reshuffled_each_iteration(spark, baskets, tmp_path, monkeypatch):
    monkeypatch.setattr("tillroll.operators.joins._BROADCAST_ROWS", 0)
    with settings(spark, NO_BROADCAST_CONF), recorded(spark, tmp_path) as metrics:
        ranked = rank_anchor_products(baskets, iterations=4).collect()
    assert sum(row.score for row in ranked) == pytest.approx(1)
    assert metrics.shuffled_rows() < 2 * sum(row.partners for row in ranked)


def test_scores_are_unchanged_when_packed_contributions_exceed_broadcast_limit(
    baskets, monkeypatch
):
    expected = [
        pytest.approx(row, rel=1e-11)
        for row in sorted_rows(rank_anchor_products(baskets, iterations=2))
    ]
    monkeypatch.setattr("tillroll.models.link_matrix._BROADCAST_PRODUCTS", 0)
    assert sorted_rows(rank_anchor_products(baskets, iterations=2)) == expected
