"""Tests for dashboard datasets when there are too many buyers for a single task."""

from tests.support import rows, settings
from tests.workload import SINGLE_SHUFFLE_PARTITION_CONF, generate_star, recorded
from tillroll.plans.dashboard import dashboard_datasets


def test_task_count_scales_with_buyer_count(spark, tmp_path):
    with settings(spark, SINGLE_SHUFFLE_PARTITION_CONF), recorded(
        spark, tmp_path
    ) as metrics:
        kpi_cards = dashboard_datasets(generate_star(spark, 1_000_000))[
            "dashboard_kpi_cards"
        ]
    assert rows(kpi_cards, "buyers", "revenue_usd") == [(1_000_000, 1_000_000.0)] * 4
    assert metrics.most_rows_shuffled_to_a_task() < 600_000
