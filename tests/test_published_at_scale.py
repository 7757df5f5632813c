"""Test that reading all published tables and views limits concurrency so broadcasts do not accumulate."""

from tests.support import make_sale, make_star
from tests.workload import recorded
from tillroll.plans.load import replace_tables
from tillroll.plans.views import publish, published_metrics


def test_published_metrics_reads_all_relations_with_at_most_two_concurrent_queries(
    spark, warehouse, tmp_path
):
    replace_tables(make_star(spark, [make_sale(quantity=3)]).tables(), warehouse)
    database = publish(warehouse, "in_turn")
    with recorded(spark, tmp_path) as workload:
        metrics = published_metrics(spark, database)
    assert len(metrics) == 18 and metrics["v_month_on_month_revenue"] == (1, 3.0)
    assert workload.most_queries_at_once() <= 2
