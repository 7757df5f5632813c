"""Test recommendations on a purchase history too large for a single task."""

from datetime import date

from pyspark.sql.functions import col

from tests.support import settings
from tests.workload import SINGLE_SHUFFLE_PARTITION_CONF, generate_star, recorded
from tillroll.models.recommendations import product_recommendations


def test_shuffle_parallelism_scales_with_purchase_volume(spark, tmp_path):
    star = generate_star(spark, 1_000_000)
    star = star.with_sales(
        star.sales.withColumn("customer_key", col("customer_key") % 20_000)
    )
    with settings(spark, SINGLE_SHUFFLE_PARTITION_CONF), recorded(
        spark, tmp_path
    ) as workload:
        assert product_recommendations(star, date(2024, 1, 1)).count() == 5 * 20_000
    assert workload.most_rows_shuffled_to_a_task() < 600_000
