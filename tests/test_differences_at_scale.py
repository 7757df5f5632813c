"""Tests that comparing loads by checksum first reduces shuffling without missing differences."""

from pyspark.sql.functions import expr

from tests.support import make_sale, settings, sorted_rows, make_star
from tests.workload import (
    NO_BROADCAST_CONF,
    SINGLE_SHUFFLE_PARTITION_CONF,
    generate_star,
    recorded,
)
from tillroll.quality.differences import compare_tables
from tillroll.schemas import SALES
from tillroll.sizing import estimated_rows
from tillroll.sources.scratch import materialize


def test_unchanged_rows_are_not_shuffled(spark, tmp_path):
    old = generate_star(spark, 40_000).sales
    new = old.withColumn("quantity", expr("if(customer_key = 9, 2, quantity)"))
    with settings(spark, NO_BROADCAST_CONF), recorded(spark, tmp_path) as metrics:
        assert sorted_rows(compare_tables(old, new, SALES)) == [
            (2, 1, "changed", 1, 1, "quantity")
        ]
    assert metrics.shuffled_rows() < 25_000


def test_checksums_detect_null_position_and_handle_overflow(spark):
    duplicates = [
        make_sale(order_number=number) for number in (2, 3) for _ in range(20_000)
    ]
    old = [make_sale(customer_key=None, store_key=7), *duplicates]
    new = [make_sale(customer_key=7, store_key=None), *duplicates[:-1]]
    assert sorted_rows(
        compare_tables(make_star(spark, old).sales, make_star(spark, new).sales, SALES)
    ) == [
        (1, 1, "changed", 1, 1, "customer_key,store_key"),
        (3, 1, "changed", 20_000, 19_999, ""),
    ]


def test_comparison_scans_each_input_twice_and_distributes_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillroll.sizing._ROWS_PER_PARTITION", 10_000)
    old = materialize(generate_star(spark, 40_000).sales)
    new = materialize(
        old.withColumn("quantity", expr("if(customer_key = 9, 2, quantity)"))
    )
    small_partitions_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(
        spark, SINGLE_SHUFFLE_PARTITION_CONF | small_partitions_conf
    ), recorded(spark, tmp_path) as metrics:
        assert sorted_rows(compare_tables(old, new, SALES)) == [
            (2, 1, "changed", 1, 1, "quantity")
        ]
    assert metrics.most_rows_shuffled_to_a_task() < 4_000
    assert metrics.rows_read() // 80_000 == 2


def test_row_estimate_falls_back_to_count_when_size_is_unknown(spark):
    assert (
        estimated_rows(
            spark.sparkContext.parallelize([(1,), (2,), (2,)], 1).toDF("key long")
        )
        == 3
    )


def test_handles_empty_inputs_null_keys_and_duplicates(spark):
    empty_df = materialize(make_star(spark, []).sales)
    null_key_df = materialize(
        make_star(spark, [make_sale(order_number=None, currency_code=None)] * 2).sales
    )
    assert (
        sorted_rows(compare_tables(empty_df, empty_df, SALES))
        == sorted_rows(compare_tables(null_key_df, null_key_df, SALES))
        == []
    )
    assert sorted_rows(compare_tables(empty_df, null_key_df, SALES)) == [
        (None, 1, "added", 0, 2, None)
    ]
    assert sorted_rows(compare_tables(null_key_df, null_key_df.limit(1), SALES)) == [
        (None, 1, "changed", 2, 1, "")
    ]
