"""Test the shared DataFrame operators against expected results computed in Python."""

from collections import Counter
from datetime import date
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import get_physical_plan, rows, settings, sorted_rows
from tillroll.operators import duplicates
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup, null_safe_lookup
from tillroll.operators.series import fill_missing_months


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small test partitions are not merged into one."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def weighted_rows():
    rng = Random(1)
    return [
        (rng.choice(["hot", "hot", "hot", None, "rare"]), key, rng.randint(-3, 60))
        for key in range(400)
    ]


def test_duplicate_checks_treat_nulls_as_equal(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 1)],
        "key string, v int",
    )
    assert rows(duplicates.duplicate_key_count(df, ["key"])) == [(3,)]
    assert rows(duplicates.duplicate_row_count(df)) == [(2,)]
    assert sorted_rows(duplicates.duplicate_rows(df)) == [(None, 1), ("a", 1)]
    assert (
        sorted_rows(duplicates.duplicate_key_rows(df, ["key"]), "key")
        == [(None,)] * 2 + [("a",)] * 3
    )
    assert sorted_rows(duplicates.repeated_keys(df, ["key"])) == [
        (None, 1, 1),
        ("a", 2, 2),
    ]


def test_skewed_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates_df = duplicates.duplicate_rows(
        spark.range(30_500).select(lit("same").alias("text"))
    )
    rows_per_partition = [
        count for _, count in rows(duplicates_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(rows_per_partition) == 30_499
    assert len(rows_per_partition) >= min(spark.sparkContext.defaultParallelism, 2)


@pytest.mark.parametrize("join", [lookup, null_safe_lookup])
def test_lookup_uses_skew_join_when_table_cannot_be_broadcast(spark, join):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        fact_df = spark.range(0, 100_000, 1, 8).selectExpr(
            "id", "if(id % 10 > 0, 0, id) AS key"
        )
        joined_df = join(fact_df, fact_df.groupBy("key").count(), ["key"]).agg(
            F.sum("id"), F.max("count")
        )
        assert rows(joined_df) == [(sum(range(100_000)), 90_001)]
        assert "skew=true" in get_physical_plan(joined_df)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = Random(2).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(chain),
        *((99, leaf) for leaf in range(50, 150)),
        (7, 7),
        (-4, 8),
        (8, -4),
    ]
    expected = (
        {node: 1000 for node in range(1001, 1300)}
        | {node: 50 for node in range(51, 150)}
        | {8: -4}
    )
    result_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert sorted_rows(result_df) == sorted(expected.items())


def test_fills_missing_months_for_every_group(spark):
    november = date(2020, 11, 1)
    december = date(2020, 12, 1)
    january = date(2021, 1, 1)
    input_rows = [("a", november, 1), ("a", january, 2), (None, december, 3)]
    filled_df = fill_missing_months(
        spark.createDataFrame(input_rows, "team string, month_start date, n int"),
        ["team"],
    )
    zero_filled_rows = [("a", december, 0), (None, november, 0), (None, january, 0)]
    assert Counter(rows(filled_df)) == Counter(input_rows + zero_filled_rows)
