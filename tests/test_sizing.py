"""Test that task size limits apply only within the bounded_tasks context manager."""

import pytest

from tests.support import settings
from tillroll.sizing import bounded_tasks

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_overlapping_contexts_keep_limits_and_restore_conf_on_error(spark):
    original_conf = spark.conf.getAll
    first_context = bounded_tasks(spark, 500_000_000)
    first_context.__enter__()
    with pytest.raises(ConnectionError), bounded_tasks(spark, 50_000_000, megabytes=32):
        assert (
            spark.conf.get(MAX_PARTITION_BYTES_KEY),
            spark.conf.get(INITIAL_PARTITION_NUM_KEY),
        ) == (str(8 << 20), "1000")
        first_context.__exit__(None, None, None)
        assert (
            spark.conf.get(MAX_PARTITION_BYTES_KEY),
            spark.conf.get(INITIAL_PARTITION_NUM_KEY),
        ) == (str(32 << 20), "100")
        raise ConnectionError
    assert spark.conf.getAll == original_conf


def test_preserves_stricter_session_settings(spark):
    with settings(
        spark, {MAX_PARTITION_BYTES_KEY: "1m", "spark.sql.shuffle.partitions": "900"}
    ), bounded_tasks(spark, 1_000_000):
        assert (
            spark.conf.get(MAX_PARTITION_BYTES_KEY),
            spark.conf.get(INITIAL_PARTITION_NUM_KEY),
        ) == (str(1 << 20), "900")
