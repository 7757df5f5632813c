"""Helpers for reading file streams and running streaming queries that write to the warehouse."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.scratch import is_local_mode
from tillroll.sources.warehouse import Warehouse

# These jobs accept arbitrarily late data, so there is no watermark to evict state. State grows with the
# number of keys, so store it on disk in RocksDB rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int = 16 << 30
) -> DataFrame:
    """Stream Parquet files from `path`, with a soft limit of `max_batch_bytes` per micro-batch."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_batch_bytes, recursiveFileLookup=True
    )
    return reader.parquet(path)


def start_job(
    name: str,
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    interval: str | None,
) -> StreamingQuery:
    """Start or resume the streaming job `name`, checkpointing in the warehouse alongside its output tables.

    With a trigger `interval` such as `5 minutes`, the query runs until stopped. Otherwise it processes all
    available data and terminates, which suits scheduled runs. The state's shuffle partition count is fixed
    on the first run, so configure it for the expected state size.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    defaults = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _default_settings(spark, defaults):
        return writer.option(
            "checkpointLocation", f"{warehouse.root}/_streams/{name}"
        ).start()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the context to avoid recomputing it when writing to multiple tables."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
