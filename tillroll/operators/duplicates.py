"""Detect and remove duplicate keys and rows. All comparisons are null-safe."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    sqrt,
    struct,
    zeroifnull,
)

from tillroll.operators.frames import quoted
from tillroll.operators.joins import null_safe_lookup
from tillroll.operators.screening import KeyScreen
from tillroll.sizing import bounded_tasks
from tillroll.sources.scratch import materialize, materialize_with_total

_MIN_CHUNK_SIZE = 1000


class Duplicates(NamedTuple):
    """The distinct row `versions` of all duplicate keys with their `_copies` counts, and the duplicate totals."""

    versions: DataFrame
    duplicate_keys: int
    duplicate_rows: int


def duplicate_key_count(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single row with `duplicates`, the number of rows beyond the first for each key."""
    return _duplicate_counts_per_key(rows, keys).agg(
        zeroifnull(F.sum("surplus_rows")).alias("duplicates")
    )


def duplicate_row_count(rows: DataFrame) -> DataFrame:
    """Return a single row with `duplicates`, the number of exact duplicates excluding first occurrences."""
    return duplicate_key_count(rows, rows.columns)


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Return the exact duplicates: a row that occurs k times is returned k - 1 times."""
    return multiplied(_duplicate_counts_per_key(rows, rows.columns), "surplus_rows")


def multiplied(rows: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row by the count in `count_column`, and drop that column.

    Large counts are split into chunks, which are repartitioned across the cluster before being
    exploded, so the copies themselves are never shuffled. Using the square root of the count as the
    chunk size keeps both the number and the size of the chunks small.
    """
    count = col(count_column)
    chunk_size = greatest(ceil(sqrt(count)), lit(_MIN_CHUNK_SIZE))
    chunks = rows.filter(count > 0).withColumn(
        "_first", explode(sequence(lit(1), count, chunk_size))
    )
    chunk_end = least(col("_first") + chunk_size - 1, count)
    # Chunks are tiny until exploded, so set the partition count explicitly instead of leaving it to AQE.
    shuffled = chunks.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return shuffled.withColumn("_copy", explode(sequence("_first", chunk_end))).drop(
        count_column, "_first", "_copy"
    )


def duplicate_key_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence.

    Only keys and counts are shuffled to find the duplicate keys. There are usually few, and once they
    are materialized Spark knows their size and can filter the full rows without shuffling them.
    """
    duplicate_keys = materialize(_duplicate_counts_per_key(rows, keys).select(*keys))
    return null_safe_lookup(rows, duplicate_keys, keys, "left_semi")


def find_duplicates(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> Duplicates:
    """Find duplicate keys and exact duplicate rows, counting both during materialization.

    Identical rows share a key, so full rows are compared only for duplicate keys, which avoids a full-width
    shuffle of the table. Passing `row_count` skips the count used to size the shuffles.
    """
    with bounded_tasks(
        rows.sparkSession, rows.count() if row_count is None else row_count
    ):
        key_counts, num_key_duplicates = materialize_with_total(
            _duplicate_counts_per_key(rows, keys), col("surplus_rows")
        )
        candidates = (
            KeyScreen(key_counts, keys).candidates(rows) if num_key_duplicates else rows
        )
        matched = null_safe_lookup(
            candidates, key_counts.select(*keys), keys, "left_semi"
        )
        version_counts = matched.groupBy(*map(quoted, rows.columns)).agg(
            F.count("*").alias("_copies")
        )
        versions, num_row_duplicates = materialize_with_total(
            version_counts, col("_copies") - 1
        )
    return Duplicates(versions, num_key_duplicates, num_row_duplicates)


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per duplicate key, with its `surplus_rows` and its number of distinct `versions`."""
    versions = duplicate_key_rows(rows, keys).groupBy(*map(quoted, rows.columns))
    return (
        versions.agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(
            (F.sum("_copies") - 1).alias("surplus_rows"), F.count("*").alias("versions")
        )
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by `order_by`. Each task shuffles only its own latest row per key."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    )
    return latest.select(
        *(name if name in keys else f"_latest.{name}" for name in rows.columns)
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row ever seen for each key.

    Unlike the batch version, Spark's streaming deduplication shuffles every duplicate to the task that owns
    the key. Each task therefore first drops exact duplicates within its Arrow batches, which cuts the
    shuffle volume of a hot row by a factor of thousands.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates(list(keys))


def _duplicate_counts_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = rows.groupBy(*map(quoted, keys)).agg(
        (F.count("*") - 1).alias("surplus_rows")
    )
    return counts.filter(col("surplus_rows") > 0)
