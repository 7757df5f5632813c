"""Hand texts to numpy code in slices of bounded size, and build Arrow columns from its results."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough for numpy's working arrays to stay near the processor's cache.
SLICE_BYTES = 1 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 8 << 20
_BYTES_PER_ROW = 64

Columns = Mapping[str, object]


def sanitize_text(column: str = "text") -> Column:
    """A text column that is never null and always valid UTF-8."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that the operators read."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """`id_and_text` of the rows that have an id. Others cannot be referred to, so nothing is compared with them."""
    return select_id_and_text(docs).where(col("doc_id").isNotNull())


def with_text_hash(docs: DataFrame) -> DataFrame:
    """Add `text_hash`, which tells apart different texts that were given the same id."""
    return docs.withColumn("text_hash", xxhash64("text"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Unless the session has its own limit, keep the batches sent to Python small even when texts are long."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, str(_MAX_BATCH_BYTES))


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema that Spark expects for these columns."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns | list[tuple]],
    ddl: str,
    sized_by: str | None = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `function` to runs of rows that hold about `slice_bytes` in one column, or else to whole batches.

    It returns the columns of `ddl` by name, or a list of rows. Every task has its own copy of `function`.
    """
    schema = arrow_schema(ddl)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for part in (
                slice_by_bytes(batch[sized_by], slice_bytes)
                if sized_by
                else [slice(None)]
            ):
                yield to_record_batch(function(batch[part]), schema)
        # The worker may now idle beside others for a long time.
        pa.default_memory_pool().release_unused()

    task.__name__ = getattr(function, "func", function).__name__
    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(task, ddl)


def to_record_batch(result: Columns | list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Columns by name, or a list of rows, as a batch."""
    if isinstance(result, list):
        result = {
            name: [row[place] for row in result]
            for place, name in enumerate(schema.names)
        }
    return pa.RecordBatch.from_pydict(result, schema)


def slice_by_bytes(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Runs of rows with about `slice_bytes` each. A longer value is never cut."""
    filled = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    return [
        slice(*ends)
        for ends in pairwise(find_run_offsets(filled // slice_bytes).tolist())
    ]


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the bounds of each string among them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of `data` between neighbouring `bounds`, which count its items, without a copy."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The `values` between neighbouring `bounds`, as one list each."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several runs begins when they lie end to end, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, followed by the number of values."""
    begins = np.ones(len(values) + 1, bool)
    begins[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(begins)
