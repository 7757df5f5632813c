"""A size-bounded Bloom filter for pre-filtering rows before a join. Saturation only makes it less selective."""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col, expr, lit, xxhash64

# One 64-bit cell per inserted hash, up to 32 MB. Each hash sets three bits in its cell.
_MOST_CELLS = 1 << 22
_BIT_SHIFTS = (22, 28, 34)
# At this many hashes per cell, the false positive rate is about 50%.
_MAX_HASHES_PER_CELL = 32


def build_bloom_filter(hashes: DataFrame, count: int) -> Broadcast:
    """Build and broadcast the cells of a Bloom filter for a column of about `count` 64-bit hashes."""
    cells = np.zeros(min(1 << count.bit_length(), _MOST_CELLS), np.int64)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    masks = (
        hashes.toDF("hash")
        .groupBy(col("hash").bitwiseAND(len(cells) - 1))
        .agg(bit_or(expr(bits)))
        .toArrow()
    )
    cells[masks[0].to_numpy()] = masks[1].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(cells)


def might_contain(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership in the filter. False positives are possible, false negatives are not."""
    masks = np.bitwise_or.reduce([1 << (hashes >> shift & 63) for shift in _BIT_SHIFTS])
    return cells[hashes & (len(cells) - 1)] & masks == masks


def might_contain_doc_id(ids: DataFrame) -> Column:
    """Return a predicate that is false only if `doc_id` is definitely not in the materialized `ids`.

    The predicate is always true if there are enough ids to saturate the filter.
    """
    doc_id_hash = xxhash64(col("doc_id").cast("long"))
    count = ids.count()
    if count > _MAX_HASHES_PER_CELL * _MOST_CELLS:
        return lit(True)
    cells = build_bloom_filter(ids.select(doc_id_hash), count)

    @arrow_udf("boolean")
    def passes_filter(hashes: pa.Array) -> pa.Array:
        return pa.array(might_contain(cells.value, hashes.to_numpy()))

    # Mark as nondeterministic so that Spark does not infer the same filter for the other side of a join.
    return passes_filter.asNondeterministic()(doc_id_hash)
