"""Fixed-size sketches that can be persisted and merged."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2^14 registers give a standard error below 1%, in at most 16 kB.
_REGISTER_BITS = 14


def distinct_count_sketch(keys: Column | str) -> Column:
    """Aggregate non-null integer `keys` into a HyperLogLog sketch for approximate distinct counts."""
    return hll_sketch_agg(keys, _REGISTER_BITS)
