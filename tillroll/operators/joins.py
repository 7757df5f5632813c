"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

PARTITION_COUNT_UPPER_BOUND = 1 << 24
# Assumes a key and one or two numeric columns per row: about 50 MB as a hash table.
_BROADCAST_ROWS = 1_000_000


def lookup(
    rows: DataFrame, per_key: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a DataFrame aggregated by the join keys.

    Spark broadcasts `per_key` if it is below the session's broadcast threshold. Otherwise, AQE splits
    skewed partitions across tasks, but only if both sides come directly from a shuffle, and an
    aggregate on the join key would reuse its existing partitioning. The `coalesce` merges no
    partitions: it only hides that partitioning from the planner.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return rows.join(per_key.coalesce(PARTITION_COUNT_UPPER_BOUND), keys, how)


def null_safe_lookup(
    rows: DataFrame, per_key: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `lookup`, but treat null keys as equal, as `groupBy` does."""
    key_aliases = {key: f"_key_{position}" for position, key in enumerate(on)}
    right = per_key.withColumnsRenamed(key_aliases).coalesce(
        PARTITION_COUNT_UPPER_BOUND
    )
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in key_aliases.items()
    ]
    return rows.join(right, join_conditions, how).drop(*key_aliases.values())


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to narrow `rows` if the known `row_count` is small, to avoid a shuffle join."""
    return broadcast(rows) if row_count <= _BROADCAST_ROWS else rows
