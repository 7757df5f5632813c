"""Limit task size so that more input produces more tasks rather than larger ones.

Sales compress to about ten bytes per row, and keys to less. At Spark's default split size one task gets over ten
million rows, and its hash tables and sort buffers use gigabytes of memory or spill to disk.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

_ROWS_PER_PARTITION = 500_000
_KEY_BYTES = 8
_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# The upper limit of each byte-size setting, as a fraction of the target task size.
_SIZE_SETTING_RATIOS = {
    "spark.sql.files.maxPartitionBytes": 1,
    "spark.sql.files.openCostInBytes": 1 / 16,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
}


class _SizingState:
    """A session's original settings, and the task sizes and partition counts requested by its running jobs."""

    def __init__(self, spark: SparkSession):
        parse_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        )
        self.asked: list[tuple[int, int]] = []
        self._conf = spark.conf
        self._own = {
            name: spark.conf.get(name, None)
            for name in (*_SIZE_SETTING_RATIOS, _INITIAL_PARTITIONS)
        }
        self._sizes = {
            name: parse_bytes(spark.conf.get(name)) for name in _SIZE_SETTING_RATIOS
        }
        self._partitions = int(
            self._own[_INITIAL_PARTITIONS] or spark.conf.get(_PARTITIONS)
        )

    def apply(self) -> None:
        """Apply the strictest requested limits, or restore the original settings if no requests remain."""
        settings = self._own
        if self.asked:
            task_sizes, partition_counts = zip(*self.asked)
            settings = {
                name: min(self._sizes[name], int(ratio * min(task_sizes)))
                for name, ratio in _SIZE_SETTING_RATIOS.items()
            }
            settings[_INITIAL_PARTITIONS] = max(self._partitions, *partition_counts)
        for name, value in settings.items():
            if value is None:
                self._conf.unset(name)
            else:
                self._conf.set(name, str(value))


_sizing_states: dict[int, _SizingState] = {}
_sizing_lock = Lock()


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Return the partition count for `rows` rows, for a lazy shuffle that runs when the caller triggers an action."""
    return max(int(spark.conf.get(_PARTITIONS)), rows // _ROWS_PER_PARTITION)


def estimated_rows(rows: DataFrame) -> int:
    """Estimate a row count for shuffle sizing from source file sizes, assuming each row is one 64-bit key.

    This avoids a scan but overestimates the count for wider rows; adaptive execution coalesces the extra partitions.
    Falls back to counting rows when Spark does not know the size of a source, such as a database.
    """
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )
    default_size_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return size_bytes // _KEY_BYTES if size_bytes < default_size_bytes else rows.count()


@contextmanager
def bounded_tasks(
    spark: SparkSession, rows: int = 0, megabytes: int = 8
) -> Iterator[None]:
    """Limit task input to about `megabytes` and size shuffles for `rows` rows, for actions run in this context.

    Stricter session settings are preserved. Contexts may nest or overlap across threads; the last to exit restores
    the original settings.
    """
    request = (megabytes << 20, rows // _ROWS_PER_PARTITION)
    with _sizing_lock:
        state = _sizing_states[id(spark)] = _sizing_states.get(
            id(spark)
        ) or _SizingState(spark)
        state.asked.append(request)
        state.apply()
    try:
        yield
    finally:
        with _sizing_lock:
            state.asked.remove(request)
            state.apply()
            if not state.asked:
                del _sizing_states[id(spark)]
