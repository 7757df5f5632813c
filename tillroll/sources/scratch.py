"""Room for intermediate results in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.filesystem import TemporaryFolder

# Parquet options for megabyte-sized rows. By default the writer buffers 100 rows before checking their size.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of that setting's previous values, one for each checkpoint write in progress.
_saved_settings: dict[int, list[str]] = defaultdict(list)
_settings_lock = Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory accessible to all executors. It is deleted when the application exits."""
    return _create_temp_folder(spark, purpose).path


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Compute `df` once, write it to shared storage and read it back.

    The result survives executor loss, has no lineage, and gives the planner accurate size statistics, so
    it is broadcast in joins exactly when it is small enough. `options` are passed to the Parquet writer.
    """
    return _write_and_read_back(
        df, _create_temp_folder(df.sparkSession, "step"), options
    )


def materialize_with_total(df: DataFrame, amount: Column) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with the sum of `amount`, collected as an observed metric during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.sum(amount).alias("total")))
    return materialized_df, observation.get["total"] or 0


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` and immediately delete its upstream shuffle files, which are no longer needed."""
    return IterationCheckpoints().advance(df)


class IterationCheckpoints:
    """Checkpoints for an iterative computation. At most two are on disk at any time."""

    def __init__(self):
        self._current: TemporaryFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint `df`, then delete its shuffle files and the previous checkpoint, which must not be read again."""
        folder = _create_temp_folder(df.sparkSession, "step")
        with _shuffle_cleanup_enabled(df.sparkSession):
            materialized_df = _write_and_read_back(df, folder)
        if self._current:
            self._current.discard()
        self._current = folder
        return materialized_df


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    with _settings_lock:
        _saved_settings[id(spark)].append(spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _saved_settings[id(spark)].pop())


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local_mode(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return TemporaryFolder(
        spark, checkpoint_dir or tempfile.gettempdir(), f"tillroll-{purpose}"
    )


def _write_and_read_back(
    df: DataFrame, folder: TemporaryFolder, options: Mapping[str, str] | None = None
) -> DataFrame:
    path = f"{folder.path}/rows"
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
