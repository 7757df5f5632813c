"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old data before the new data is durable. Instead, each write goes
to a new directory and is committed by a numbered JSON manifest that lists the table's directories::

    sales/_versions/0000000002.json
    sales/write-5c1e.../order_month=202401/part-....parquet

A job that fails before writing the manifest leaves the table unchanged, and active readers keep the snapshot
they opened. This module never deletes data; retention jobs can use `unused_folders` to find what is safe to
delete. Each table supports one writer at a time.
"""

import json
import logging
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id
from pyspark.sql.types import StructType

from tillroll.operators.duplicates import latest_per_key
from tillroll.operators.frames import union_all
from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.filesystem import Folder

_log = logging.getLogger(__name__)

_WRITE_PREFIX = "write-"
# Compact a partition's small directories once its directory count exceeds this limit.
_MAX_FOLDERS = 12
# Merge deltas into the base once they exceed this fraction of its row count, which bounds write amplification.
_COMPACTION_RATIO = 0.25
# A row group is the smallest unit a task can read. This size holds about a million sales rows.
_ROW_GROUP_BYTES = 8 << 20

VersionMetadata = Mapping[str, str | int | Mapping[str, int] | None]


@dataclass(frozen=True)
class Partitioning:
    """Partition spec for `name=value` directories. `value` must return a non-null integer column."""

    name: str
    value: Callable[[], Column]


@dataclass(frozen=True)
class Layout:
    """Physical table layout, used for partition pruning and data skipping.

    `cluster_by` limits each file to a narrow range of those columns, making Parquet min/max statistics
    selective. `bloom_filters` speed up lookups on unsorted columns.
    """

    partitioning: Partitioning | None = None
    cluster_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()

    def write(
        self,
        df: DataFrame,
        path: str,
        metrics: Sequence[Column] = (),
        carried: DataFrame | None = None,
    ) -> dict[str, int]:
        """Write `df` to a new directory, splitting large partitions across tasks and coalescing small ones.

        Returns the values of the named aggregates in `metrics`. They are observed in the write tasks, which Spark
        counts once even if they are retried. `carried` holds additional rows read directly from files with this
        layout. These are already colocated by partition, so they are shuffled only for clustering.
        """
        exprs = (
            {self.partitioning.name: self.partitioning.value()}
            if self.partitioning
            else {}
        )
        partition_cols = list(exprs)
        df, *carried_dfs = (
            part.withColumns(exprs) if exprs else part
            for part in (df, carried)
            if part is not None
        )
        if partition_cols and not self.cluster_by:
            df = df.hint("rebalance", *partition_cols)
        df = union_all([df, *carried_dfs])
        if self.cluster_by:
            sort_cols = [*partition_cols, *self.cluster_by]
            # Break ties on the source partition ID so that even exact duplicates can be spread across tasks.
            ranged_df = df.withColumn(
                "_origin", spark_partition_id()
            ).repartitionByRange(*sort_cols, "_origin")
            df = ranged_df.drop("_origin").sortWithinPartitions(*sort_cols)
        observation = Observation()
        if metrics:
            df = df.observe(observation, *metrics)
        options = {
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in self.bloom_filters
        }
        writer = df.write.option(
            "parquet.bloom.filter.adaptive.enabled", "true"
        ).options(**options)
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            *partition_cols
        ).parquet(path)
        return observation.get if metrics else {}


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed."""

    schema: dict
    folders: list[str]
    measured: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Version:
    """A table snapshot. `marks` holds commit metadata, which jobs use to track their progress.

    Only upserts set `key`. In that case, the first directory is the base and the rest are deltas.
    """

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    marks: VersionMetadata = field(default_factory=dict)
    key: Sequence[str] = ()
    base_rows: int = 0
    changed_rows: int = 0

    def partitions(self) -> dict[int, list[str]]:
        """Group directories by partition value. An unpartitioned table has only partition 0."""
        folders = defaultdict(list)
        for name in self.folders:
            folders[_parse_partition_value(name)].append(name)
        return folders


class Table:
    """A versioned table. Metadata is committed atomically with the data and carries over to later versions.

    The `on_commit` callback receives the table after every commit, to keep a catalog in sync.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout = Layout(),
        on_commit: Callable[["Table"], None] = lambda table: None,
    ):
        self.spark = spark
        self.layout = layout
        self._announce = on_commit
        self._folder = Folder(spark, path)

    @property
    def path(self) -> str:
        return self._folder.path

    def version(self, number: int | None = None) -> Version:
        """Load version `number`, defaulting to the latest. Version 0 represents a table with no commits."""
        if number is None:
            number = self._latest_number()
        return (
            Version(**json.loads(self._folder.read_text(_version_file(number))))
            if number
            else Version()
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._has_version(1)

    def has(self, metadata: VersionMetadata) -> bool:
        """Return whether the latest version contains `metadata`, so a restarted job can detect its own commit."""
        return metadata.items() <= self.version().marks.items()

    def announce(self) -> None:
        """Sync the catalog. Restarted jobs call this in case the previous run stopped right after committing."""
        self._announce(self)

    def read(
        self,
        partitions: Collection[int] | None = None,
        version: Version | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read `version`, defaulting to the latest. If `partitions` is given, only their files are listed.

        The `where` predicate may reference the partition column to enable partition pruning.
        """
        version = version or self.version()
        if not version.number:
            raise FileNotFoundError(f"No table has been stored at {self.path}.")
        folders = [
            name
            for name in version.folders
            if partitions is None or _parse_partition_value(name) in partitions
        ]
        df = (
            self._standing(version).drop("_version", "_removed")
            if version.key
            else self._scan(version, folders)
        )
        df = df if where is None else df.filter(where)
        return (
            df.drop(self.layout.partitioning.name) if self.layout.partitioning else df
        )

    def stage(
        self,
        df: DataFrame,
        metrics: Sequence[Column] = (),
        carried: DataFrame | None = None,
    ) -> StagedWrite:
        """Write `df` without committing it, collecting the aggregates in `metrics` during the write."""
        write_dir = f"{_WRITE_PREFIX}{uuid4().hex}"
        metric_values = self.layout.write(
            df, f"{self.path}/{write_dir}", metrics, carried
        )
        folders = [write_dir]
        if self.layout.partitioning:
            folders = [
                f"{write_dir}/{name}"
                for name in self._folder.names(write_dir)
                if "=" in name
            ]
        return StagedWrite(df.schema.jsonValue(), folders, metric_values)

    def publish(
        self, staged: StagedWrite, metadata: VersionMetadata | None = None
    ) -> None:
        """Commit a staged write, replacing the table's contents."""
        self._commit(self.version(), staged, [], metadata)

    def replace(self, df: DataFrame, metadata: VersionMetadata | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._commit(self.version(), self.stage(df), [], metadata)

    def append(self, df: DataFrame, metadata: VersionMetadata | None = None) -> None:
        """Append `df`, creating the table if needed. Schemas are merged, and missing columns are filled with null.

        If a partition has too many directories, the small ones are compacted to keep the count bounded.
        """
        base = self.version()
        version = self._commit(
            base, self.stage(self._widen(df, base)), base.folders, metadata
        )
        fragmented = (
            folders
            for folders in version.partitions().values()
            if len(folders) > _MAX_FOLDERS
        )
        self._gather(
            version,
            [name for folders in fragmented for name in self._small_ones(folders)],
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[int],
        base: Version,
        carried: DataFrame | None = None,
    ) -> None:
        """Overwrite `partitions` with `df`, leaving the files of all other partitions untouched.

        `base` is the version that `df` was derived from. If another job has committed since, this raises
        `FileExistsError` to prevent a lost update. `carried` holds existing rows of those partitions to
        retain alongside `df`; they are copied by the tasks that read them.
        """
        retained = [
            name
            for name in base.folders
            if _parse_partition_value(name) not in partitions
        ]
        self._commit(base, self.stage(self._widen(df, base), carried=carried), retained)

    def upsert(
        self, df: DataFrame, key: Sequence[str], removed: str | None = None
    ) -> None:
        """Upsert one row per `key`, deleting keys for which the boolean column `removed` is true.

        Intended for small, frequent streaming writes to a table that receives only upserts.
        Only `df` is written, as a delta. Deltas are compacted periodically and are merged into the base only
        once they exceed a fraction of its row count.
        """
        version = self.version()
        delta_df = (
            df.withColumnRenamed(removed, "_removed")
            if removed
            else df.withColumn("_removed", lit(False))
        )
        version = self._with_changes(
            version, delta_df.withColumn("_version", lit(version.number + 1)), key
        )
        if version.changed_rows > _COMPACTION_RATIO * version.base_rows:
            version = self._with_changes(
                replace(version, folders=[]), self._standing(version), key
            )
        elif len(version.folders) > _MAX_FOLDERS:
            base = replace(version, folders=version.folders[:1], changed_rows=0)
            version = self._with_changes(base, self._latest_changes(version), key)
        self._record(version)

    def compact(self) -> None:
        """Compact partitions that span multiple directories. Skips upsert tables, which compact on write."""
        version = self.version()
        fragmented = (
            folders
            for folders in version.partitions().values()
            if len(folders) > 1 and not version.key
        )
        self._gather(version, [name for folders in fragmented for name in folders])

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List directories not referenced by the last `keep_versions` versions. Call only when no job is writing."""
        if keep_versions < 1:
            raise ValueError("The latest version is always in use.")
        latest = self._latest_number()
        version_numbers = range(max(latest - keep_versions, 0) + 1, latest + 1)
        used = {
            name for number in version_numbers for name in self.version(number).folders
        }
        used_write_dirs = {name.partition("/")[0] for name in used}
        unused = []
        for write_dir in (
            name for name in self._folder.names() if name.startswith(_WRITE_PREFIX)
        ):
            if write_dir in used_write_dirs:
                unused += {
                    f"{write_dir}/{name}"
                    for name in self._folder.names(write_dir)
                    if "=" in name
                } - used
            else:
                unused.append(write_dir)
        return sorted(f"{self.path}/{name}" for name in unused)

    def _has_version(self, number: int) -> bool:
        return self._folder.contains(_version_file(number))

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so this takes O(log n) probes."""
        upper = 1
        while self._has_version(upper):
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                lo=upper // 2 + 1,
                key=lambda n: not self._has_version(n),
            )
            - 1
        )

    def _scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        """Read the given directories of a version, including the partition column if there is one."""
        schema = StructType.fromJson(version.schema)
        if self.layout.partitioning:
            schema.add(self.layout.partitioning.name, "integer")
        if not folders:
            return self.spark.range(0).select(
                *(lit(None).cast(col.dataType).alias(col.name) for col in schema)
            )
        # Partitions live under different write directories, which Spark would otherwise treat as separate tables.
        reader = self.spark.read.schema(schema).options(
            basePath=self.path, ignoreInvalidPartitionPaths=True
        )
        return reader.parquet(*(f"{self.path}/{name}" for name in folders))

    def _widen(self, df: DataFrame, base: Version) -> DataFrame:
        return union_all([self.read((), base), df]) if base.number else df

    def _small_ones(self, folders: Sequence[str]) -> list[str]:
        """Select directories to compact: the smallest half, then more while each is at most the total size so far."""
        candidates, total_size = [], 0
        for size, name in sorted((self._folder.size(name), name) for name in folders):
            if len(candidates) >= len(folders) // 2 and size > total_size:
                break
            candidates.append(name)
            total_size += size
        return candidates

    def _gather(self, version: Version, folders: list[str]) -> None:
        if folders:
            df = self.read(version=replace(version, folders=folders))
            self._commit(
                version, self.stage(df), sorted(set(version.folders) - set(folders))
            )

    def _with_changes(
        self, version: Version, df: DataFrame, key: Sequence[str]
    ) -> Version:
        """Stage `df` as a delta on `version`, or as its base if the version has no directories."""
        staged = self.stage(df, [count("*").alias("rows")])
        row_count = staged.measured["rows"]
        counts = (
            (version.base_rows, version.changed_rows + row_count)
            if version.folders
            else (row_count, 0)
        )
        return Version(
            version.number,
            staged.schema,
            version.folders + staged.folders,
            version.marks,
            key,
            *counts,
        )

    def _latest_changes(self, version: Version) -> DataFrame:
        return latest_per_key(
            self._scan(version, version.folders[1:]), version.key, ["_version"]
        )

    def _standing(self, version: Version) -> DataFrame:
        """Merge the base with the latest delta per key and drop deleted rows. Only the deltas are aggregated."""
        df = self._scan(version, version.folders[:1])
        if version.folders[1:]:
            delta_keys_df = self._scan(version, version.folders[1:]).select(
                *version.key
            )
            join_condition = [
                df[name].eqNullSafe(delta_keys_df[name]) for name in version.key
            ]
            unchanged_df = df.join(
                broadcast_if_small(delta_keys_df, version.changed_rows),
                join_condition,
                "left_anti",
            )
            df = unchanged_df.unionByName(self._latest_changes(version))
        return df.filter(~F.col("_removed"))

    def _commit(
        self,
        base: Version,
        staged: StagedWrite,
        retained: list[str],
        metadata: VersionMetadata | None = None,
    ) -> Version:
        return self._record(
            Version(
                base.number,
                staged.schema,
                retained + staged.folders,
                {**base.marks, **(metadata or {})},
            )
        )

    def _record(self, pending: Version) -> Version:
        """Commit `pending` as the next version. Its number must still be that of its parent version."""
        version = replace(pending, number=pending.number + 1)
        self._folder.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        _log.info(
            "%s: version %d has %d folders",
            self.path,
            version.number,
            len(version.folders),
        )
        self.announce()
        return version


def changed_partitions(old_version: Version, new_version: Version) -> set[int]:
    """Return the partitions that were written or emptied between two versions of a partitioned table."""
    return {
        _parse_partition_value(name)
        for name in set(old_version.folders) ^ set(new_version.folders)
    }


def _parse_partition_value(folder: str) -> int:
    """Parse the partition value from a directory name, returning 0 for an unpartitioned table."""
    return int(folder.partition("=")[2] or 0)


def _version_file(number: int) -> str:
    return f"_versions/{number:010d}.json"
