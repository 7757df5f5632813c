"""Register, write and read tables in the session catalog, for consumers that access data through a metastore."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.operators.frames import quoted
from tillroll.operators.star import Star
from tillroll.sources.tables import Table, Version


def register_table(table: Table, database: str, name: str) -> None:
    """Register the latest version of a stored table as `database.name`, with its partition column last.

    The table's directories become the partitions of an external catalog table, and the name is a view over the
    current ones. Readers therefore switch atomically, partition pruning applies, and no row is copied or deleted.
    """
    spark = table.spark
    version = table.version()
    partitioning = table.layout.partitioning
    schema = StructType.fromJson(version.schema).toNullable()
    partition_column = partitioning.name if partitioning else "_part"
    view = f"{quoted(database)}.{quoted(name)}"
    external_table = f"{quoted(database)}.{name}_files_{sha256((table.path + schema.json()).encode()).hexdigest()[:12]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({schema.toDDL()}, _write string, {partition_column} int) USING parquet"
        f" PARTITIONED BY (_write, {partition_column}) LOCATION {_sql_string_literal(f'{table.path}/_catalog')}"
    )

    def format_partition_spec(write_id: str, value: int) -> str:
        return f"PARTITION (_write = '{write_id}', {partition_column} = {value})"

    current_partitions = _catalog_partitions(version)
    values_by_write_id = defaultdict(list)
    if current_partitions:
        add_clauses = (
            f"{format_partition_spec(*key)} LOCATION {_sql_string_literal(f'{table.path}/{folder}')}"
            for key, folder in current_partitions.items()
        )
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(add_clauses)}"
        )
    for write_id, value in current_partitions:
        values_by_write_id[write_id].append(str(value))
    predicate = " OR ".join(
        f"_write = '{write_id}' AND {partition_column} IN ({', '.join(values)})"
        for write_id, values in values_by_write_id.items()
    )
    view_columns = [
        *map(quoted, schema.names),
        *([partition_column] if partitioning else []),
    ]
    view_query = f"SELECT {', '.join(view_columns)} FROM {external_table} WHERE {predicate or 'false'}"
    if is_registered_as(table, database, name):
        spark.sql(f"ALTER VIEW {view} AS {view_query}")
    else:
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT {_sql_string_literal(table.path)} AS {view_query}"
        )

    # Keep the previous version's partitions for queries that are still being planned.
    previous_partitions, older_partitions = (
        _catalog_partitions(table.version(max(version.number - offset, 0)))
        for offset in (1, 2)
    )
    if stale_keys := older_partitions.keys() - previous_partitions.keys():
        spark.sql(
            f"ALTER TABLE {external_table} DROP IF EXISTS {', '.join(format_partition_spec(*key) for key in stale_keys)}"
        )


def is_registered_as(table: Table, database: str, name: str) -> bool:
    """Return whether `database.name` exists and currently points to this table."""
    catalog = table.spark.catalog
    view = f"{quoted(database)}.{quoted(name)}"
    return (
        catalog.tableExists(view) and catalog.getTable(view).description == table.path
    )


def save_tables(tables: Mapping[str, DataFrame], database: str) -> None:
    """Overwrite the named tables in an existing catalog `database`."""
    for name, df in tables.items():
        df.write.mode("overwrite").saveAsTable(f"{database}.{name}")


def catalog_star(spark: SparkSession, database: str) -> Star:
    """Return the five tables of a catalog `database` as a star schema that any report can run on."""
    return Star(lambda name: spark.table(f"{database}.{name}"))


def save_bucketed(
    df: DataFrame,
    table: str,
    bucket_by: str,
    num_buckets: int,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Overwrite a catalog table, bucketed so that joins and aggregations on `bucket_by` avoid a shuffle.

    Such jobs read each bucket in a single task, so choose an evenly distributed key, never the skewed store key.
    """
    writer = (
        df.hint("rebalance", *partition_by, bucket_by)
        .write.mode("overwrite")
        .partitionBy(*partition_by)
    )
    writer.bucketBy(num_buckets, bucket_by).sortBy(bucket_by, *sort_by).saveAsTable(
        table
    )


def _catalog_partitions(version: Version) -> dict[tuple[str, int], str]:
    """Return a version's directories, keyed by write ID and partition value."""
    return {
        (folder.partition("/")[0], value): folder
        for value, folders in version.partitions().items()
        for folder in folders
    }


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
