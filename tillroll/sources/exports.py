"""Read a directory of exports.

For each of the five tables the directory contains its CSV file, or `raw_<table>.parquet` with dates and amounts
still as strings. It may also contain `sales_feed.parquet`, `customer_feed.parquet` and `export_files.parquet`.
Each can be a single file or a directory of files. Schemas are explicit, which avoids a schema inference pass.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean
from tillroll.operators.star import Star
from tillroll.schemas import (
    BRANCH_FILES_SCHEMA,
    CUSTOMER_FEED_SCHEMA,
    SALES_FEED_SCHEMA,
    TABLES,
)
from tillroll.sources.csv import read_csv_export
from tillroll.sources.filesystem import Folder


def read_export(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one raw export from its CSV file if present, otherwise from Parquet."""
    spec = TABLES[name]
    if Folder(spark, source).contains(spec.file_name):
        return read_csv_export(spark, source, spec)
    return spark.read.schema(spec.export_schema).parquet(f"{source}/raw_{name}.parquet")


def read_exports(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read all five raw exports, keyed by table name."""
    return {name: read_export(spark, source, name) for name in TABLES}


def read_star(spark: SparkSession, source: str) -> Star:
    """Return the exports as a star schema, cleaned on read. Unparseable dates and amounts become null."""
    return Star(lambda name: clean(read_export(spark, source, name), TABLES[name]))


def read_sales_feed(spark: SparkSession, source: str) -> DataFrame:
    """Read the sales feed, in which each message is a full snapshot of one order line."""
    return spark.read.schema(SALES_FEED_SCHEMA).parquet(f"{source}/sales_feed.parquet")


def read_customer_feed(spark: SparkSession, source: str) -> DataFrame:
    """Read the customer feed, in which each message is a full snapshot of one customer."""
    return spark.read.schema(CUSTOMER_FEED_SCHEMA).parquet(
        f"{source}/customer_feed.parquet"
    )


def read_branch_files(
    spark: SparkSession, source: str, name: str = "export_files"
) -> DataFrame:
    """Read branch-submitted CSV files as binary, one row per file. Later submissions are named `correction_files`."""
    return spark.read.schema(BRANCH_FILES_SCHEMA).parquet(f"{source}/{name}.parquet")
