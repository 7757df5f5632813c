"""Query entry points for the batch jobs. Each runs a job on an export directory and returns its output.

`target` is the warehouse directory. If omitted, the job writes to a temporary warehouse under
`spark.checkpoint.dir`, which lasts only for the lifetime of the application.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.concurrency import run_concurrently
from tillroll.operators import history
from tillroll.operators.frames import stack_labelled, union_all
from tillroll.plans import conform, intake, summaries
from tillroll.plans.dashboard import refresh_dashboard
from tillroll.plans.layout import monthly_table_stats, write_clustered
from tillroll.plans.load import load_exports
from tillroll.plans.views import publish, published_metrics, view_row_counts
from tillroll.quality.differences import compare_tables
from tillroll.schemas import BRANCH_DATASETS, CUSTOMERS, PRODUCTS, SALES
from tillroll.sources import branch_files
from tillroll.sources.exports import (
    read_branch_files,
    read_customer_feed,
    read_export,
    read_exports,
    read_sales_feed,
    read_star,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Warehouse, open_star


def clean_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the sales table, parsing dates and adding delivery time and flag. Invalid dates fail the job."""
    return _load_table(spark, source, target, "sales")


def clean_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the products table, parsing cost and price as numbers. Unparseable amounts fail the job."""
    return _load_table(spark, source, target, "products")


def clean_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the customers table, parsing birthdays as dates. Unparseable birthdays become null."""
    return _load_table(spark, source, target, "customers")


def clean_stores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the stores table, parsing opening dates. Unparseable dates become null."""
    return _load_table(spark, source, target, "stores")


def clean_exchange_rates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the exchange rates table, parsing dates. Unparseable dates become null."""
    return _load_table(spark, source, target, "exchange_rates")


def write_clustered_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write sales and rates clustered for efficient reads by date or key, and return monthly statistics."""
    warehouse = Warehouse(spark, target)
    write_clustered(read_star(spark, source), warehouse)
    return monthly_table_stats(warehouse)


def publish_views(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the five cleaned tables, publish the thirteen views over them, and return each view's row count."""
    warehouse = Warehouse(spark, target)
    load_exports(read_exports(spark, source), warehouse, strict=False)
    return view_row_counts(spark, publish(warehouse))


def conform_star_schema(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a star schema with unique keys and referential integrity, and return its denormalized sales."""
    warehouse = Warehouse(spark, target)
    conform.conform(open_star(spark, source), warehouse)
    return conform.conformed_lines(conform.conformed_star(warehouse))


def dashboard_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the full pipeline from raw exports to dashboard tables, and return the KPI cards."""
    return refresh_dashboard(read_exports(spark, source), Warehouse(spark, target))


def standardize_headers(spark: SparkSession, source: str) -> DataFrame:
    """Map the header of every branch file to the warehouse's column names."""
    return branch_files.standardize_headers(read_branch_files(spark, source))


def read_sales_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest branch sales files as typed rows, quarantining invalid records."""
    return intake.load_branch_files(
        read_branch_files(spark, source), SALES, Warehouse(spark, target)
    )


def read_product_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest branch product files as typed rows, quarantining invalid records."""
    return intake.load_branch_files(
        read_branch_files(spark, source), PRODUCTS, Warehouse(spark, target)
    )


def read_customer_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest Latin-1 branch customer files as typed rows, quarantining invalid records."""
    return intake.load_branch_files(
        read_branch_files(spark, source), CUSTOMERS, Warehouse(spark, target)
    )


def merge_branch_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge branch files and their later corrections into the sales, products and customers tables."""
    names = [spec.name for spec in BRANCH_DATASETS]
    warehouse = _prepare_warehouse(spark, source, target, *names)
    batches = [
        read_branch_files(spark, source, name)
        for name in ("export_files", "correction_files")
    ]
    intake.merge_branch_files(batches, warehouse)
    merged_df = stack_labelled(
        "table_name", {name: warehouse.read(name) for name in names}
    )
    return union_all(
        [
            _empty_dataframe(
                spark, "string(NULL) AS table_name", "bigint(NULL) AS file_id"
            ),
            merged_df,
        ]
    )


def customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every customer version from the export and change feed with its validity period (SCD Type 2)."""
    table = Warehouse(spark, target).table("customer_history")
    table.replace(
        history.customer_history(
            read_star(spark, source).customers, read_customer_feed(spark, source)
        )
    )
    return table.read()


def _load_table(
    spark: SparkSession, source: str, target: str | None, name: str
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    load_exports({name: read_export(spark, source, name)}, warehouse)
    return warehouse.read(name)


def _prepare_warehouse(
    spark: SparkSession, source: str, target: str | None, *names: str
) -> Warehouse:
    warehouse = Warehouse(spark, target)
    missing_tables = {
        name: read_export(spark, source, name)
        for name in names
        if not warehouse.table(name).exists()
    }
    load_exports(missing_tables, warehouse, strict=False)
    return warehouse


def _empty_dataframe(spark: SparkSession, *column_exprs: str) -> DataFrame:
    """Return an empty DataFrame with columns the result needs even if no merge has added them to the table yet."""
    return spark.range(0).selectExpr(*column_exprs)
