"""Publish the reports as named SQL views."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillroll.concurrency import run_concurrently
from tillroll.operators.frames import quoted, stack_labelled
from tillroll.operators.star import Star
from tillroll.plans.view_statements import view_statements
from tillroll.reports import (
    categories,
    cohorts,
    currency,
    customers,
    delivery,
    enrichment,
    products,
    revenue,
    stores,
)
from tillroll.schemas import TABLES
from tillroll.sources.warehouse import Warehouse

BUSINESS_VIEWS = {
    "v_top_products_per_country": products.top_products_per_country,
    "v_month_on_month_revenue": revenue.month_on_month_revenue,
    "v_top_customers": customers.top_customers,
    "v_category_yoy_growth": categories.category_yoy_growth,
    "v_category_seasonality": categories.category_seasonality,
    "v_customer_repeat_rate": customers.customer_repeat_rate,
    "v_customer_cohort_retention": cohorts.customer_cohort_retention,
    "v_store_performance": stores.store_performance,
    "v_online_vs_physical_monthly": revenue.online_vs_physical_monthly,
    "v_monthly_delivery_trends": delivery.monthly_delivery_trends,
    "v_customer_repeat_breakdown": cohorts.customer_repeat_breakdown,
    "v_fx_revenue_monthly": currency.fx_revenue_monthly,
}
VIEWS = {"sales_enriched": enrichment.sales_enriched, **BUSINESS_VIEWS}

_REVENUE_COLUMNS = {"revenue_usd", "total_revenue_usd", "lifetime_revenue_usd"}
# Limit memory use: nearly every view query broadcasts its own hash table of all products, all built in one JVM.
_MAX_CONCURRENT_READS = 2


def publish(warehouse: Warehouse, database: str | None = None) -> str:
    """Register the five tables and all `VIEWS` in `database` (default: the current one) and return its name.

    The catalog entries store no data, reflect later warehouse writes, and can be queried without this library.
    They are persistent with a metastore; otherwise they are available to all sessions until the application ends.
    With a metastore, a temporary warehouse defaults to a new database to avoid replacing existing entries.
    """
    spark = warehouse.spark
    needs_isolation = (
        warehouse.is_trial
        and spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
    )
    database = database or (
        f"trial_{uuid4().hex}" if needs_isolation else spark.catalog.currentDatabase()
    )
    if not spark.catalog.databaseExists(quoted(database)):
        spark.sql(f"CREATE DATABASE {quoted(database)}")
    warehouse.publish_tables(database)
    run_concurrently(
        {
            name: partial(
                spark.sql,
                f"CREATE OR REPLACE VIEW {quoted(database)}.{name} AS {statement}",
            )
            for name, statement in view_statements(quoted(database)).items()
        }
    )
    return database


def register_views(star: Star, all_sessions: bool = False) -> None:
    """Create or replace all `VIEWS` as lazily evaluated temporary views over `star`.

    Unlike the views created by `publish`, these are pinned to the table versions that `star` opened. With
    `all_sessions`, they are registered in `global_temp` and visible to every session of the application.
    """
    # Open all tables up front so that every view reads the same versions.
    snapshot = Star.of(**star.tables())
    for name, view in run_concurrently(
        {name: partial(report, snapshot) for name, report in VIEWS.items()}
    ).items():
        if all_sessions:
            view.createOrReplaceGlobalTempView(name)
        else:
            view.createOrReplaceTempView(name)


def view_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """Count the rows of each published view to verify that it can be queried by name."""
    prefix = quoted(database)
    views = run_concurrently(
        {name: partial(spark.table, f"{prefix}.{name}") for name in VIEWS}
    )
    counts = {name: df.agg(count("*").alias("row_count")) for name, df in views.items()}
    return stack_labelled("view_name", counts)


def published_metrics(
    spark: SparkSession, database: str
) -> dict[str, tuple[int, float | None]]:
    """Return the row count and total revenue of each published view and table, queried from a new session."""
    session = spark.newSession()
    prefix = quoted(database)

    def get_metrics(name: str) -> tuple[int, float | None]:
        df = session.sql(f"SELECT * FROM {prefix}.{name}")
        revenue_expr = next(iter(_REVENUE_COLUMNS.intersection(df.columns)), "NULL")
        return tuple(
            df.selectExpr(
                "count(*)", f"double(sum(CAST({revenue_expr} AS DECIMAL(38, 2))))"
            ).first()
        )

    return run_concurrently(
        {name: partial(get_metrics, name) for name in (*VIEWS, *TABLES)},
        _MAX_CONCURRENT_READS,
    )
