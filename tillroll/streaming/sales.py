"""Streaming jobs for exported sales rows. Each can be safely stopped and restarted at any time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import usd
from tillroll.functions.months import month_start
from tillroll.operators.cleaning import clean
from tillroll.operators.duplicates import deduplicate_stream
from tillroll.operators.frames import union_all
from tillroll.operators.messages import accepted, check_sales_rows, rejected
from tillroll.operators.star import Star
from tillroll.schemas import SALES
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.runner import cached, start_job


def ingest_sales(
    arrivals: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append cleaned rows to `sales` and rows with an unparseable date to `sales_quarantine`.

    Each table commits the batch ID atomically with the data, making writes idempotent. A batch replayed
    after a failure is appended only to tables that have not yet committed it.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        metadata = {"ingest_sales": f"{_stream_id(batch)}/{batch_id}"}
        with cached(check_sales_rows(batch)) as validated_df:
            for name, df in {
                "sales": accepted(validated_df),
                "sales_quarantine": rejected(validated_df),
            }.items():
                table = warehouse.table(name)
                if table.has(metadata):
                    table.announce()
                else:
                    table.append(df, metadata)

    return start_job(
        "ingest_sales", arrivals, "append", write_batch, warehouse, interval
    )


def track_channel_revenue(
    arrivals: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    dimensions: Star | None = None,
) -> StreamingQuery:
    """Maintain line counts and revenue per channel and month in `channel_revenue`.

    Products and stores come from `dimensions`, defaulting to the warehouse, and are deduplicated once at startup.
    Each batch is pre-aggregated by product before the join to avoid skew from hot keys. The table serves as the
    job's state: the batch ID is committed atomically with the totals, so no batch is counted twice.
    """
    star = (dimensions or warehouse.star()).with_stored_dimensions()
    table = warehouse.table("channel_revenue")
    keys = ["channel", "month_start"]
    measures = ["line_count", "revenue_cents"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stream_metadata = {"stream": _stream_id(batch)}
        if table.has({**stream_metadata, "batch": batch_id}):
            return
        increment_df = (
            star.with_sales(clean(batch, SALES))
            .product_lines(*keys)
            .select(*keys, *measures)
        )
        combined_df = (
            union_all([increment_df, table.read()])
            if table.has(stream_metadata)
            else increment_df
        )
        totals_df = combined_df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        table.replace(
            totals_df.withColumn("revenue_usd", usd("revenue_cents")),
            {**stream_metadata, "batch": batch_id},
        )

    return start_job(
        "channel_revenue", arrivals, "append", write_batch, warehouse, interval
    )


def track_customer_status(
    arrivals: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each customer's cohort, last order date, exact order count and repeat flag in `customer_status`.

    Orders are deduplicated first, with one state key per order, so the aggregation state stays at three
    values per customer regardless of order count. Dates need no deduplication because duplicates do not
    affect min or max. Each batch upserts only the affected customers.
    """
    sales_df = clean(arrivals, SALES).filter(col("customer_key").isNotNull())
    order_key = ["customer_key", "order_number"]
    new_orders_df = deduplicate_stream(sales_df.select(*order_key).dropna(), order_key)
    status_df = (
        union_all([sales_df.select("customer_key", "order_date"), new_orders_df])
        .groupBy("customer_key")
        .agg(
            month_start(F.min("order_date")).alias("cohort_month"),
            F.max("order_date").alias("last_order_date"),
            count("order_number").alias("orders"),
        )
        .withColumn("is_repeat", col("orders") >= 2)
    )
    table = warehouse.table("customer_status")

    def write_batch(batch: DataFrame, _: int) -> None:
        table.upsert(batch, ["customer_key"])

    return start_job(
        "customer_status", status_df, "update", write_batch, warehouse, interval
    )


def _stream_id(batch: DataFrame) -> str:
    """Return the streaming query ID, which is stable across restarts as long as the checkpoint is retained."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
