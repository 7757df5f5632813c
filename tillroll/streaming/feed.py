"""Streaming jobs for sales messages, which may be late, duplicated or invalid.

Results are independent of arrival order and micro-batch boundaries. Each batch idempotently upserts
only the affected keys, so a job can be stopped safely at any time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    to_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.duplicates import deduplicate_stream, latest_per_key
from tillroll.operators.frames import union_all
from tillroll.operators.messages import (
    MESSAGE_ORDER,
    accepted,
    check_sales_messages,
    date_fault,
    is_accepted,
    lacks_line_key,
    rejected,
)
from tillroll.schemas import SALES
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.runner import cached, start_job


def track_latest_lines(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest state of each order line into `latest_lines` and quarantine invalid messages.

    A cancellation deletes the line from the table but remains in the state store as a tombstone, so a
    late-arriving older message cannot restore it. One query with a single checkpoint writes both tables.
    """
    validated_df = check_sales_messages(messages)
    latest_df = latest_per_key(
        validated_df.filter(is_accepted()), SALES.key, MESSAGE_ORDER
    )
    output_df = union_all([latest_df, validated_df.filter(~is_accepted())])

    def write_batch(batch: DataFrame, _: int) -> None:
        with cached(batch) as changes_df:
            lines_df = accepted(changes_df).select(
                *SALES.columns, "message_id", "sent_at", "cancelled"
            )
            warehouse.table("latest_lines").upsert(
                lines_df, SALES.key, removed="cancelled"
            )
            warehouse.table("latest_lines_quarantine").upsert(
                rejected(changes_df), ["message_id"]
            )

    return start_job(
        "latest_lines", output_df, "update", write_batch, warehouse, interval
    )


def track_feed_quality(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain message, duplicate and validation error counts per day and store in `feed_quality`.

    One branch of the stream counts every received message, and the other counts deduplicated messages.
    Errors are counted after deduplication, and the difference between the branches is the duplicate count.
    """
    keys = ["sent_date", "store_key"]
    received_df = check_sales_messages(messages).select(
        to_date("sent_at").alias("sent_date"),
        "store_key",
        "message_id",
        lacks_line_key().alias("missing_keys"),
        date_fault().isNotNull().alias("bad_dates"),
        (zeroifnull("quantity") <= 0).alias("bad_quantities"),
    )
    distinct_count = count("message_id")
    counts_df = (
        union_all(
            [deduplicate_stream(received_df, ["message_id"]), received_df.select(*keys)]
        )
        .groupBy(*keys)
        .agg(
            distinct_count.alias("messages"),
            (count_if(isnull("message_id")) - distinct_count).alias("repeats"),
            *(
                count_if(error_col).alias(error_col)
                for error_col in ("missing_keys", "bad_dates", "bad_quantities")
            ),
        )
    )
    table = warehouse.table("feed_quality")
    return start_job(
        "feed_quality",
        counts_df,
        "update",
        lambda df, _: table.upsert(df, keys),
        warehouse,
        interval,
    )


def track_delivery_confirmations(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Record when each order line was first reported open and first reported delivered in `delivery_confirmations`.

    Aggregating two minimum timestamps per line avoids a stream-stream self-join, which would keep every
    message in state and emit a row for every pair of duplicates.
    """
    wait_seconds = (
        (col("confirmed_at") - col("opened_at")).cast("decimal(24,6)").cast("double")
    )
    confirmations_df = (
        accepted(check_sales_messages(messages))
        .filter(~col("cancelled"))
        .groupBy(*SALES.key)
        .agg(
            F.min(when(~col("delivered"), col("sent_at"))).alias("opened_at"),
            F.min(when(col("delivered"), col("sent_at"))).alias("confirmed_at"),
        )
        .dropna(subset=["opened_at", "confirmed_at"])
        .withColumn("wait_hours", wait_seconds / 3600)
    )
    table = warehouse.table("delivery_confirmations")

    def write_batch(batch: DataFrame, _: int) -> None:
        table.upsert(batch, SALES.key)

    return start_job(
        "delivery_confirmations",
        confirmations_df,
        "update",
        write_batch,
        warehouse,
        interval,
    )
