"""Test streaming jobs with restarts between micro-batches and forced batch replays. Invalid rows are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    at_hour,
    make_sales_message,
    rows,
    make_sale,
    settings,
    sorted_rows,
    make_star,
    store,
)
from tillroll.plans.load import replace_tables
from tillroll.schemas import SALES, SALES_FEED_SCHEMA
from tillroll.sources.filesystem import Folder
from tillroll.streaming import feed, sales
from tillroll.streaming.runner import read_parquet_stream


class StreamInputDir:
    """File source directory for a single streaming job."""

    def __init__(self, base_dir, warehouse, job, kind):
        self.folder = base_dir / "inbox"
        self.warehouse = warehouse
        self.job = job
        self.kind = kind
        self.folder.mkdir()

    def add(self, *records):
        pq.write_table(
            make_arrow_table(self.kind, records),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )

    def start(self, trigger_interval=None):
        schema = SALES.export_schema if self.kind == "sales" else SALES_FEED_SCHEMA
        return self.job(
            read_parquet_stream(self.warehouse.spark, str(self.folder), schema),
            self.warehouse,
            trigger_interval,
        )

    def deliver(self, *records):
        self.add(*records)
        self.start().awaitTermination()

    def deliver_with_crash(self, *records):
        """Fail the job right after it commits the batch to its first table, then restart it."""
        original_create_text = Folder.create_text

        def commit_then_fail(*args):
            original_create_text(*args)
            raise ConnectionError

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(Folder, "create_text", commit_then_fail)
            self.deliver(*records)
        self.start().awaitTermination()


def test_ingest_writes_replayed_batch_exactly_once(tmp_path, warehouse):
    source = StreamInputDir(tmp_path, warehouse, sales.ingest_sales, "sales")
    source.deliver(make_sale(), make_sale(), make_sale(order_date="2/30/2020"))
    source.deliver_with_crash(
        make_sale(order_number=2, order_date=None), make_sale(delivery_date="lost")
    )
    assert sorted_rows(warehouse.read("sales"), "order_number") == [(1,), (1,), (2,)]
    assert sorted_rows(
        warehouse.read("sales_quarantine"), "status", "order_date", "delivery_date"
    ) == [
        ("bad_delivery_date", "1/15/2020", "lost"),
        ("bad_order_date", "2/30/2020", None),
    ]


def test_query_with_trigger_interval_stays_active(tmp_path, warehouse):
    source = StreamInputDir(tmp_path, warehouse, sales.ingest_sales, "sales")
    source.add(make_sale())
    query = source.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive and warehouse.read("sales").count() == 1
    finally:
        query.stop()


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def any_join(spark, request):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


def test_channel_revenue_includes_late_arriving_rows(
    spark, tmp_path, warehouse, any_join
):
    star = make_star(spark, [], stores=[store(), store(store_key=0, state="Online")])
    replace_tables({"products": star.products, "stores": star.stores}, warehouse)
    source = StreamInputDir(tmp_path, warehouse, sales.track_channel_revenue, "sales")
    source.deliver(make_sale(quantity=2), make_sale(order_date="1/1/2024", store_key=0))
    assert warehouse.read("channel_revenue").count() == 2
    source.deliver_with_crash(make_sale(quantity=3), make_sale(product_key=9))
    assert sorted_rows(warehouse.read("channel_revenue")) == [
        ("Online", date(2024, 1, 1), 1, 100, 1),
        ("Physical", date(2020, 1, 1), 2, 500, 5),
    ]


def test_batches_join_materialized_product_totals_without_scanning_products(
    spark, warehouse
):
    star = make_star(spark, [make_sale()])
    replace_tables({"products": star.products, "stores": star.stores}, warehouse)
    lines_df = (
        warehouse.star()
        .with_stored_dimensions()
        .with_sales(star.sales)
        .product_lines("channel")
    )
    assert rows(lines_df, "revenue_cents") == [(100,)]
    assert not any(warehouse.root in file for file in lines_df.inputFiles())


def test_earlier_order_updates_cohort_and_order_spanning_batches_counts_once(
    tmp_path, warehouse
):
    source = StreamInputDir(tmp_path, warehouse, sales.track_customer_status, "sales")
    source.deliver(make_sale(), make_sale(customer_key=None))
    assert rows(warehouse.read("customer_status")) == [
        (1, date(2020, 1, 1), date(2020, 1, 15), 1, False)
    ]
    source.deliver_with_crash(
        make_sale(line_item=2, order_date="1/16/2020"),
        make_sale(order_number=2, order_date="6/5/2019"),
    )
    assert rows(warehouse.read("customer_status")) == [
        (1, date(2019, 6, 1), date(2020, 1, 16), 2, True)
    ]


def test_only_newer_message_restores_cancelled_line(tmp_path, warehouse):
    def read_latest_lines():
        return sorted_rows(warehouse.read("latest_lines"), "line_item", "message_id")

    source = StreamInputDir(tmp_path, warehouse, feed.track_latest_lines, "sales_feed")
    invalid_message = make_sales_message(9, 99, order_date="?")
    source.deliver(
        make_sales_message(1, 5),
        make_sales_message(2, 5, cancelled=True, line_item=2),
        invalid_message,
    )
    assert read_latest_lines() == [(1, 1)]
    source.deliver_with_crash(
        make_sales_message(3, 5, cancelled=True),
        make_sales_message(4, 4, line_item=2),
        invalid_message,
    )
    assert read_latest_lines() == []
    source.deliver(make_sales_message(5, 6, line_item=2), make_sales_message(1, 5))
    assert read_latest_lines() == [(2, 5)]
    assert rows(
        warehouse.read("latest_lines_quarantine"), "message_id", "order_date"
    ) == [(9, "?")]


def test_redelivered_invalid_message_counts_as_duplicate_not_new_error(
    tmp_path, warehouse
):
    source = StreamInputDir(tmp_path, warehouse, feed.track_feed_quality, "sales_feed")
    invalid_message = make_sales_message(
        1, 1, line_item=None, delivery_date="?", quantity=0
    )
    source.deliver(invalid_message, make_sales_message(2, 2000))
    source.deliver_with_crash(
        invalid_message, invalid_message, make_sales_message(3, 2)
    )
    assert sorted_rows(warehouse.read("feed_quality")) == [
        (date(2025, 1, 1), 1, 2, 2, 1, 1, 1),
        (date(2025, 3, 25), 1, 1, 0, 0, 0, 0),
    ]


def test_high_volume_duplicates_are_counted_without_being_shuffled(tmp_path, warehouse):
    source = StreamInputDir(tmp_path, warehouse, feed.track_feed_quality, "sales_feed")
    source.add(*[make_sales_message(1, 1)] * 30_000)
    query = source.start()
    query.awaitTermination()
    assert rows(warehouse.read("feed_quality"), "messages", "repeats") == [(1, 29_999)]
    (dedupe_operator,) = (
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    )
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_delivery_confirmation_can_arrive_before_order_line(tmp_path, warehouse):
    source = StreamInputDir(
        tmp_path, warehouse, feed.track_delivery_confirmations, "sales_feed"
    )
    source.deliver(
        make_sales_message(1, 900, delivery_date="1/20/2020"),
        make_sales_message(2, 0, cancelled=True),
    )
    assert rows(warehouse.read("delivery_confirmations")) == []
    source.deliver_with_crash(make_sales_message(3, 7), make_sales_message(4, 2))
    assert rows(warehouse.read("delivery_confirmations")) == [
        (1, 1, at_hour(2), at_hour(900), 898)
    ]
