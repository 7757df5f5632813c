"""Helpers to capture Spark task metrics from an event log and generate data for workload tests."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from tillroll import Star

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Simulates a session tuned for a much smaller table.
SINGLE_SHUFFLE_PARTITION_CONF = {"spark.sql.shuffle.partitions": "1"}


class WorkloadMetrics:
    def __init__(self):
        self.events: list[dict] = []

    def rows_read(self) -> int:
        return sum(task["Input Metrics"]["Records Read"] for task in self._tasks())

    def shuffled_rows(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in self._tasks()
        )

    def most_rows_shuffled_to_a_task(self) -> int:
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self._tasks()
        )

    def most_queries_at_once(self) -> int:
        deltas = {
            "SparkListenerSQLExecutionStart": 1,
            "SparkListenerSQLExecutionEnd": -1,
        }
        return max(
            accumulate(
                deltas.get(event["Event"].rpartition(".")[2], 0)
                for event in self.events
            )
        )

    def _tasks(self) -> list[dict]:
        return [
            event["Task Metrics"] for event in self.events if "Task Metrics" in event
        ]


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[WorkloadMetrics]:
    """Record Spark events for the enclosed block. The yielded metrics are populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = uuid4().hex
    metrics = WorkloadMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_uri, conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    metrics.events += map(json.loads, (folder / log_name).read_bytes().splitlines())


def generate_star(spark: SparkSession, num_lines: int) -> Star:
    """Generate three months of synthetic sales, with four lines per order and a distinct customer per line."""
    sales = spark.range(0, num_lines, numPartitions=4).selectExpr(
        "id div 4 AS order_number",
        "int(id % 4) AS line_item",
        "date_add(DATE '2020-01-01', int(id % 90)) AS order_date",
        "date(NULL) AS delivery_date",
        "id AS customer_key",
        "id % 100 AS store_key",
        "pmod(xxhash64(id), 10000) AS product_key",
        "1 AS quantity",
        "'USD' AS currency_code",
        "int(NULL) AS delivery_time",
        "false AS delivered",
    )
    products = spark.range(10000).selectExpr(
        "id AS product_key",
        "1.0 AS unit_price_usd",
        "0.4 AS unit_cost_usd",
        "1L AS subcategory_key",
        "'A' AS category",
    )
    stores = spark.range(100).selectExpr("id AS store_key", "'Hill' AS state")
    return Star.of(sales=sales, products=products, stores=stores)
