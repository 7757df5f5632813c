"""Test published catalog tables and views from a separate Spark session that does not use this library."""

from datetime import date

import pytest

from tests.support import (
    get_physical_plan,
    rows,
)
from tillroll import Warehouse, read_star
from tillroll.plans.load import replace_tables
from tillroll.plans.views import publish


@pytest.fixture(scope="module")
def reader(spark, awkward_source):
    warehouse = Warehouse(spark)
    replace_tables(read_star(spark, awkward_source).tables(), warehouse)
    publish(warehouse, "untidy")
    return spark.newSession()


def test_month_filter_prunes_published_sales_partitions(reader):
    plan = get_physical_plan(
        reader.sql("SELECT * FROM untidy.sales WHERE order_month > 202300")
    )
    assert (
        "> 202300"
        in plan.partition("PartitionFilters: [")[2].partition("PushedFilters")[0]
    )
