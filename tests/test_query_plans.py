"""Test that published views produce physical plans that scale to a large cluster."""

import re

import pytest

from tests.support import get_physical_plan, get_sample_dir, settings
from tillroll import read_star
from tillroll.plans.views import VIEWS
from tillroll.reports.dashboard import kpi_cards


@pytest.fixture(scope="module")
def star(spark):
    return read_star(spark, get_sample_dir("sf0.001"))


def get_scanned_columns(plan, export_name):
    scans = re.findall(rf"raw_{export_name}\.parquet.*ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", scan)) for scan in scans]


@pytest.mark.parametrize("name", VIEWS)
def test_view_avoids_python_udfs_and_joins_without_keys(star, name):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", get_physical_plan(VIEWS[name](star))
    )


@pytest.mark.parametrize("name", VIEWS)
def test_view_scans_sales_once(star, name):
    assert len(get_scanned_columns(get_physical_plan(VIEWS[name](star)), "sales")) == 1


def test_scans_prune_unused_columns(star):
    plan = get_physical_plan(VIEWS["v_month_on_month_revenue"](star))
    assert get_scanned_columns(plan, "sales") == [
        {"order_date", "store_key", "product_key", "quantity"}
    ]
    assert get_scanned_columns(plan, "products") == [{"product_key", "unit_price_usd"}]
    assert get_scanned_columns(plan, "stores") == [{"store_key"}]


def test_dimensions_above_size_threshold_are_not_broadcast(spark, star):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in get_physical_plan(VIEWS["v_top_customers"](star))


def test_rankings_apply_top_n_limit_before_merging_partitions(star):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_physical_plan(VIEWS["v_top_products_per_country"](star)),
    )
    plan = get_physical_plan(VIEWS["v_top_customers"](star))
    _, plan_below_limit = plan.split("TakeOrderedAndProject(limit=11")
    assert (
        "Window" not in plan_below_limit and "SinglePartition" not in plan_below_limit
    )


def test_kpi_card_grouping_levels_share_one_shuffle_by_customer(star):
    plan_above_explode, _ = get_physical_plan(kpi_cards(star)).split(
        "Generate explode([0,1,2,3])"
    )
    assert not re.search(r"Exchange .*customer_key", plan_above_explode)
