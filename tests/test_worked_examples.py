"""Test report and audit edge cases against hand-computed results. The unit price is $1."""

from datetime import date, timedelta

import pytest

from tests.support import (
    make_customer,
    make_product,
    rows,
    make_sale,
    sorted_rows,
    store,
    write_source,
)
from tillroll.plans import queries as plans
from tillroll.quality import queries as quality
from tillroll.reports import queries as reports

JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))
ONLINE_STORE = store(store_key=0, country="Online", state="Online")


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, sales, **table_overrides):
        inputs = {
            "sales": sales,
            "products": [make_product()],
            "stores": [store(), ONLINE_STORE],
        } | table_overrides
        return sorted_rows(query(spark, write_source(tmp_path, **inputs)))

    return run_query


def day(day_of_year):
    return date(2019, 12, 31) + timedelta(day_of_year)


def make_sale_on_day(order_day, delivery_day=None, **overrides):
    """Build a sale from 1-based day-of-year numbers in 2020."""
    return make_sale(
        order_date=str(day(order_day)),
        delivery_date=delivery_day and str(day(delivery_day)),
        **overrides
    )


def test_dashboard_returns_grand_total_for_empty_sales(run):
    assert run(plans.dashboard_refresh, []) == [(3, None, None, None, 0, None, None)]


def test_only_null_state_code_counts_as_missing(run):
    customers = [
        make_customer(customer_key=key, state_code=code)
        for key, code in enumerate(["NA", "", " ", None])
    ]
    assert (
        run(quality.rows_with_null, [], customers=customers * 2)
        == [(3, *[None] * 6)] * 2
    )


def test_null_foreign_key_is_orphan_even_when_dimension_has_null_key(run):
    sales = [
        make_sale(customer_key=None),
        *(make_sale(store_key=7, order_number=number) for number in (1, 1, None)),
    ]
    assert run(
        quality.orphan_keys,
        sales,
        customers=[make_customer(), make_customer(customer_key=None)],
    ) == [
        ("customer_key", None, 1, 1),
        ("store_key", 7, 3, 1),
    ]


def test_inconsistent_orders_ignores_date_format_but_treats_null_customer_as_distinct(
    run,
):
    sales = [
        make_sale(),
        make_sale_on_day(15),
        make_sale_on_day(1, order_number=2),
        make_sale_on_day(1, order_number=2, customer_key=None),
        make_sale_on_day(5, 4, order_number=3),
    ]
    assert run(quality.inconsistent_orders, sales) == [
        (2, 2, 1, 2, 1, 1, 0),
        (3, 1, 1, 1, 1, 1, 1),
    ]


def test_trading_gap_threshold_is_higher_for_low_volume_stores(run):
    high_volume_sales = [
        make_sale_on_day(day_of_year) for day_of_year in [*range(1, 11), *range(31, 41)]
    ]
    low_volume_sales = [
        make_sale_on_day(day_of_year, store_key=0) for day_of_year in (1, 10, 31, 40)
    ]
    assert run(quality.store_trading_gaps, high_volume_sales + low_volume_sales) == [
        (1, day(11), day(30), 20, 10)
    ]


def test_revenue_reconciliation_assigns_one_outcome_per_sale(run):
    sales = [
        make_sale(),
        make_sale(product_key=9, store_key=9),
        make_sale(store_key=9),
        make_sale(product_key=2, quantity=3),
    ]
    assert run(
        quality.revenue_reconciliation,
        sales,
        products=[make_product(), *[make_product(product_key=2)] * 2],
    ) == [
        (JANUARY, "multiplied", 1, 2, 6),
        (JANUARY, "no_product", 1, 0, None),
        (JANUARY, "no_store", 1, 0, None),
        (JANUARY, "once", 1, 1, 1),
    ]
