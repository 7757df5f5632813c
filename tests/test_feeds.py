"""Tests for incremental feed processing, replay and failure recovery. The invalid messages are synthetic."""

from datetime import date

import pytest

from tests.support import (
    at_hour,
    make_customer,
    make_input_df,
    rows,
    make_sale,
    sorted_rows,
    make_star,
)
from tillroll.operators.history import customer_history
from tillroll.plans.load import replace_tables
from tillroll.sources.tables import Table

JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))


@pytest.fixture
def loaded(spark, warehouse):
    sales = [
        make_sale(),
        make_sale(quantity=2),
        make_sale(order_number=2, order_date="2/15/2020", quantity=5),
    ]
    star = make_star(
        spark,
        sales,
        customers=[
            make_customer(name="Old"),
            make_customer(name="Older"),
            make_customer(customer_key=None),
        ],
    )
    replace_tables(star.tables(), warehouse)
    return warehouse


def make_customer_update(message_id, hour, **changes):
    return make_customer(message_id=message_id, sent_at=at_hour(hour), **changes)


def test_customer_history_has_contiguous_validity_intervals(spark):
    snapshot = make_star(
        spark,
        [],
        customers=[make_customer(name="Old")] * 2
        + [make_customer(customer_key=2, name="Same")],
    )
    messages = [
        make_customer_update(1, 9, name="Typo"),
        make_customer_update(2, 9, name="New"),
        make_customer_update(3, 1, name="Late"),
        make_customer_update(4, 1, customer_key=None),
    ]
    versions = customer_history(
        snapshot.customers, make_input_df(spark, "customer_feed", messages * 2)
    )
    assert sorted_rows(versions, "customer_key", "valid_from", "valid_to", "name") == [
        (1, None, at_hour(1), "Old"),
        (1, at_hour(1), at_hour(9), "Late"),
        (1, at_hour(9), None, "New"),
        (2, None, None, "Same"),
    ]
