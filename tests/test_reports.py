"""Test reports against small hand-computed examples. The default unit price is $1, so revenue equals quantity."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, grouping_id

from tests.support import (
    make_product,
    rows,
    make_sale,
    get_sample_dir,
    sorted_rows,
    make_star,
)
from tillroll import read_star
from tillroll.reports import dashboard


def month(month_number, year=2020):
    return date(year, month_number, 1)


def make_dated_sale(sale_date, quantity=1, **overrides):
    return make_sale(
        order_date=sale_date and sale_date.isoformat(), quantity=quantity, **overrides
    )


@pytest.fixture(scope="module")
def sample(spark):
    return read_star(spark, get_sample_dir("sf0.01"))


def test_drilldown_filters_apply_to_every_level(spark):
    star = make_star(
        spark,
        [
            make_dated_sale(month(1), 1),
            make_dated_sale(month(1), 20, customer_key=2),
            make_dated_sale(month(1, 2021), 300),
        ],
    )
    filtered_df = dashboard.revenue_drilldown(
        star, years=[2020], categories=["Kitchen"], customers=[2]
    )
    assert sorted_rows(filtered_df, "grouping_level", "revenue_usd") == [
        (0, 20),
        (1, 20),
        (3, 20),
        (7, 20),
    ]


def test_merged_buyer_sketches_are_within_five_percent_of_exact_counts(sample):
    dimensions = ["order_year", "country", "category"]
    lines_df = sample.lines("country", "category").withColumn(
        "order_year", F.year("order_date")
    )
    exact = lines_df.filter("customer_key IS NOT NULL").cube(*dimensions)
    exact = exact.agg(
        grouping_id(), F.sum("line_count"), count_distinct("customer_key")
    )
    estimates = dashboard.approx_buyer_counts(dashboard.buyer_sketches(sample))
    estimates = sorted_rows(
        estimates, *dimensions, "grouping_level", "line_count", "approx_buyers"
    )
    for (*cell, estimate), (*exact_cell, exact_count) in zip(
        estimates, sorted_rows(exact), strict=True
    ):
        assert cell == exact_cell
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
