"""Test data profiling and audits on small datasets, and compare sketch estimates with exact values."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime

import pytest

from tests.support import (
    make_customer,
    make_input_df,
    make_product,
    make_exchange_rate,
    rows,
    make_sale,
    get_sample_dir,
    sorted_rows,
    make_star,
    store,
)
from tillroll.quality import integrity, rules, sketches
from tillroll.quality.audit import audit_table
from tillroll.schemas import CUSTOMERS, PRODUCTS
from tillroll.sources.exports import read_export


def test_zip_code_checks_distinguish_null_from_blank(spark):
    zip_codes = ["01234", "K1A 0B1", "\t", None, None]
    customers_df = make_star(
        spark,
        [],
        customers=[make_customer(zip_code=code, state_code="NA") for code in zip_codes],
    ).customers
    assert rows(rules.non_numeric_zips(customers_df), "zip_code") == [
        ("K1A 0B1",),
        ("\t",),
    ]
    assert rows(rules.missing_and_blank_counts(customers_df, "zip_code")) == [(2, 1)]
    assert dict(rows(audit_table(customers_df, CUSTOMERS))) == {
        "duplicate_rows": 1,
        "duplicate_keys": 4,
        "missing_values": 22,
        "missing_state_code": 0,
        "missing_zip": 2,
        "blank_zip": 1,
        "non_numeric_zip": 2,
    }


def test_only_physical_stores_require_positive_area(spark):
    records = [
        store(state="Online", square_meters=0),
        store(state=None, square_meters=0),
        store(square_meters=None),
    ]
    assert rows(
        rules.invalid_store_area(make_star(spark, [], stores=records).stores), "state"
    ) == [(None,)]


def test_future_dated_rows_excludes_as_of_date(spark):
    stores_df = make_star(
        spark,
        [],
        stores=[store(open_date=day) for day in ("1/1/2025", "1/2/2025", "1/1/9999")],
    ).stores
    future_df = rules.future_dated_rows(
        stores_df, "open_date", datetime(2025, 1, 1, 12)
    )
    assert rows(future_df, "open_date") == [(date(2025, 1, 2),), (date(9999, 1, 1),)]
    assert rows(rules.future_dated_rows(stores_df, "open_date"), "open_date") == [
        (date(9999, 1, 1),)
    ]


def test_unparseable_amounts_are_reported_without_raising(spark):
    # The malformed amounts are synthetic.
    export_df = make_input_df(
        spark,
        "products",
        [make_product(unit_cost_usd=text) for text in ("n/a", "n/a", "$", " ", None)],
    )
    assert sorted_rows(rules.unreadable_values(export_df, PRODUCTS)) == [
        ("unit_cost_usd", "$", 1, True),
        ("unit_cost_usd", "n/a", 2, True),
    ]


def test_exchange_rate_gaps_treats_zero_rate_as_missing(spark):
    rates = [
        make_exchange_rate("1/13/2020", "USD", "1"),
        make_exchange_rate("1/15/2020", "USD", "0"),
        make_exchange_rate("1/17/2020", "USD", "1"),
    ]
    star = make_star(
        spark,
        [make_sale(), make_sale(), make_sale(currency_code="usd")],
        exchange_rates=rates,
    )
    gaps_df = integrity.exchange_rate_gaps(star.exchange_rates, star.sales)
    assert rows(gaps_df) == [("USD", date(2020, 1, 14), date(2020, 1, 16), 3, 2)]


def test_approximate_quartiles_are_within_rank_error_bound(spark):
    sales_df = read_export(spark, get_sample_dir("sf0.01"), "sales")
    table = sales_df.toArrow()
    summary = rows(sketches.approx_numeric_summary(sales_df))
    assert len(summary) == 6
    for column, n, min_value, *quartiles, max_value in summary:
        values = sorted(table[column].drop_null().to_pylist())
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert min_rank - 0.001 * n - 1 <= quantile * n <= max_rank + 0.001 * n + 1


@pytest.mark.parametrize("name", ["sales", "customers", "stores", "exchange_rates"])
def test_approximate_cardinality_is_within_five_percent(spark, name):
    export_df = read_export(spark, get_sample_dir("sf0.01"), name)
    table = export_df.toArrow()
    profile = rows(sketches.approx_column_cardinality(export_df))
    assert [column for column, _, _ in profile] == export_df.columns
    for column, non_null_count, estimate in profile:
        values = table[column].drop_null()
        assert non_null_count == len(values)
        assert abs(estimate - len(values.unique())) <= max(
            2, 0.05 * len(values.unique())
        )
