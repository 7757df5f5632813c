"""Tests that cleaning casts types and derives columns without dropping rows. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import make_input_df, make_product, rows, make_sale, store
from tillroll.operators.cleaning import (
    clean,
    parse_dates_lenient,
    parse_dates_strict,
    standardize_columns,
)
from tillroll.schemas import PRODUCTS, SALES, STORES


def test_headers_are_standardized_and_only_known_keys_are_split(spark):
    raw_df = spark.sql("SELECT 1, 2, 3, 4").toDF(
        " Unit Cost USD ", "ProductKey", "OtherKey", "Branch  Note"
    )
    assert standardize_columns(raw_df).columns == [
        "unit_cost_usd",
        "product_key",
        "otherkey",
        "branch__note",
    ]
    assert standardize_columns(raw_df, {}).columns[1] == "productkey"


def test_invalid_date_raises_when_strict_and_is_null_when_lenient(spark):
    valid_df = make_input_df(
        spark, "sales", [make_sale(order_date=text) for text in ("1/5/2020", None, " ")]
    )
    assert rows(parse_dates_strict(valid_df, ["order_date"]), "order_date") == [
        (date(2020, 1, 5),),
        (None,),
        (None,),
    ]
    invalid_df = make_input_df(spark, "sales", [make_sale(order_date="2/30/2020")])
    assert rows(parse_dates_lenient(invalid_df, ["order_date"]), "order_date") == [
        (None,)
    ]
    with pytest.raises(Exception, match="Unreadable order_date: '2/30/2020'"):
        parse_dates_strict(invalid_df, ["order_date"]).collect()


def test_adds_delivery_time_and_delivered_flag_to_sales(spark):
    records = [
        make_sale(delivery_date="2020-01-19"),
        make_sale(delivery_date="1/14/2020"),
        make_sale(delivery_date=""),
        make_sale(order_date=None, delivery_date="1/1/1999"),
    ]
    sales = clean(make_input_df(spark, "sales", records), SALES, strict=True)
    assert sales.columns == [*SALES.columns, "delivery_time", "delivered"]
    assert rows(sales, "delivery_time", "delivered") == [
        (4, True),
        (-1, True),
        (None, False),
        (None, True),
    ]


def test_unparseable_amount_raises_only_in_strict_mode(spark):
    raw_df = make_input_df(spark, "products", [make_product(unit_price_usd="call us")])
    assert rows(clean(raw_df, PRODUCTS), "unit_cost_usd", "unit_price_usd") == [
        (Decimal("0.40"), None)
    ]
    with pytest.raises(Exception, match="Unreadable unit_price_usd: 'call us'"):
        clean(raw_df, PRODUCTS, strict=True).collect()


def test_store_nans_and_invalid_dates_become_null_even_in_strict_mode(spark):
    raw_df = make_input_df(
        spark, "stores", [store(square_meters=float("nan"), open_date="soon")]
    )
    assert rows(clean(raw_df, STORES, strict=True), "square_meters", "open_date") == [
        (None, None)
    ]
