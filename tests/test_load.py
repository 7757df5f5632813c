"""Test the full warehouse load and its published outputs. Malformed exports are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_result, rows, sorted_rows
from tillroll import read_star
from tillroll.plans.load import (
    ParseOptions,
    parse_options_report,
    load_exports,
    load_warehouse,
)
from tillroll.schemas import TABLES
from tillroll.sources.exports import read_exports
from tillroll.sources.tables import Table

AS_OF = datetime(2025, 1, 1, 12)


def collect_tables(warehouse, names=TABLES):
    return {name: sorted_rows(warehouse.read(name)) for name in names}


def test_csv_load_cleans_stores_and_audits_idempotently(csv_folder, warehouse):
    report = sorted_rows(load_warehouse(str(csv_folder), warehouse, AS_OF))
    assert len(report) == 25
    assert [row for row in report if row[2]] == [
        ("customers", "missing_state_code", 1),
        ("customers", "missing_values", 2),
        ("customers", "non_numeric_zip", 1),
        ("exchange_rates", "duplicate_keys", 1),
        ("exchange_rates", "nonpositive_rates", 1),
        ("products", "nonpositive_prices", 1),
        ("sales", "duplicate_keys", 1),
        ("sales", "duplicate_rows", 1),
        ("sales", "missing_values", 1),
        ("stores", "future_open_date", 1),
        ("stores", "missing_area", 1),
        ("stores", "missing_values", 1),
    ]
    loaded_tables = collect_tables(warehouse)
    assert loaded_tables["customers"][0] == (
        1,
        "Zoë Müller",
        "F",
        date(1979, 7, 3),
        "NA",
        "01234",
        "Süd",
    )
    assert loaded_tables["products"] == [
        (1, 'Pan 9", deep', "Acme", "Red", 0, Decimal("1299.50"), 1, 1, "Küche")
    ]
    assert sorted_rows(load_warehouse(str(csv_folder), warehouse, AS_OF)) == report
    assert collect_tables(warehouse) == loaded_tables
    assert sorted_rows(
        warehouse.read("load_findings"), "table_name", "check_name", "customer_key"
    ) == [
        ("customers", "missing_state_code", 2),
        ("customers", "non_numeric_zip", 2),
        *[("exchange_rates", "duplicate_keys", None)] * 2,
        ("exchange_rates", "nonpositive_rates", None),
        ("products", "nonpositive_prices", None),
        *[("sales", "duplicate_keys", 1)] * 2,
        ("sales", "duplicate_rows", 1),
        ("stores", "future_open_date", None),
        ("stores", "missing_area", None),
    ]


def test_custom_date_formats_and_null_markers_apply_to_all_columns(
    csv_folder, warehouse
):
    sales_path = csv_folder / "Sales.csv"
    sales_path.write_text(
        sales_path.read_text().replace(
            "2/1/2020,,1,0,1,3", "2020-02-01 13:00:00,13/2/2020,1,0,1,N/A"
        )
    )
    parse_options = ParseOptions(["yyyy-MM-dd HH:mm:ss", "d/M/yyyy"], ["N/A", "NA"])
    load_warehouse(str(csv_folder), warehouse, conventions=parse_options)
    report = {
        row[:2]: row[2:]
        for row in rows(parse_options_report(str(csv_folder), warehouse, parse_options))
    }
    assert len(report) == 33
    assert report["sales", "order_date"] == (
        3,
        0,
        0,
        1,
        date(2020, 1, 5),
        date(2020, 2, 1),
    )
    assert report["sales", "delivery_date"] == (
        3,
        0,
        0,
        1,
        date(2020, 1, 9),
        date(2020, 2, 13),
    )
    assert report["sales", "quantity"] == (3, 1, 1, 0, None, None)
    assert report["customers", "state_code"] == (2, 2, 1, 0, None, None)


@pytest.mark.parametrize(
    ("file", "good", "bad", "complaint"),
    [
        ("Sales.csv", "2/1/2020", "2/30/2020", "Unreadable order_date"),
        ("Products.csv", "$0.00", "free", "Unreadable unit_cost_usd"),
        ("Sales.csv", ",3,", ",three,", "Unreadable quantity"),
        ("Stores.csv", "Online,Online", "Online,On,line", "MALFORMED"),
    ],
)
def test_parse_error_aborts_load_without_overwriting_tables(
    spark, csv_folder, warehouse, file, good, bad, complaint
):
    warehouse.table("customers").replace(spark.range(1).toDF("customer_key"))
    (csv_folder / file).write_bytes(
        (csv_folder / file).read_bytes().replace(good.encode(), bad.encode())
    )
    with pytest.raises(Exception, match=complaint):
        load_warehouse(str(csv_folder), warehouse, AS_OF)
    assert [name for name in TABLES if warehouse.table(name).exists()] == ["customers"]
    assert rows(warehouse.read("customers")) == [(0,)]


def test_resumed_load_writes_only_remaining_tables(
    spark, warehouse, empty_source, awkward_source, monkeypatch
):
    load_exports(read_exports(spark, empty_source), warehouse, load_id="monday")
    exports = read_exports(spark, awkward_source)
    original_publish = Table.publish

    def publish_or_fail_on_stores(table, *args):
        if table.path.endswith("stores"):
            raise ConnectionError
        original_publish(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "publish", publish_or_fail_on_stores)
        load_exports(exports, warehouse, load_id="tuesday")
    assert load_exports(exports, warehouse, load_id="tuesday") == [
        "stores",
        "exchange_rates",
    ]
    for name, expected_df in read_star(spark, awkward_source).tables().items():
        assert_same_result(warehouse.read(name).toArrow(), expected_df.toArrow())
