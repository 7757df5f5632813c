"""Tests for conforming a star schema, comparing loads and merging branch files. The invalid rows are synthetic."""

import pytest

from tests.support import (
    assert_same_result,
    make_customer,
    make_input_df,
    make_product,
    rows,
    make_sale,
    sorted_rows,
    make_star,
)
from tillroll import read_star
from tillroll.plans.conform import conform, validate
from tillroll.plans.intake import merge_branch_files
from tillroll.plans.load import replace_tables
from tillroll.quality.differences import compare_tables
from tillroll.schemas import SALES
from tillroll.sources.tables import Table


def test_conformed_and_quarantined_rows_reconcile_with_input(
    spark, warehouse, awkward_source
):
    star = read_star(spark, awkward_source)
    conform(star, warehouse)
    for name in ("sales", "products", "customers", "stores"):
        conformed_df = warehouse.read(f"conformed_{name}")
        if name != "sales":
            conformed_df = conformed_df.filter("NOT is_placeholder").drop(
                "is_placeholder"
            )
        combined_df = conformed_df.union(
            warehouse.read(f"conformed_{name}_quarantine").drop("reason")
        )
        assert_same_result(combined_df.toArrow(), star.table(name).toArrow())


def test_validation_error_lists_failed_checks(spark):
    with pytest.raises(ValueError, match="1 repeated sales, 1 unknown customers"):
        validate(make_star(spark, [make_sale(), make_sale()]))


def test_duplicate_count_change_is_reported_with_no_changed_columns(spark):
    old = [
        make_sale(),
        make_sale(line_item=2),
        make_sale(line_item=3),
        make_sale(line_item=None),
    ]
    new = [
        make_sale(),
        make_sale(),
        make_sale(line_item=3),
        make_sale(line_item=4),
        make_sale(line_item=None, quantity=None, store_key=2),
    ]
    assert sorted_rows(
        compare_tables(make_star(spark, old).sales, make_star(spark, new).sales, SALES)
    ) == [
        (1, None, "changed", 1, 1, "store_key,quantity"),
        (1, 1, "changed", 1, 2, ""),
        (1, 2, "removed", 1, 0, None),
        (1, 4, "added", 0, 1, None),
    ]


def test_merge_upserts_corrections_and_deduplicates_resent_files_after_failure(
    spark, warehouse, monkeypatch
):
    def make_batch(*files):
        records = [
            {
                "file_id": file_id,
                "dataset": "products",
                "content": b"ProductKey,Product Name\n" + body,
            }
            for file_id, body in files
        ]
        return make_input_df(spark, "export_files", records)

    def fail_on_merged_files_append(table, *args):
        if table.path.endswith("merged_files"):
            raise ConnectionError
        original_append(table, *args)

    products = [make_product(), make_product(), make_product(product_key=3)]
    original_append = Table.append
    replace_tables(
        make_star(
            spark, [make_sale()], products=products, customers=[make_customer()]
        ).tables(),
        warehouse,
    )
    stale_csv = b"1,First\n2,Early\n2,Late\n,Keyless\n"
    batches = [
        make_batch((7, stale_csv)),
        make_batch((1, b"1,Corrected\n1,Too,Long\n"), (2, stale_csv)),
    ]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", fail_on_merged_files_append)
        merge_branch_files(batches, warehouse)
    merge_branch_files(batches, warehouse)
    merge_branch_files([make_batch((9, stale_csv))], warehouse)

    actual = sorted_rows(
        warehouse.read("products"), "product_key", "product_name", "file_id"
    )
    assert actual == [(1, "Corrected", 1), (2, "Late", 7), (3, "Kettle", None)]
    quarantine = warehouse.read("products_files_quarantine")
    assert sorted_rows(quarantine, "file_id", "reason") == [
        (1, "too_many_fields"),
        (7, "missing_key"),
    ]
    assert rows(warehouse.read("sales"), "order_number") == [(1,)]
