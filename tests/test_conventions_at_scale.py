"""Tests that values affected by parse options are counted during the load, without extra scans of the exports."""

from datetime import date

from tests.support import rows, make_star
from tests.workload import recorded
from tillroll.plans.load import ParseOptions, parse_options_report, load_warehouse
from tillroll.schemas import CUSTOMERS, SALES

CONVENTIONS = ParseOptions(["d/M/yyyy"], ["N/A", "NA", "31/12/1999"])


def write_export(csv_dir, spec, records, *extra_headers):
    header = ",".join([*(field.header for field in spec.fields), *extra_headers])
    (csv_dir / spec.file_name).write_text("\n".join([header, *records]))


def collect_convention_report(csv_dir, warehouse, parse_options=CONVENTIONS):
    return {
        row[:2]: row[2:]
        for row in rows(parse_options_report(str(csv_dir), warehouse, parse_options))
    }


def test_load_and_report_scan_sales_at_most_five_times(
    spark, csv_folder, warehouse, tmp_path
):
    write_export(
        csv_folder,
        SALES,
        (f"{n % 9_999},1,13/1/2020,N/A,1,0,1,2,VRN" for n in range(10_000)),
    )
    with recorded(spark, tmp_path) as metrics:
        load_warehouse(str(csv_folder), warehouse, conventions=CONVENTIONS)
        report = collect_convention_report(csv_folder, warehouse)
    assert report["sales", "order_date"][:4] == (10_000, 0, 0, 10_000)
    assert report["sales", "delivery_date"][:4] == (10_000, 10_000, 10_000, 0)
    assert metrics.rows_read() // 10_000 <= 5


def test_load_time_counts_match_file_scan_for_edge_case_rows(
    spark, csv_folder, warehouse
):
    # Synthetic rows: a duplicate, one with only empty fields, and one with null markers (one looks like a date).
    sales = [
        *["1,1,13/1/2020,1/2/2020,1,0,1,NA,VRN,kept"] * 2,
        ",,,,,,,,,",
        "N/A,NA,1/1/1990,31/12/1999,,,,, NA,NA",
    ]
    write_export(csv_folder, SALES, sales, "Ref.No")
    write_export(csv_folder, CUSTOMERS, [])
    load_warehouse(str(csv_folder), warehouse, conventions=CONVENTIONS)

    report = collect_convention_report(csv_folder, warehouse)
    assert report["sales", "order_number"] == (4, 2, 1, 0, None, None)
    assert report["sales", "order_date"] == (
        4,
        1,
        0,
        2,
        date(1990, 1, 1),
        date(2020, 1, 13),
    )
    assert report["sales", "delivery_date"] == (
        4,
        2,
        1,
        0,
        date(2020, 1, 2),
        date(2020, 1, 2),
    )
    assert report["sales", "quantity"] == (4, 4, 2, 0, None, None)
    assert report["sales", "currency_code"] == (4, 1, 0, 0, None, None)
    assert report["customers", "birthday"] == (0, 0, 0, 0, None, None)
    assert collect_convention_report(f"{csv_folder}/", warehouse) == report
    assert (
        collect_convention_report(
            csv_folder, warehouse, ParseOptions(null_words=["VRN"])
        )["sales", "currency_code"][2]
        == 2
    )

    table = warehouse.table("sales")
    parquet_df = spark.read.parquet(f"{table.path}/{table.version().folders[0]}")
    assert (
        parquet_df.columns
        == table.read().columns
        == [*SALES.columns, "ref.no", "delivery_time", "delivered"]
    )
    assert table.read().filter("`ref.no` IS NULL").count() == 2


def test_recomputed_rows_are_not_double_counted(spark, csv_folder, warehouse):
    # Clustering samples its input before shuffling, so the scan tasks run twice, as they would after executor loss.
    warehouse.replace_clustered("sales", make_star(spark, []).sales)
    write_export(csv_folder, SALES, ["1,1,13/1/2020,N/A,1,0,1,2,VRN"])
    load_warehouse(str(csv_folder), warehouse, conventions=CONVENTIONS)
    report = collect_convention_report(csv_folder, warehouse)
    assert [report["sales", name][2:4] for name in ("order_date", "delivery_date")] == [
        (0, 1),
        (1, 0),
    ]
