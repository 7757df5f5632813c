"""End-to-end CLI tests, from loading CSV files to querying the published views."""

import pyarrow.parquet as pq
import pytest

from tests.support import rows
from tillroll.cli import main


def test_warehouse_option_is_accepted_only_for_queries_that_write(
    spark, awkward_source, warehouse
):
    main(
        [
            "run",
            "clean_stores",
            "--source",
            awkward_source,
            "--warehouse",
            warehouse.root,
        ]
    )
    assert warehouse.table("stores").exists()
    with pytest.raises(SystemExit, match="takes no target"):
        main(
            [
                "run",
                "kpi_summary",
                "--source",
                awkward_source,
                "--warehouse",
                warehouse.root,
            ]
        )


def test_loads_and_publishes_export_with_custom_parse_options(
    spark, csv_folder, warehouse
):
    sales_path = csv_folder / "Sales.csv"
    sales_path.write_text(
        sales_path.read_text().replace("2/1/2020,", "2020-02-01 00:00:00,N/A")
    )
    options = ["--date-format", "yyyy-MM-dd HH:mm:ss", "--null-word", "N/A"]
    main(["load", "--csv", str(csv_folder), "--warehouse", warehouse.root, *options])
    main(["publish", "--warehouse", warehouse.root, "--database", "stamped"])
    assert rows(
        spark.sql("SELECT count(order_date), count(delivery_date) FROM stamped.sales")
    ) == [(3, 2)]


def test_dashboard_refreshes_from_csv_files(csv_folder, warehouse, capsys):
    main(["dashboard", "--csv", str(csv_folder), "--warehouse", warehouse.root])
    assert "9096.5" in capsys.readouterr().out
    assert rows(warehouse.read("dashboard_category_share")) == [("Küche", 9096.5, 100)]


def test_audit_runs_directly_on_csv_files_with_as_of_date(spark, csv_folder, capsys):
    for as_of, is_flagged in (("2024-06-01", True), ("2026-06-01", False)):
        main(
            ["run", "suspicious_stores", "--source", str(csv_folder), "--as-of", as_of]
        )
        assert ("future_open_date" in capsys.readouterr().out) == is_flagged


def test_compaction_lists_unreferenced_directories_without_deleting_them(
    spark, warehouse, capsys
):
    table = warehouse.table("numbers")
    for _ in range(2):
        table.append(spark.range(1))
    old_version = table.version()
    main(["compact", "numbers", "--warehouse", warehouse.root, "--keep-versions", "1"])
    assert capsys.readouterr().out.splitlines() == sorted(
        f"{table.path}/{name}" for name in old_version.folders
    )
    assert rows(table.read()) == rows(table.read(version=old_version)) == [(0,), (0,)]
    with pytest.raises(SystemExit, match="No table"):
        main(["compact", "letters", "--warehouse", warehouse.root])
