"""Ingest the CSV files submitted by branches."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    isnull,
    lit,
    sha2,
    struct,
    when,
)

from tillroll.concurrency import run_concurrently
from tillroll.operators.cleaning import add_delivered_flag, add_delivery_time
from tillroll.operators.duplicates import latest_per_key
from tillroll.operators.frames import union_all
from tillroll.plans.feeds import merge
from tillroll.plans.load import replace_tables
from tillroll.schemas import BRANCH_DATASETS, SALES, TableSpec
from tillroll.sources.branch_files import read_records
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Warehouse


def load_branch_files(
    files: DataFrame, spec: TableSpec, warehouse: Warehouse
) -> DataFrame:
    """Write the valid records from one dataset's files to `branch_<dataset>` and return that table.

    Invalid records do not fail the job. They are written to `branch_<dataset>_quarantine` with their
    file id, raw text and rejection reason.
    """
    is_valid = isnull("reason")
    records = materialize(
        read_records(files, spec).withColumn("record", when(~is_valid, col("record")))
    )
    valid = records.filter(is_valid).select("file_id", *spec.columns)
    if spec is SALES:
        valid = add_delivered_flag(add_delivery_time(valid))
    rejected = records.filter(~is_valid).select(
        "file_id", "record_number", "reason", "record"
    )
    table_name = f"branch_{spec.name}"
    replace_tables({table_name: valid, f"{table_name}_quarantine": rejected}, warehouse)
    return warehouse.read(table_name)


def merge_branch_files(batches: Sequence[DataFrame], warehouse: Warehouse) -> None:
    """Upsert the valid records from branch files into the sales, products and customers tables.

    Files are ordered by position in `batches`, then by id. The latest valid record for a key replaces all its existing
    rows and is stored with its `file_id`. Invalid and null-key records go to `<dataset>_files_quarantine`. A file is
    skipped if an earlier one, in this or any previous run, had the same dataset and content. The `merged_files` table
    tracks processed files and is written last, so an interrupted run is safe to retry.
    """
    digest = sha2("content", 256).alias("digest")
    files = union_all(
        batch.select(
            struct(lit(index).alias("turn"), "file_id", digest).alias("file_id"),
            "dataset",
            "content",
        )
        for index, batch in enumerate(batches)
    )
    file_log = warehouse.table("merged_files")
    dedup_keys = ["dataset", "digest"]
    unique_files = files.groupBy("dataset", col("file_id.digest").alias("digest")).agg(
        F.min("file_id").alias("file_id")
    )
    unique_files = materialize(
        unique_files.join(file_log.read(), dedup_keys, "left_anti")
        if file_log.exists()
        else unique_files
    )
    if not unique_files.isEmpty():
        new_files = files.join(unique_files.select("file_id"), "file_id", "left_semi")
        run_concurrently(
            {
                spec.name: partial(_merge_dataset, new_files, spec, warehouse)
                for spec in BRANCH_DATASETS
            }
        )
        file_log.append(unique_files.select(*dedup_keys, "file_id.file_id"))


def _merge_dataset(files: DataFrame, spec: TableSpec, warehouse: Warehouse) -> None:
    has_null_key = array_contains(array(*map(isnull, spec.key)), True)
    is_valid = isnull("reason")
    records = read_records(files, spec).withColumn(
        "reason", coalesce("reason", when(has_null_key, "missing_key"))
    )
    records = materialize(records.withColumn("record", when(~is_valid, col("record"))))

    latest = latest_per_key(
        records.filter(is_valid), spec.key, ["file_id", "record_number"]
    )
    upserts = latest.select(*spec.columns, "file_id.file_id")
    upserts = materialize(
        add_delivered_flag(add_delivery_time(upserts)) if spec is SALES else upserts
    )
    merge(warehouse.table(spec.name), spec.key, upserts, upserts)

    quarantine = warehouse.table(f"{spec.name}_files_quarantine")
    rejected = records.filter(~is_valid).select(
        "file_id.file_id", "file_id.digest", "record_number", "reason", "record"
    )
    quarantine.append(
        rejected.join(quarantine.read(), "digest", "left_anti")
        if quarantine.exists()
        else rejected
    )
