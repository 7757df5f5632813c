"""File-level data quality checks for the CSV files submitted by branches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    lit,
    nullif,
    sha2,
    sort_array,
    when,
    zeroifnull,
)

from tillroll.operators.frames import union_all
from tillroll.operators.joins import lookup
from tillroll.schemas import BRANCH_DATASETS
from tillroll.sources.branch_files import read_records, with_header_names
from tillroll.sources.scratch import materialize


def branch_file_report(files: DataFrame) -> DataFrame:
    """Return one row per file with the issues its branch should fix before ingestion.

    `bad_records` counts the `records` that would be quarantined. `missing_columns` would be read as null
    and `extra_columns` ignored; both are sorted lists of headers. `copy_of` is the lowest file ID with the
    same dataset and content, or null if that is the file's own ID. Ingesting both would double-count records.
    """
    profiles = materialize(_profile_files(files))
    originals = profiles.groupBy("dataset", "digest").agg(
        F.min("file_id").alias("original")
    )
    record_counts = (
        union_all(
            read_records(files, spec).select("file_id", "reason")
            for spec in BRANCH_DATASETS
        )
        .groupBy("file_id")
        .agg(count("*").alias("records"), count("reason").alias("bad_records"))
    )
    return lookup(
        profiles.join(record_counts, "file_id", "left"),
        originals,
        ["dataset", "digest"],
    ).select(
        "file_id",
        "file_name",
        "dataset",
        zeroifnull("records").alias("records"),
        zeroifnull("bad_records").alias("bad_records"),
        "missing_columns",
        "extra_columns",
        nullif("original", "file_id").alias("copy_of"),
    )


def _profile_files(files: DataFrame) -> DataFrame:
    """Return each file's missing and extra columns, plus a digest to avoid shuffling its content."""
    dataset_headers = (
        when(
            col("dataset") == spec.name,
            lit([field.header.lower() for field in spec.fields]),
        )
        for spec in BRANCH_DATASETS
    )
    expected_headers = coalesce(*dataset_headers, array())
    return with_header_names(files).select(
        "file_id",
        "file_name",
        "dataset",
        array_join(sort_array(array_except(expected_headers, "names")), ", ").alias(
            "missing_columns"
        ),
        array_join(sort_array(array_except("names", expected_headers)), ", ").alias(
            "extra_columns"
        ),
        sha2("content", 256).alias("digest"),
    )
