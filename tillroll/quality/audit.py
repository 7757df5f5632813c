"""Data quality audit of a load: violation counts and failing rows per table and check."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tillroll.operators.duplicates import find_duplicates, multiplied
from tillroll.operators.frames import stack_labelled, union_all
from tillroll.quality.rules import row_checks
from tillroll.schemas import TableSpec


class Audit(NamedTuple):
    """A table's `violations` per check, duplicates with `_copies` (`repeated`), and row check failures (`broken`)."""

    violations: Mapping[str, int]
    repeated: DataFrame
    broken: DataFrame | None


def row_check_counts(spec: TableSpec, as_of: datetime | None = None) -> list[Column]:
    """Build named aggregates that count a cleaned table's rows, null values and violations per row-level check."""
    null_count = zeroifnull(
        F.sum(sum(isnull(name).cast("int") for name in spec.columns))
    )
    failure_counts = [
        count_if(check).alias(name)
        for name, check in row_checks(spec.name, as_of).items()
    ]
    return [
        count("*").alias("rows"),
        null_count.alias("missing_values"),
        *failure_counts,
    ]


def audit_table(
    df: DataFrame, spec: TableSpec, as_of: datetime | None = None
) -> DataFrame:
    """Return the number of `violations` per `check_name` for a cleaned table, including zero counts."""
    audit = audit_rows(df, spec, as_of=as_of)
    return violation_counts(df.sparkSession, {spec.name: audit}).drop("table_name")


def audit_rows(
    df: DataFrame,
    spec: TableSpec,
    row_counts: Mapping[str, int] | None = None,
    as_of: datetime | None = None,
) -> Audit:
    """Run all checks on a cleaned table. Pass precomputed `row_check_counts` as `row_counts` to avoid a scan."""
    row_counts = row_counts or df.agg(*row_check_counts(spec, as_of)).first().asDict()
    checks = row_checks(spec.name, as_of)
    duplicates = find_duplicates(df, spec.key, row_counts.get("rows"))
    invalid = None
    if failed := [when(check, name) for name, check in checks.items()]:
        invalid = df.select(
            explode(array(*failed)).alias("check_name"), *spec.columns
        ).dropna(subset="check_name")
    violations = {
        "duplicate_rows": duplicates.duplicate_rows,
        "duplicate_keys": duplicates.duplicate_keys,
    }
    violations |= {name: row_counts[name] for name in ("missing_values", *checks)}
    return Audit(
        violations, duplicates.versions.select(*spec.columns, "_copies"), invalid
    )


def violation_counts(spark: SparkSession, audits: Mapping[str, Audit]) -> DataFrame:
    """Return the number of `violations` per `table_name` and `check_name`, including zero counts."""
    counts = [
        (name, *check)
        for name, audit in audits.items()
        for check in audit.violations.items()
    ]
    tables, checks, violations = (lit(list(column)) for column in zip(*counts))
    inline_expr = inline(arrays_zip(tables, checks, violations.cast("array<long>")))
    return (
        spark.range(0, 1, numPartitions=1)
        .select(inline_expr)
        .toDF("table_name", "check_name", "violations")
    )


def offending_rows(audits: Mapping[str, Audit]) -> DataFrame:
    """Return the failing rows of all tables, once per failed check, labelled with `table_name` and `check_name`.

    Duplicate keys list all their rows; exact duplicates list only the copies after the first.
    """
    duplicates = stack_labelled(
        "table_name", {name: audit.repeated for name, audit in audits.items()}
    )
    check_counts = create_map(
        lit("duplicate_keys"), "_copies", lit("duplicate_rows"), col("_copies") - 1
    )
    data_columns = duplicates.drop("table_name", "_copies").columns
    counts_df = duplicates.select(
        "table_name", explode(check_counts).alias("check_name", "_times"), *data_columns
    )
    findings = multiplied(counts_df, "_times")
    invalid_dfs = {
        name: audit.broken for name, audit in audits.items() if audit.broken is not None
    }
    return (
        union_all([findings, stack_labelled("table_name", invalid_dfs)])
        if invalid_dfs
        else findings
    )
