"""Full load of the five exports into cleaned, audited warehouse tables."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    find_in_set,
    isnull,
    lit,
    zeroifnull,
)

from tillroll.concurrency import run_concurrently
from tillroll.operators.cleaning import NULLED, RESPELLED, clean
from tillroll.operators.frames import stack_labelled, summarize_columns
from tillroll.quality.audit import (
    Audit,
    audit_rows,
    offending_rows,
    row_check_counts,
    violation_counts,
)
from tillroll.schemas import DATE, TABLES, TableSpec
from tillroll.sizing import bounded_tasks
from tillroll.sources.csv import read_csv_export
from tillroll.sources.tables import VersionMetadata, StagedWrite
from tillroll.sources.warehouse import Warehouse

_CHANGE_TRACKING_COLUMNS = {"null_words": NULLED, "respelled_dates": RESPELLED}


@dataclass(frozen=True)
class ParseOptions:
    """Source-specific parsing options.

    `date_formats` are Spark date patterns, tried in order after the two default formats. A field in any column that
    exactly matches one of the `null_words` is parsed as null.
    """

    date_formats: Sequence[str] = ()
    null_words: Sequence[str] = ()


def replace_tables(
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    load_id: str | None = None,
    metrics: Mapping[str, Sequence[Column]] | None = None,
    get_changes: Callable[
        [str, StagedWrite], VersionMetadata | None
    ] = lambda name, staged: None,
) -> list[str]:
    """Overwrite warehouse tables and return the names of those that were written.

    All tables are staged before any is published, so bad input leaves them all unchanged. If a run is
    interrupted while publishing, retrying with the same `load_id` writes only the remaining tables.
    A table's `metrics` are collected during the write and stored in its version metadata under `measured`. The result
    of `get_changes` for the staged table is stored under `changes`.
    """
    metadata = {"load": load_id or uuid4().hex}
    targets = {name: warehouse.table(name) for name in tables}
    pending = {
        name: table for name, table in targets.items() if not table.has(metadata)
    }
    jobs = {
        name: partial(table.stage, tables[name], (metrics or {}).get(name, ()))
        for name, table in pending.items()
    }
    # Write tasks sort their rows by partition, so keep them small enough to avoid spilling.
    with bounded_tasks(warehouse.spark, megabytes=32):
        staged = run_concurrently(jobs)
    for name, table in targets.items():
        if name in staged:
            counts = {
                "measured": staged[name].measured,
                "changes": get_changes(name, staged[name]),
            }
            table.publish(staged[name], metadata | counts)
        else:
            table.announce()
    return list(staged)


def load_exports(
    exports: Mapping[str, DataFrame],
    warehouse: Warehouse,
    strict: bool = True,
    load_id: str | None = None,
) -> list[str]:
    """Clean the given exports and write them with `replace_tables`, keeping every row.

    With `strict`, an unparseable sales date or product amount fails the load instead of becoming null.
    """
    cleaned = {
        name: clean(export, TABLES[name], strict) for name, export in exports.items()
    }
    return replace_tables(cleaned, warehouse, load_id)


def load_warehouse(
    csv_folder: str,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    load_id: str | None = None,
    conventions: ParseOptions = ParseOptions(),
) -> DataFrame:
    """Load and audit the five CSV exports, write the violation counts to `load_audit`, and return that table.

    Rows that fail a check stay in their tables and are also listed in `load_findings`. Opening dates on or after
    `as_of` (default: now) are treated as future dates. Row check violations and fields changed by `conventions`
    are counted while the tables are written.
    """
    track_changes = bool(conventions.date_formats or conventions.null_words)
    observations = {name: Observation() for name in TABLES}

    def prepare_table(spec: TableSpec) -> DataFrame:
        rows = _read_and_clean(
            warehouse.spark, csv_folder, spec, conventions, track_changes
        )
        return (
            rows.observe(observations[spec.name], *_change_counts(spec)).drop(
                NULLED, RESPELLED
            )
            if track_changes
            else rows
        )

    def get_changes(name: str, staged: StagedWrite) -> VersionMetadata | None:
        rows_written = staged.measured["rows"]
        observed = observations[name].get if track_changes and rows_written else {}
        # Observing before the shuffle keeps shuffled rows narrow, but tasks that are rerun there are double-counted.
        return (
            {"source": _source_signature(csv_folder, conventions), **observed}
            if observed.get("rows") == rows_written
            else None
        )

    def audit_table(spec: TableSpec) -> Audit:
        table = warehouse.table(spec.name)
        version = table.version()
        return audit_rows(
            table.read(version=version), spec, version.marks.get("measured"), as_of
        )

    tables = run_concurrently(
        {name: partial(prepare_table, spec) for name, spec in TABLES.items()}
    )
    metrics = {name: row_check_counts(spec, as_of) for name, spec in TABLES.items()}
    replace_tables(tables, warehouse, load_id, metrics, get_changes)
    audits = run_concurrently(
        {name: partial(audit_table, spec) for name, spec in TABLES.items()}
    )
    reports = {
        "load_audit": violation_counts(warehouse.spark, audits),
        "load_findings": offending_rows(audits),
    }
    replace_tables(reports, warehouse)
    return warehouse.read("load_audit")


def parse_options_report(
    csv_folder: str, warehouse: Warehouse, conventions: ParseOptions
) -> DataFrame:
    """Report each loaded column's row count, null count, date range and number of fields changed by `conventions`.

    Tables loaded from the same folder with the same options reuse the change counts recorded at load time.
    The files are reread only if no such counts exist.
    """
    jobs = {
        name: partial(
            _parse_options_stats, csv_folder, warehouse, TABLES[name], conventions
        )
        for name in TABLES
    }
    return stack_labelled("table_name", run_concurrently(jobs))


def warehouse_stats(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's row count, distinct key count and date range, to verify a load."""
    return stack_labelled(
        "table_name",
        {
            name: _table_stats(warehouse.read(name), spec)
            for name, spec in TABLES.items()
        },
    )


def _table_stats(rows: DataFrame, spec: TableSpec) -> DataFrame:
    date_column = next(map(col, spec.columns_of(DATE)), lit(None).cast(DATE))
    key_stats = rows.groupBy(*spec.key).agg(
        count("*").alias("rows"),
        F.min(date_column).alias("first"),
        F.max(date_column).alias("last"),
    )
    return key_stats.agg(
        zeroifnull(F.sum("rows")).alias("row_count"),
        count("*").alias("distinct_keys"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )


def _read_and_clean(
    spark: SparkSession,
    csv_folder: str,
    spec: TableSpec,
    conventions: ParseOptions,
    noting: bool,
) -> DataFrame:
    export = read_csv_export(spark, csv_folder, spec, conventions.null_words, noting)
    return clean(export, spec, True, conventions.date_formats, noting)


def _source_signature(csv_folder: str, conventions: ParseOptions) -> str:
    return json.dumps(
        [
            str(csv_folder),
            list(conventions.date_formats or ()),
            list(conventions.null_words),
        ]
    )


def _change_counts(spec: TableSpec) -> list[Column]:
    """Build aggregates counting total `rows` and changed rows per change type and column, e.g. `null_words:quantity`."""
    tracked_columns = {NULLED: spec.columns, RESPELLED: spec.columns_of(DATE)}
    change_counts = (
        count_if(
            (col(tracking_column) != "") & (find_in_set(lit(name), tracking_column) > 0)
        ).alias(f"{change}:{name}")
        for change, tracking_column in _CHANGE_TRACKING_COLUMNS.items()
        for name in tracked_columns[tracking_column]
    )
    return [count("*").alias("rows"), *change_counts]


def _parse_options_stats(
    csv_folder: str, warehouse: Warehouse, spec: TableSpec, conventions: ParseOptions
) -> DataFrame:
    change_counts = warehouse.table(spec.name).version().marks.get("changes") or {}
    if change_counts.get("source") != _source_signature(csv_folder, conventions):
        tracked_rows = _read_and_clean(
            warehouse.spark, csv_folder, spec, conventions, noting=True
        )
        change_counts = tracked_rows.agg(*_change_counts(spec)).first().asDict()

    def build_aggregates(name: str) -> list[Column]:
        date_column = (
            col(name) if name in spec.columns_of(DATE) else lit(None).cast(DATE)
        )
        counts = count("*").alias("row_count"), count_if(isnull(name)).alias(
            "null_count"
        )
        changes = (
            lit(change_counts.get(f"{change}:{name}", 0)).cast("long").alias(change)
            for change in _CHANGE_TRACKING_COLUMNS
        )
        return [
            *counts,
            *changes,
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
        ]

    return summarize_columns(warehouse.read(spec.name), spec.columns, build_aggregates)
