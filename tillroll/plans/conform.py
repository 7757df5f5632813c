"""Resolve audit findings by building a second star schema with unique keys and referential integrity.

The loaded tables keep every row, so in joins duplicate keys fan out sales and orphaned foreign keys drop them.
Joins on the `conformed_<name>` tables avoid both problems.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    isnull,
    lit,
    min_by,
    struct,
)

from tillroll.concurrency import run_concurrently
from tillroll.operators.duplicates import (
    duplicate_key_count,
    duplicate_key_rows,
    duplicate_rows,
)
from tillroll.operators.frames import quoted, stack_labelled, union_all
from tillroll.operators.star import Star
from tillroll.plans.load import replace_tables
from tillroll.schemas import CUSTOMERS, PRODUCTS, SALES, STORES, TableSpec
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Warehouse

# The flag and attribute columns that each dimension adds to a conformed line.
_DIMENSIONS = {
    CUSTOMERS: ("known_customer", "name"),
    STORES: ("known_store", "country", "square_meters"),
    PRODUCTS: ("known_product", "category", "unit_price_usd"),
}


def conform(star: Star, warehouse: Warehouse) -> None:
    """Overwrite the four conformed tables and their quarantine tables of rejected rows, then run `validate`.

    Keys referenced by retained sales but missing from their dimension get a row flagged `is_placeholder`.
    """
    specs = (SALES, *_DIMENSIONS)
    splits = run_concurrently(
        {
            spec.name: partial(one_row_per_key, star.table(spec.name), spec)
            for spec in specs
        }
    )
    conformed = {name: rows for name, (rows, _) in splits.items()}
    for spec in _DIMENSIONS:
        placeholders = _missing_dimension_keys(
            conformed["sales"], conformed[spec.name], spec
        ).withColumn("is_placeholder", lit(True))
        conformed[spec.name] = union_all(
            [
                conformed[spec.name].withColumn("is_placeholder", lit(False)),
                placeholders,
            ]
        )
    quarantines = {f"{name}_quarantine": rows for name, (_, rows) in splits.items()}
    replace_tables(
        {f"conformed_{name}": rows for name, rows in (conformed | quarantines).items()},
        warehouse,
    )
    validate(conformed_star(warehouse))


def conformed_star(warehouse: Warehouse) -> Star:
    """Return a `Star` of the conformed tables and the loaded exchange rates, usable by any report."""
    return Star(
        lambda name: warehouse.read(
            name if name == "exchange_rates" else f"conformed_{name}"
        )
    )


def one_row_per_key(rows: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by key, returning one row per fully non-null key and the rejected rows with their `reason`.

    Keeps the row with the fewest nulls, breaking ties by the smallest values in column order, nulls last. Only rows
    with duplicate keys are compared, which avoids a full-width shuffle of the table.
    """
    keys = list(spec.key)
    keyed_rows = rows.dropna(subset=list(spec.key))
    duplicates = materialize(duplicate_key_rows(keyed_rows, keys))
    null_count = sum(isnull(name).cast("int") for name in spec.columns)
    sort_key = struct(
        null_count, *(struct(isnull(name), name) for name in map(quoted, rows.columns))
    )
    deduped = materialize(
        duplicates.groupBy(*keys)
        .agg(min_by(struct("*"), sort_key).alias("best"))
        .select("best.*")
    )
    rejected = {
        "missing_key": rows.filter(array_contains(array(*map(isnull, keys)), True)),
        "copy": duplicate_rows(duplicates),
        "other_version": duplicates.subtract(deduped),
    }
    return union_all(
        [deduped, keyed_rows.join(deduped.select(*keys), keys, "left_anti")]
    ), stack_labelled("reason", rejected)


def validate(star: Star) -> None:
    """Raise `ValueError` if a key is duplicated or a sale references a key missing from its dimension."""
    checks = {"repeated sales": duplicate_key_count(star.sales, SALES.key)}
    for spec in _DIMENSIONS:
        checks[f"repeated {spec.name}"] = duplicate_key_count(
            star.table(spec.name), spec.key
        )
        checks[f"unknown {spec.name}"] = _missing_dimension_keys(
            star.sales, star.table(spec.name), spec
        ).agg(F.count("*"))
    counts = stack_labelled(
        "fault", {name: count.toDF("n") for name, count in checks.items()}
    )
    if violations := counts.filter(col("n") > 0).collect():
        raise ValueError(
            f"The star does not conform: {', '.join(f'{n} {check}' for check, n in violations)}."
        )


def conformed_lines(star: Star) -> DataFrame:
    """Return one row per sale of a conformed star, with each dimension's attributes and `known_*` flag."""
    lines = star.sales.select(*SALES.columns)
    flags = [flag for flag, *_ in _DIMENSIONS.values()]
    for spec, (flag, *attributes) in _DIMENSIONS.items():
        dimension = star.table(spec.name).select(
            *spec.key, (~col("is_placeholder")).alias(flag), *attributes
        )
        lines = lines.join(dimension, list(spec.key), "left")
    attributes = [name for _, *names in _DIMENSIONS.values() for name in names]
    revenue = (
        (col("quantity") * col("unit_price_usd")).cast("double").alias("revenue_usd")
    )
    return lines.select(*SALES.columns, *flags, *attributes, revenue).fillna(
        False, flags
    )


def _missing_dimension_keys(
    sales: DataFrame, dimension: DataFrame, spec: TableSpec
) -> DataFrame:
    return (
        sales.select(*spec.key)
        .dropna()
        .distinct()
        .join(dimension, list(spec.key), "left_anti")
    )
