"""Detect added, removed and changed keys by diffing two loads of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count_if,
    expr,
    isnull,
    least,
    lit,
    posexplode,
    shiftright,
    try_sum,
    when,
    xxhash64,
)

from tillroll.operators.frames import stack_labelled
from tillroll.operators.joins import null_safe_lookup
from tillroll.operators.screening import KeyScreen
from tillroll.schemas import TableSpec
from tillroll.sizing import bounded_tasks, estimated_rows
from tillroll.sources.scratch import materialize, materialize_with_total

_LOADS = ("old", "new")


def compare_tables(old_df: DataFrame, new_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key whose rows differ in values or count, with its `change` type and `changed_columns`.

    A column has changed if its set of values for the key differs. Comparisons are null-safe, including on keys. The
    first pass shuffles only checksums. Full rows are compared where checksums differ, and only the rows of changed
    keys are compared column by column.
    """
    key = list(spec.key)
    is_new = col("load") == "new"
    combined_df = stack_labelled(
        "load",
        {"old": old_df.select(*spec.columns), "new": new_df.select(*spec.columns)},
    )
    with bounded_tasks(combined_df.sparkSession, estimated_rows(combined_df)):
        mismatches, mismatch_count = materialize_with_total(
            _checksum_mismatches(combined_df, key[0], spec), lit(1)
        )
        candidates = KeyScreen(mismatches, key[:1], mismatch_count).candidates(
            combined_df
        )
        load_counts = count_if(~is_new).alias("old"), count_if(is_new).alias("new")
        versions = materialize(candidates.groupBy(*spec.columns).agg(*load_counts))
        totals = versions.groupBy(*key).agg(
            *(F.sum(load).alias(f"{load}_rows") for load in _LOADS),
            expr("bool_or(old != new) AS differs"),
        )
        change = (
            when(col("old_rows") == 0, "added")
            .when(col("new_rows") == 0, "removed")
            .otherwise("changed")
        )
        diff_df = materialize(
            totals.filter("differs").select(
                *key, change.alias("change"), "old_rows", "new_rows"
            )
        )
        is_changed = col("change") == "changed"
        changed_df = materialize(
            _with_changed_columns(diff_df.filter(is_changed), versions, spec)
        )
    return changed_df.unionByName(diff_df.filter(~is_changed), allowMissingColumns=True)


def _checksum_mismatches(df: DataFrame, group_key: str, spec: TableSpec) -> DataFrame:
    """Return the `group_key` values whose checksums differ between the two loads.

    A checksum is two sums of 56-bit row hashes, so it reflects duplicates but not order. Overflow is a mismatch.
    """
    # Spark's hash functions skip nulls, so include a bitmask of the null columns.
    null_mask = sum(
        isnull(name).cast("long") * (1 << index)
        for index, name in enumerate(spec.columns)
    )
    sign = when(col("load") == "new", 1).otherwise(-1)
    hashes = {
        f"sum_{seed}": shiftright(xxhash64(lit(seed), null_mask, *spec.columns), 8)
        for seed in (1, 2)
    }
    deltas = df.groupBy(group_key).agg(
        *(try_sum(sign * value).alias(name) for name, value in hashes.items())
    )
    return deltas.filter("NOT (sum_1 <=> 0 AND sum_2 <=> 0)").select(group_key)


def _with_changed_columns(
    changes: DataFrame, versions: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add `changed_columns`, listing the columns where a key has a value that appears in only one load."""
    cells = posexplode(
        array(*(col(name).cast("string") for name in spec.columns))
    ).alias("place", "value")
    values = null_safe_lookup(versions, changes.hint("merge"), spec.key).select(
        *changes.columns, *_LOADS, cells
    )
    counts = values.groupBy(*changes.columns, "place", "value").agg(
        *(F.sum(load).alias(load) for load in _LOADS)
    )
    changed_index = when(least(*_LOADS) == 0, col("place"))
    changed_names = [
        when(bool_or(changed_index == index), name)
        for index, name in enumerate(spec.columns)
    ]
    return counts.groupBy(*changes.columns).agg(
        concat_ws(",", *changed_names).alias("changed_columns")
    )
