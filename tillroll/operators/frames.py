"""Helpers for unioning and reshaping DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_labelled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_column` that holds each one's key in `dfs`."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks, e.g. from a CSV header, literally."""
    return "`" + name.replace("`", "``") + "`"


def summarize_columns(
    rows: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Sequence[Column]],
) -> DataFrame:
    """Return one row per column with its `column_name` and named aggregates, in a single pass over `rows`."""
    summaries = [
        struct(lit(name).alias("column_name"), *build_aggregates(name))
        for name in columns
    ]
    return rows.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
