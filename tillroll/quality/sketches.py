"""Single-pass profiling for tables too large to sort. Each task emits only a fixed-size sketch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    get,
    hll_sketch_estimate,
    percentile_approx,
    when,
    xxhash64,
)

from tillroll.functions.sketches import distinct_count_sketch
from tillroll.operators.frames import summarize_columns
from tillroll.quality.profiling import QUARTILES, numeric_columns, present_value


def approx_numeric_summary(
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Compute exact count, min and max, and quartiles with a rank error of at most `relative_error` * count."""
    probabilities = [float(probability) for probability in QUARTILES.values()]

    def build_aggregates(name: str) -> list[Column]:
        value = present_value(rows, name)
        return [
            count(value).alias("n"),
            F.min(value).alias("min"),
            percentile_approx(value, probabilities, round(1 / relative_error)).alias(
                "quartiles"
            ),
            F.max(value).alias("max"),
        ]

    quartiles = (
        get("quartiles", index).alias(name) for index, name in enumerate(QUARTILES)
    )
    summary = summarize_columns(
        rows, columns or numeric_columns(rows), build_aggregates
    )
    return summary.select("column_name", "n", "min", *quartiles, "max")


def approx_column_cardinality(rows: DataFrame) -> DataFrame:
    """Return each column's exact `non_null_count` and estimated distinct count, `approx_distinct`."""

    def build_aggregates(name: str) -> list[Column]:
        value = present_value(rows, name)
        # Hash the value first because the HLL sketch supports few types and ignores empty strings.
        sketch = distinct_count_sketch(when(value.isNotNull(), xxhash64(value)))
        return [
            count(value).alias("non_null_count"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        ]

    return summarize_columns(rows, rows.columns, build_aggregates)
