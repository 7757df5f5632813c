"""Monthly time series. Inputs are already aggregated by month, so their size scales with the number of months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    sequence,
    when,
)


def fill_missing_months(
    monthly: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill each group's missing months between the overall first and last month.

    `monthly` has one row per `group_columns` and non-null `month_start`; its other columns are numeric. Each
    row is exploded to cover the gap to its group's next row, so no join is needed and the input is computed once.
    """
    month = col("month_start")
    group_window = Window.partitionBy(*group_columns).orderBy(month)
    global_window = Window.partitionBy()
    range_start = when(
        lag(month).over(group_window).isNull(), F.min(month).over(global_window)
    ).otherwise(month)
    range_end = coalesce(
        add_months(lead(month).over(group_window), -1), F.max(month).over(global_window)
    )
    month_ranges = monthly.withColumn(
        "_months", sequence(range_start, range_end, expr("INTERVAL 1 MONTH"))
    )
    measures = [
        name for name in monthly.columns if name not in (*group_columns, "month_start")
    ]
    return month_ranges.withColumn("_month", explode("_months")).select(
        *group_columns,
        col("_month").alias("month_start"),
        *(
            when(col("_month") == month, col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
