"""Speed up date parsing with a broadcast lookup table of common date strings.

Date parsing is the most expensive step in scanning sales exports. The dates are concentrated in a few
years, so nearly all match a small lookup table, and only the rest need parsing.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce

from tillroll.functions.parsing import parse_date

# This range limits the lookup table to about 22,000 rows. It affects performance only, never results.
_FIRST_DAY = date(2015, 1, 1)
_END_DAY = date(2035, 1, 1)
_DATE_STRINGS_SQL = (
    "array(date_format(day, 'M/d/yyyy'), date_format(day, 'MM/dd/yyyy'), string(day))"
)


def look_up_dates(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return `df` with helper columns, and an expression equivalent to `parse_date` for each of `columns`.

    No rows are shuffled, added or dropped. Spark prunes the join for any date column a query does not use.
    """
    date_lookup = broadcast(_build_date_lookup(df.sparkSession))
    for name in columns:
        df = df.join(date_lookup.toDF(name, f"_{name}_found"), name, "left")
    return df, {name: coalesce(f"_{name}_found", parse_date(name)) for name in columns}


def _build_date_lookup(spark: SparkSession) -> DataFrame:
    offsets = spark.range(0, (_END_DAY - _FIRST_DAY).days, numPartitions=1)
    days = offsets.selectExpr(f"date_add(DATE '{_FIRST_DAY}', int(id)) AS day")
    return (
        days.selectExpr(f"explode({_DATE_STRINGS_SQL}) AS text", "day")
        .groupBy("text")
        .agg(F.min("day"))
    )
