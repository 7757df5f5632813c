"""Forecast each category's monthly revenue a year ahead."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from tillroll.functions.money import usd
from tillroll.functions.months import month_index
from tillroll.operators.joins import null_safe_lookup
from tillroll.operators.star import Star
from tillroll.sources.scratch import materialize

# Total line count at which a category's seasonality is weighted equally with chain-wide seasonality.
_SHRINKAGE_PRIOR_LINES = 5000
# Fraction of last year's growth that is expected to continue.
_TREND_DAMPING = 0.5


def category_revenue_forecast(
    star: Star, first_month: date, max_growth: float = 0.15
) -> DataFrame:
    """Return `forecast_usd` and `actual_usd` for twelve months from `first_month`, per category with prior sales.

    The forecast is last year's monthly level times a damped trend times the month's seasonal index.
    Small categories are shrunk towards chain-wide seasonality. Months with no sales across the chain are treated
    as closures and excluded from level and seasonality. The trend is capped at `max_growth` in either direction.
    """
    months_ahead = month_index("month_start") - month_index(lit(first_month))
    monthly = materialize(
        star.lines("category")
        .groupBy(
            "category",
            floor(months_ahead / 12).alias("year"),
            pmod(months_ahead, lit(12)).alias("month"),
        )
        .agg(
            usd(zeroifnull(F.sum("revenue_cents"))).alias("revenue"),
            F.sum("line_count").alias("lines"),
        )
    )
    actuals = monthly.filter(col("year") == 0).select("category", "month", "revenue")
    forecasts = _compute_forecasts(
        _build_monthly_revenue_grid(monthly.filter(col("year") < 0)), max_growth
    )
    return null_safe_lookup(forecasts, actuals, ["category", "month"], "left").select(
        "category",
        add_months(lit(first_month.replace(day=1)), "month").alias("month_start"),
        zeroifnull("revenue").alias("actual_usd"),
        "forecast_usd",
    )


def _build_monthly_revenue_grid(history: DataFrame) -> DataFrame:
    """Return twelve rows per category and year with sales.

    Revenue for a missing month is 0 if other categories had sales, and null if none did.
    """
    years = history.groupBy("category", "year").agg(
        array(
            *(F.max(when(col("month") == month, col("revenue"))) for month in range(12))
        ).alias("revenues"),
        F.sum("lines").alias("yearly_lines"),
    )
    monthly = years.select(
        "category",
        "year",
        "yearly_lines",
        posexplode("revenues").alias("month", "revenue"),
    )
    chain_was_open = count("revenue").over(Window.partitionBy("year", "month")) > 0
    return monthly.withColumn(
        "revenue", when(chain_was_open, greatest("revenue", lit(0.0)))
    )


def _compute_forecasts(monthly: DataFrame, max_growth: float) -> DataFrame:
    def level_for_year(year: int) -> Column:
        return F.max(when(col("year") == year, col("level")))

    seasonal_stats = (
        monthly.withColumn(
            "level", avg("revenue").over(Window.partitionBy("category", "year"))
        )
        .groupBy("category", "month")
        .agg(
            F.sum("revenue").alias("observed"),
            F.sum(when(col("revenue").isNotNull(), col("level"))).alias("expected"),
            F.sum("yearly_lines").alias("lines"),
            level_for_year(-1).alias("level"),
            zeroifnull(try_divide(level_for_year(-1), level_for_year(-2)) - 1).alias(
                "growth"
            ),
        )
    )
    month_window = Window.partitionBy("month")
    chain_index = coalesce(
        try_divide(
            F.sum("observed").over(month_window), F.sum("expected").over(month_window)
        ),
        lit(1.0),
    )
    category_index = coalesce(try_divide("observed", "expected"), chain_index)
    category_weight = col("lines") / (col("lines") + _SHRINKAGE_PRIOR_LINES)
    trend = 1 + greatest(
        lit(-max_growth),
        least(lit(max_growth), _TREND_DAMPING * category_weight * col("growth")),
    )
    forecast = (
        zeroifnull("level")
        * trend
        * (category_weight * category_index + (1 - category_weight) * chain_index)
    )
    return seasonal_stats.select("category", "month", forecast.alias("forecast_usd"))
