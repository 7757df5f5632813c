"""Query entry points for the models. Each takes a session and a `source`: a warehouse or a directory of exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    anchors,
    bundles,
    delivery_days,
    forecast,
    linkage,
    recommendations,
    repeat_purchase,
    segments,
)
from tillroll.models.baskets import build_baskets
from tillroll.sources.warehouse import open_star

# Default train/test cutoff: models train on sales before this date and are evaluated on the rest.
HOLDOUT_START = date(2024, 1, 1)


def basket_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return product pairs that are bought together, with confidence and lift, for cross-selling."""
    return bundles.basket_pairs(build_baskets(open_star(spark, source).sales))


def frequent_baskets(spark: SparkSession, source: str) -> DataFrame:
    """Return itemsets of two to four products that are frequently ordered together."""
    return bundles.frequent_baskets(build_baskets(open_star(spark, source).sales))


def anchor_products(spark: SparkSession, source: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph, to find those that drive other sales."""
    return anchors.rank_anchor_products(build_baskets(open_star(spark, source).sales))


def customer_duplicate_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customer keys that belong to the same person."""
    return linkage.customer_duplicate_clusters(open_star(spark, source).customers)


def customer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(open_star(spark, source))


def repeat_purchase_model(
    spark: SparkSession, source: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return each existing buyer's probability of ordering again within a year, with the actual outcome."""
    return repeat_purchase.repeat_purchase_model(open_star(spark, source).sales, cutoff)


def delivery_days_model(
    spark: SparkSession, source: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return predicted and actual delivery times for orders placed on or after `cutoff`."""
    return delivery_days.delivery_days_model(open_star(spark, source).sales, cutoff)


def category_revenue_forecast(
    spark: SparkSession, source: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return twelve months of forecast and actual revenue for each category."""
    return forecast.category_revenue_forecast(open_star(spark, source), cutoff)


def product_recommendations(
    spark: SparkSession, source: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Recommend five products per buyer that they had not purchased before `cutoff`."""
    return recommendations.product_recommendations(open_star(spark, source), cutoff)
