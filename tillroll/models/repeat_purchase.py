"""Predict which existing buyers will order again within a year."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    struct,
    when,
)

from tillroll.sources.scratch import materialize


def repeat_purchase_model(sales: DataFrame, cutoff: date) -> DataFrame:
    """Predict the `probability` that each buyer seen before `cutoff` orders in the following twelve months.

    A logistic regression is trained on a snapshot from one year earlier, so sales on or after `cutoff`
    cannot leak into it. `bought_again` is the actual outcome, limited to the period the sales data covers.
    """
    scoring_cutoff = lit(cutoff)
    training_cutoff = add_months(scoring_cutoff, -12)
    orders = (
        sales.dropna(subset=["customer_key", "order_date"])
        .groupBy("customer_key", "order_number")
        .agg(
            F.min("order_date").alias("first_day"),
            _order_stats_as_of(training_cutoff, "then"),
            _order_stats_as_of(scoring_cutoff, "now"),
        )
    )
    buyers = materialize(
        orders.groupBy("customer_key").agg(
            _buyer_stats_as_of(training_cutoff, "then"),
            _buyer_stats_as_of(scoring_cutoff, "now"),
        )
    )
    training_df = _with_features(buyers, "then")
    scoring_df = _with_features(buyers, "now")

    training_count, positive_count = training_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    if 0 < positive_count < training_count:
        labelled = training_df.withColumn("label", col("bought_again").cast("double"))
        model = LogisticRegression(regParam=0.001, tol=1e-5).fit(labelled)
        # Score with column expressions: the model references its session, which is not serializable after observe().
        terms = (
            vector_to_array("features")[index] * float(weight)
            for index, weight in enumerate(model.coefficients)
        )
        scored = scoring_df.withColumn(
            "probability", 1 / (1 + exp(-(sum(terms) + model.intercept)))
        )
    else:
        scored = scoring_df.withColumn(
            "probability", lit((positive_count + 1) / (training_count + 2))
        )
    return scored.select(
        "customer_key", "orders_before", "recency_days", "bought_again", "probability"
    )


def _order_stats_as_of(cutoff: Column, snapshot_col: str) -> Column:
    order_date = col("order_date")
    return struct(
        F.max(when(order_date < cutoff, order_date)).alias("last_day"),
        bool_or((order_date >= cutoff) & (order_date < add_months(cutoff, 12))).alias(
            "in_next_year"
        ),
    ).alias(snapshot_col)


def _buyer_stats_as_of(cutoff: Column, snapshot_col: str) -> Column:
    age_days = datediff(cutoff, f"{snapshot_col}.last_day")
    return struct(
        count(when(age_days.isNotNull(), col("order_number"))).alias("orders_before"),
        count_if(age_days <= 365).alias("orders_last_year"),
        count_if(age_days <= 90).alias("orders_last_quarter"),
        F.min(age_days).alias("recency_days"),
        datediff(cutoff, F.min("first_day")).alias("tenure_days"),
        bool_or(f"{snapshot_col}.in_next_year").alias("bought_again"),
    ).alias(snapshot_col)


def _with_features(buyers: DataFrame, snapshot_col: str) -> DataFrame:
    existing_buyers = buyers.select("customer_key", f"{snapshot_col}.*").filter(
        col("recency_days").isNotNull()
    )
    feature_cols = (
        "orders_before",
        "orders_last_year",
        "orders_last_quarter",
        "recency_days",
        "tenure_days",
    )
    inactivity_ratio = col("recency_days") / col("tenure_days")
    return existing_buyers.withColumn(
        "features", array_to_vector(array(*map(log1p, feature_cols), inactivity_ratio))
    )
