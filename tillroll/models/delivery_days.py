"""Predict at order time how long delivery will take."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    dayofweek,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    trim,
    upper,
    when,
    xxhash64,
)

from tillroll.sources.scratch import materialize

# Features with unbounded cardinality. Each value's effect is stored in a lookup table.
_CATEGORICAL_FEATURES = ("store", "currency")


def delivery_days_model(
    sales: DataFrame, cutoff: date, trend_years: tuple[float, float] = (-10.0, 2.0)
) -> DataFrame:
    """Return `actual_days` and `predicted_days` for each delivered order placed on or after `cutoff`.

    The model trains on orders before `cutoff`, using log-transformed days to limit the influence of outliers
    such as lost parcels. A ridge regression is first fitted on calendar features and order size. Store and then
    currency are target-encoded as their mean residual, shrunk slightly towards 0, and a final regression
    combines all of these. The yearly trend is linear within `trend_years` of the cutoff and constant beyond.
    """
    orders = materialize(_delivered_orders(sales))
    is_training = col("order_date") < cutoff
    if training_count := orders.filter(is_training).count():
        features = _calendar_features(cutoff, trend_years)
        orders = _fit_predict_ridge(
            orders.withColumn("label", log1p("actual_days")),
            features,
            is_training,
            training_count,
        )
        for feature_col in _CATEGORICAL_FEATURES:
            effect_col = f"{feature_col}_effect"
            smoothed_residual = F.sum(col("label") - col("prediction")) / (
                count("*") + 1
            )
            effects = materialize(
                orders.filter(is_training)
                .groupBy(feature_col)
                .agg(smoothed_residual.alias(effect_col))
            )
            orders = orders.join(effects, feature_col, "left").fillna(0.0, effect_col)
            orders = orders.withColumn(
                "prediction", col("prediction") + col(effect_col)
            )
        features.append(
            sum(col(f"{feature_col}_effect") for feature_col in _CATEGORICAL_FEATURES)
        )
        orders = _fit_predict_ridge(
            orders.drop("prediction"), features, is_training, training_count
        )
    else:
        orders = orders.withColumn("prediction", lit(0.0))
    predicted_days = greatest(expm1("prediction"), lit(0.0)).alias("predicted_days")
    return orders.filter(~is_training).select(
        "order_number", "order_date", "actual_days", predicted_days
    )


def _delivered_orders(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per delivered order.

    Labels use only delivered lines. Features use all lines, because delivery status is unknown at order time.
    """
    is_delivered = col("delivery_time") >= 0
    order_date = F.min(when(is_delivered, col("order_date")))
    return (
        sales.filter(col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            order_date.alias("order_date"),
            datediff(F.max(when(is_delivered, col("delivery_date"))), order_date).alias(
                "actual_days"
            ),
            F.min("order_date").alias("placed"),
            F.min("store_key").alias("store"),
            # Hash the currency, because min() on a string would force a sort-based aggregation.
            F.min(xxhash64(upper(trim("currency_code")))).alias("currency"),
            log(count("*")).alias("log_lines"),
        )
        .filter(col("actual_days").isNotNull())
    )


def _calendar_features(cutoff: date, trend_years: tuple[float, float]) -> list[Column]:
    min_years, max_years = map(lit, trend_years)
    return [
        *(F.month("placed") == month for month in range(1, 13)),
        *(dayofweek("placed") == weekday for weekday in range(1, 8)),
        greatest(min_years, least(max_years, datediff("placed", lit(cutoff)) / 365.25)),
        col("log_lines"),
    ]


def _fit_predict_ridge(
    orders: DataFrame, features: list[Column], is_training: Column, training_count: int
) -> DataFrame:
    features_df = orders.withColumn(
        "features",
        array_to_vector(array(*(feature.cast("double") for feature in features))),
    )
    ridge = LinearRegression(
        regParam=1 / training_count, standardization=False, solver="normal"
    )
    return (
        ridge.fit(features_df.filter(is_training))
        .transform(features_df)
        .drop("features")
    )
