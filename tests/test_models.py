"""Test record linkage against a brute-force reference and evaluate trained models on holdout sales."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, when

from tests.support import (
    get_physical_plan,
    make_product,
    rows,
    make_sale,
    get_sample_dir,
    settings,
    sorted_rows,
    make_star,
)
from tillroll import read_star
from tillroll.models.delivery_days import delivery_days_model
from tillroll.models.forecast import category_revenue_forecast
from tillroll.models.linkage import customer_duplicate_clusters
from tillroll.models.recommendations import product_recommendations
from tillroll.models.repeat_purchase import repeat_purchase_model
from tillroll.models.segments import customer_segments

CUTOFF = date(2024, 1, 1)


@pytest.fixture(scope="module")
def sample(spark):
    return read_star(spark, get_sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def awkward(spark, awkward_source):
    return read_star(spark, awkward_source)


def exclude_holdout(star):
    return star.with_sales(star.sales.where(col("order_date") < CUTOFF))


def collect_purchases(sales_df):
    purchases = defaultdict(set)
    for customer_key, product_key in rows(
        sales_df.select("customer_key", "product_key").dropna()
    ):
        purchases[customer_key].add(product_key)
    return purchases


def test_duplicate_clusters_match_pairwise_comparison(awkward):
    def get_match_fields(row):
        name, zip_code = (
            "".join((text or "").lower().split()) for text in (row.name, row.zip_code)
        )
        return {
            (field, value)
            for field, value in enumerate((name, row.birthday, zip_code))
            if value
        }

    customers = awkward.customers.where("customer_key IS NOT NULL").collect()
    clusters = {row.customer_key: {row.customer_key} for row in customers}
    for left, right in combinations(customers, 2):
        if len(get_match_fields(left) & get_match_fields(right)) >= 2:
            merged = clusters[left.customer_key] | clusters[right.customer_key]
            clusters |= dict.fromkeys(merged, merged)
    expected = [
        (key, min(members), len(members)) for key, members in sorted(clusters.items())
    ]
    assert {1, 2} < {size for _, _, size in expected}
    assert sorted_rows(customer_duplicate_clusters(awkward.customers)) == expected


def test_segments_explain_most_variance(sample):
    buyers = customer_segments(sample).toPandas()
    features = np.log1p(buyers[["recency_days", "orders", "revenue_usd"]])
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(buyers.segment).transform("mean")
    assert set(buyers.segment) == set(range(5))
    assert features.revenue_usd.groupby(buyers.segment).mean().is_monotonic_increasing
    assert (residuals**2).to_numpy().sum() <= 0.35 * (features**2).to_numpy().sum()


def test_segments_group_identical_buyers_and_exclude_negative_revenue(spark):
    star = make_star(
        spark,
        [
            make_sale(customer_key=1),
            make_sale(customer_key=2),
            make_sale(customer_key=3, quantity=-1),
        ],
    )
    assert sorted_rows(customer_segments(star)) == [
        (1, 0, 1, 1.0, 0),
        (2, 0, 1, 1.0, 0),
    ]


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(sample):
    buyers = repeat_purchase_model(sample.sales, CUTOFF).toPandas()
    n_positive = buyers.bought_again.sum()
    n_negative = (~buyers.bought_again).sum()
    rank_sum = buyers.probability.rank()[buyers.bought_again].sum()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.75
    assert abs(buyers.probability.mean() - buyers.bought_again.mean()) <= 0.15


def test_repeat_purchase_features_and_labels_are_exact_without_holdout_leakage(awkward):
    history = defaultdict(list)
    for row in awkward.sales.dropna(subset=["customer_key", "order_date"]).collect():
        history[row.customer_key].append(row)
    expected = []
    for buyer, lines in sorted(history.items()):
        if train_lines := [line for line in lines if line.order_date < CUTOFF]:
            orders = {line.order_number for line in train_lines} - {None}
            recency = CUTOFF - max(line.order_date for line in train_lines)
            expected.append(
                (
                    buyer,
                    len(orders),
                    recency.days,
                    any(line.order_date.year == 2024 for line in lines),
                )
            )
    result = sorted_rows(repeat_purchase_model(awkward.sales, CUTOFF))
    result_without_holdout = sorted_rows(
        repeat_purchase_model(exclude_holdout(awkward).sales, CUTOFF)
    )
    assert [row[:-1] for row in result] == expected
    assert [row[-1] for row in result] == pytest.approx(
        [row[-1] for row in result_without_holdout]
    )


def test_delivery_model_beats_mean_baseline(sample):
    grouped_orders = sample.sales.where(
        "order_number IS NOT NULL AND delivery_time >= 0"
    ).groupBy("order_number")
    orders = sorted_rows(
        grouped_orders.agg(
            F.min("order_date"), datediff(F.max("delivery_date"), F.min("order_date"))
        )
    )
    train_mean = np.mean(
        [days for _, order_date, days in orders if order_date < CUTOFF]
    )
    result = sorted_rows(delivery_days_model(sample.sales, CUTOFF))
    assert [row[:-1] for row in result] == [
        order for order in orders if order[1] >= CUTOFF
    ]
    actual, predicted = np.array([row[-2:] for row in result]).T
    assert np.abs(actual - predicted).mean() <= 0.8 * np.abs(actual - train_mean).mean()


def test_delivery_model_learns_per_store_times_at_high_cardinality(spark):
    sales_df = spark.range(5000 * 41).selectExpr(
        "id AS order_number",
        "id % 5000 AS store_key",
        "'USD' AS currency_code",
        "date_add(DATE '2023-01-01', int(if(id < 5000, 400, pmod(hash(id), 365)))) AS order_date",
        "int(1 + id % 5000 % 20) AS delivery_time",
        "date_add(order_date, delivery_time) AS delivery_date",
    )
    actual, predicted = np.array(
        rows(delivery_days_model(sales_df, CUTOFF), "actual_days", "predicted_days")
    ).T
    assert len(actual) == 5000 and np.abs(actual - predicted).max() < 0.5


def test_holdout_delivery_dates_do_not_leak_into_predictions(awkward):
    sales_df = awkward.sales.where("order_number > 1")
    delay = when(
        (col("order_date") >= CUTOFF) & (col("delivery_time") >= 0), 50
    ).otherwise(0)
    delayed_df = sales_df.withColumn("delivery_date", date_add("delivery_date", delay))
    original_predictions = dict(
        rows(delivery_days_model(sales_df, CUTOFF), "order_number", "predicted_days")
    )
    delayed_predictions = dict(
        rows(delivery_days_model(delayed_df, CUTOFF), "order_number", "predicted_days")
    )
    assert original_predictions and delayed_predictions == pytest.approx(
        original_predictions
    )


def test_forecast_beats_prior_year_mean_without_holdout_leakage(sample):
    prior_year_df = sample.revenue_by("category", "month_start").where(
        F.year("month_start") == 2023
    )
    baseline = dict(
        rows(prior_year_df.groupBy("category").agg(F.sum("revenue_cents") / 1200))
    )
    result = sorted_rows(category_revenue_forecast(sample, CUTOFF))
    assert set(Counter(category for category, *_ in result).values()) == {12}
    error = sum(abs(actual - forecast) for _, _, actual, forecast in result)
    assert error < sum(
        abs(actual - baseline.get(category, 0)) for category, _, actual, _ in result
    )
    result_without_holdout = sorted_rows(
        category_revenue_forecast(exclude_holdout(sample), CUTOFF)
    )
    assert [row[-1] for row in result_without_holdout] == pytest.approx(
        [row[-1] for row in result]
    )


def test_forecast_includes_all_training_categories_with_actual_revenue(awkward):
    revenue = {
        (category, day): cents
        for category, day, cents in rows(awkward.revenue_by("category", "month_start"))
    }
    train_categories = {category for category, day in revenue if day and day < CUTOFF}
    keys = [
        (category, date(2024, month, 1))
        for category in train_categories
        for month in range(1, 13)
    ]
    result = rows(category_revenue_forecast(awkward, CUTOFF))
    assert Counter(row[:3] for row in result) == Counter(
        (*key, (revenue.get(key) or 0) / 100) for key in keys
    )
    assert all(0 <= row[3] < np.inf for row in result)


def test_forecast_does_not_treat_one_off_closure_as_seasonality(spark):
    months = [
        f"{month}/1/{year}"
        for year in (2022, 2023)
        for month in range(1, 13)
        if (year, month) != (2022, 4)
    ]
    forecast_df = category_revenue_forecast(
        make_star(spark, [make_sale(order_date=day, quantity=10) for day in months]),
        CUTOFF,
    )
    assert (
        rows(forecast_df, "actual_usd", "forecast_usd") == [(0, pytest.approx(10))] * 12
    )


def test_recommendations_beat_popularity_baseline(sample):
    train = collect_purchases(exclude_holdout(sample).sales)
    holdout = collect_purchases(sample.sales.where(col("order_date") >= CUTOFF))
    popularity = Counter(key for keys in train.values() for key in keys)
    best_sellers = sorted(popularity, key=lambda key: (-popularity[key], key))
    baseline = {
        buyer: [key for key in best_sellers if key not in purchased][:5]
        for buyer, purchased in train.items()
    }
    result = rows(product_recommendations(sample, CUTOFF))
    assert sorted(row[:2] for row in result) == [
        (buyer, rank) for buyer in sorted(train) for rank in range(1, 6)
    ]
    assert not any(key in train[buyer] for buyer, _, key in result)
    hits = sum(key in holdout[buyer] for buyer, _, key in result)
    assert hits > sum(
        len(holdout[buyer] & set(keys)) for buyer, keys in baseline.items()
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(4)
    purchases = {
        buyer: set(rng.sample(range(150), size))
        for buyer, size in enumerate([150, 148, 140, 100, 9, 3, 1])
    }
    subcategories = {key: key % 2 for key in range(140)}
    star = make_star(
        spark,
        [
            make_sale(customer_key=buyer, product_key=key)
            for buyer, keys in purchases.items()
            for key in keys
        ],
        products=[
            make_product(product_key=key, subcategory_key=subcategory)
            for key, subcategory in subcategories.items()
        ],
    )
    popularity = Counter(key for keys in purchases.values() for key in keys)
    subcategory_totals = Counter(
        subcategories.get(key) for key in popularity.elements()
    )
    expected = []
    for buyer, purchased in purchases.items():
        affinity = Counter(
            subcategories[key] for key in purchased if key in subcategories
        )
        scores = [
            (
                -n
                * (
                    affinity[subcategories.get(key)]
                    / subcategory_totals[subcategories.get(key)]
                    + 3 / popularity.total()
                ),
                key,
            )
            for key, n in popularity.items()
            if key not in purchased
        ]
        expected += [
            (buyer, rank, key)
            for rank, (_, key) in enumerate(sorted(scores)[:5], start=1)
        ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = product_recommendations(star, CUTOFF)
        assert get_physical_plan(result_df).count("Exchange hashpartitioning") == 1
        assert sorted_rows(result_df) == expected


def test_models_handle_minimal_training_data(spark):
    train_sale = make_sale(order_date="12/1/2023", delivery_date="12/4/2023")
    holdout_sale = make_sale(
        order_number=2,
        order_date="1/1/2024",
        delivery_date="1/9/2024",
        store_key=None,
        currency_code=None,
    )
    sales_df = make_star(spark, [train_sale, holdout_sale]).sales
    assert rows(repeat_purchase_model(sales_df, CUTOFF)) == [(1, 1, 31, True, 0.5)]
    assert rows(delivery_days_model(sales_df, CUTOFF)) == [
        (2, CUTOFF, 8, pytest.approx(3))
    ]
    assert rows(
        delivery_days_model(make_star(spark, [holdout_sale]).sales, CUTOFF)
    ) == [(2, CUTOFF, 8, 0)]
