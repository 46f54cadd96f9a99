"""Tests for model holdout performance against baselines, data leakage and edge-case input."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starforge.models import (
    TRAINING_CUTOFF,
    demand,
    lateness,
    recommendations,
    returns,
    segments,
)
from starforge.plans.star import open_star
from starforge.runtime.frames import literal_rows
from starforge.runtime.scratch import materialize
from tests.support.compare import rows_of

MODELS = [
    lateness.late_delivery_model,
    returns.return_risk_model,
    recommendations.product_recommendations,
    segments.customer_segments,
    demand.demand_forecast,
]


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.1")


def load_sales(spark, data_dir):
    columns = (
        "order_item_id",
        "user_id",
        "product_id",
        "day",
        "category_level1",
        "quantity",
    )
    return materialize(open_star(spark, data_dir).sales(*columns))


@pytest.fixture(scope="module")
def sample_sales(spark, sample_dir):
    return load_sales(spark, sample_dir).toArrow().to_pandas()


@pytest.fixture(scope="module")
def messy_sales(spark, messy_dir):
    return load_sales(spark, messy_dir)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert rows_of(model(spark, empty_dir)) == []


@pytest.mark.parametrize("model", MODELS)
def test_messy_input_returns_finite_scores(spark, messy_dir, model):
    result = model(spark, messy_dir).toArrow().to_pandas()
    assert len(result) and np.isfinite(result.select_dtypes("number")).all(axis=None)


def test_late_shipments_score_higher(spark, sample_dir):
    scored = lateness.late_delivery_model(spark, sample_dir).toArrow().to_pandas()
    labeled = scored.dropna(subset="is_late")
    assert scored.late_probability.between(0, 1).all() and len(labeled) < len(scored)
    assert compute_roc_auc(labeled.is_late, labeled.late_probability) >= 0.75


def test_lateness_avoids_target_leakage_and_handles_unseen_carriers(spark):
    train_date = date(2025, 6, 2)
    test_date = date(2026, 2, 2)
    late_row = (1, "Slow", "Here", train_date, train_date, date(2025, 6, 9))
    on_time_row = (2, "Quick", "Here", train_date, train_date, train_date)
    test_rows = [
        (3, "Slow", "Here", test_date, test_date, test_date),
        (4, "Slow", "Here", test_date, test_date, date(2026, 3, 1)),
        (5, "New", "Elsewhere", test_date, test_date, None),
    ]
    schema = (
        "shipment_id bigint, carrier_name string, country string, "
        "shipped date, estimated date, delivered date"
    )

    def predict_probabilities(*train_rows):
        shipments_df = literal_rows(spark, [*train_rows, *test_rows], schema)
        return [
            row[2]
            for row in rows_of(lateness.score_parcels(shipments_df, TRAINING_CUTOFF))
        ]

    on_time_prob, late_prob, unseen_prob = predict_probabilities(late_row, on_time_row)
    assert on_time_prob == late_prob > unseen_prob > 0
    assert predict_probabilities(late_row) == [1, 1, 1] and predict_probabilities() == [
        0,
        0,
        0,
    ]


def test_returned_lines_score_higher(spark, sample_dir, sample_sales):
    scored = (
        returns.return_risk_model(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .merge(sample_sales)
    )
    assert len(scored) == (sample_sales.day >= TRAINING_CUTOFF).sum()
    mature_sales = scored[scored.day < date(2026, 3, 1)]
    assert (
        compute_roc_auc(mature_sales.was_returned, mature_sales.return_probability)
        >= 0.58
    )


def test_returns_after_cutoff_do_not_affect_probabilities(messy_sales):
    return_date_template = "IF(order_item_id % 4 = 0, DATE '2025-12-31', {})"
    scored_dfs = [
        returns.score_sales(
            messy_sales.withColumn("returned_on", F.expr(date_sql)), TRAINING_CUTOFF
        )
        for date_sql in (
            return_date_template.format("NULL"),
            return_date_template.format("DATE '2026-01-01'"),
        )
    ]
    assert rows_of(scored_dfs[0].drop("was_returned")) == rows_of(
        scored_dfs[1].drop("was_returned")
    )


def test_recommendations_beat_popularity_baseline(spark, sample_dir, sample_sales):
    purchases = list(
        zip(sample_sales.user_id, sample_sales.product_id, sample_sales.day)
    )
    train_pairs = {
        (user, product) for user, product, day in purchases if day < TRAINING_CUTOFF
    }
    test_pairs = {
        (user, product) for user, product, day in purchases if day >= TRAINING_CUTOFF
    }
    buyer_counts = Counter(product for _, product in train_pairs)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = set()
    for user, count in Counter(user for user, _ in train_pairs).items():
        candidates = ((user, product) for product in best_sellers[: count + 10])
        baseline.update([pair for pair in candidates if pair not in train_pairs][:10])

    recommendations_df = recommendations.product_recommendations(spark, sample_dir)
    recommended_pairs = set(rows_of(recommendations_df, "user_id", "product_id"))
    assert (
        len(recommended_pairs) == len(baseline) and not recommended_pairs & train_pairs
    )
    assert len(recommended_pairs & test_pairs) >= 1.1 * len(baseline & test_pairs)


def test_top_k_recommendations_match_full_ranking(messy_sales):
    cutoff = date(2026, 3, 1)
    train_pairs = set(
        rows_of(messy_sales.where(F.col("day") < cutoff), "user_id", "product_id")
    )
    users, products = map(set, zip(*train_pairs))
    full_ranking = rows_of(
        recommendations.recommend(messy_sales, cutoff, len(products))
    )
    assert len(full_ranking) == len(users) * len(products) - len(train_pairs)
    assert full_ranking == sorted(
        full_ranking, key=lambda row: (row[0], -row[3], row[2])
    )
    train_df = messy_sales.where(F.col("day") < cutoff)
    top_two = rows_of(recommendations.recommend(train_df, cutoff, 2))
    assert top_two == [row for row in full_ranking if row[1] <= 2]


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    customers = segments.customer_segments(spark, sample_dir).toArrow().to_pandas()
    features = (
        customers[["recency_days", "order_count", "net_revenue"]]
        .astype(float)
        .clip(lower=0)
    )
    scaled = (np.log1p(features) - np.log1p(features).mean()) / np.log1p(features).std(
        ddof=0
    )
    centroids = scaled.groupby(customers.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert distances[customers.index, customers.segment].sum() <= 0.4 * scaled.size


def test_forecast_beats_recent_mean_baseline(spark, sample_dir, sample_sales):
    forecast = demand.demand_forecast(spark, sample_dir).toArrow().to_pandas()
    train = sample_sales[sample_sales.day < demand.FORECAST_START]
    recent_mean = (
        train[train.day >= date(2026, 2, 4)].groupby("product_id").quantity.sum() / 28
    )
    assert (
        len(forecast) == 28 * train.product_id.nunique()
        and forecast.forecast_units.min() >= 0
    )

    errors = pd.DataFrame(
        {
            "model": forecast.forecast_units,
            "baseline": forecast.product_id.map(recent_mean).fillna(0),
        }
    ).sub(forecast.actual_units, axis=0)
    sse = (errors**2).sum()
    daily_error = errors.groupby(forecast.full_date).sum().abs().sum()
    assert sse.model <= sse.baseline and daily_error.model <= 0.8 * daily_error.baseline


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    start = demand.FORECAST_START
    daily_sales_df = spark.range(-364, 7).selectExpr(
        "1L AS product_id",
        f"date_add(DATE '{start}', int(id)) AS day",
        "IF(id < 0, pmod(id, 7), 500) AS units",
    )
    forecast = (
        demand.forecast_units(daily_sales_df, start, days=7)
        .orderBy("full_date")
        .collect()
    )
    assert [row[2:] for row in forecast] == [(units, 500) for units in range(7)]


def test_old_sales_contribute_to_forecast_with_lower_weight(spark):
    sales = [(1, date(2026, 3, 3), 50), (2, date(2025, 7, 1), 50)]
    daily_sales_df = literal_rows(
        spark, sales, "product_id bigint, day date, units bigint"
    )
    forecast_df = demand.forecast_units(daily_sales_df, date(2026, 3, 4), days=7)
    (_, recent), (_, old) = rows_of(
        forecast_df.groupBy("product_id").sum("forecast_units")
    )
    assert recent > old > 0
