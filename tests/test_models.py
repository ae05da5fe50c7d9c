"""Tests that evaluate models on holdout data and check for target leakage."""

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.building import at, create_df, silver_row
from tests.comparing import collect_rows, sql_rows
from tillflow.feeds.payments import silver_payments
from tillflow.functions.times import start_of_day
from tillflow.models.demand import forecast_demand
from tillflow.models.payment_failures import predict_failure_risk
from tillflow.models.purchases import predict_purchase_propensity
from tillflow.models.recommendations import recommend_products
from tillflow.models.segments import segment_users
from tillflow.plans import inputs, models
from tillflow.plans.models import LAST_EVENT_WEEK
from tillflow.schemas import SILVER_EVENT, SILVER_PAYMENT


def area_under_curve(predictions: pd.DataFrame, label_col: str) -> float:
    positives = predictions[label_col].sum()
    rank_sum = predictions["probability"].rank()[predictions[label_col]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(predictions) - positives)
    )


def products_by_user(tables: str, condition: str) -> dict[int, set[str]]:
    interactions = defaultdict(set)
    sql = f"SELECT DISTINCT user_id, product_id FROM event_history WHERE product_id IS NOT NULL AND {condition}"
    for user, product in sql_rows(sql, tables):
        interactions[user].add(product)
    return interactions


def validate_recommendations(
    spark, tables: str, train_interactions: dict[int, set[str]]
) -> dict[int, set[str]]:
    catalog = set().union(*train_interactions.values())
    recommendations = defaultdict(list)
    for user, *entry in sorted(
        collect_rows(models.product_recommendations(spark, tables))
    ):
        recommendations[user].append(entry)
    for user, seen in train_interactions.items():
        ranks, products, scores = (
            zip(*recommendations[user]) if recommendations[user] else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(10, len(catalog) - len(seen)) + 1))
        assert len((set(products) & catalog) - seen) == len(ranks)
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )
    return {
        user: {product for _, product, _ in entries}
        for user, entries in recommendations.items()
    }


def test_recommendations_outperform_popularity_baseline(spark, large_tables):
    train_interactions = products_by_user(
        large_tables, f"event_time < '{LAST_EVENT_WEEK}'"
    )
    holdout_interactions = products_by_user(
        large_tables, f"event_time >= '{LAST_EVENT_WEEK}'"
    )
    user_counts = Counter(
        product for seen in train_interactions.values() for product in seen
    )
    ranked_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    baseline = {
        user: set(islice((p for p in ranked_products if p not in seen), 10))
        for user, seen in train_interactions.items()
    }

    def count_hits(recommendations):
        return sum(
            bool(products & holdout_interactions[user])
            for user, products in recommendations.items()
        )

    assert count_hits(
        validate_recommendations(spark, large_tables, train_interactions)
    ) > 1.25 * count_hits(baseline)


def test_recommendation_count_is_limited_by_unseen_products(spark, awkward_tables):
    train_interactions = products_by_user(
        awkward_tables, f"event_time < '{LAST_EVENT_WEEK}'"
    )
    assert (
        min(
            map(
                len,
                validate_recommendations(
                    spark, awkward_tables, train_interactions
                ).values(),
            )
        )
        < 10
    )


def test_purchase_model_auc_and_calibration(spark, large_tables):
    predictions = models.session_purchase_model(spark, large_tables).toPandas()
    assert area_under_curve(predictions, "purchased") >= 0.8
    assert predictions["probability"].mean() == pytest.approx(
        predictions["purchased"].mean(), abs=0.08
    )


def test_purchase_model_has_no_target_leakage(spark, small_tables):
    history_df = inputs.history(spark, small_tables)
    scores_df = predict_purchase_propensity(history_df, LAST_EVENT_WEEK)
    target_keys_df = scores_df.select(
        "user_id", "session_id", lit("purchase").alias("event_type")
    )
    masked_scores_df = predict_purchase_propensity(
        history_df.join(target_keys_df, target_keys_df.columns, "left_anti"),
        LAST_EVENT_WEEK,
    )
    assert [row[-1] for row in collect_rows(masked_scores_df)] == pytest.approx(
        [row[-1] for row in collect_rows(scores_df)]
    )


def test_failure_model_auc_and_calibration(spark, large_tables):
    predictions = models.payment_failure_model(spark, large_tables).toPandas()
    assert area_under_curve(predictions, "failed") >= 0.7
    assert predictions["probability"].mean() == pytest.approx(
        predictions["failed"].mean(), abs=0.04
    )


def test_failure_model_uses_only_strictly_earlier_payments(spark, awkward_tables):
    cutoff = datetime.combine(LAST_EVENT_WEEK, time())
    tied_rows = [
        (9, n, cutoff, f"tied-{n}", 1, 10.0, "upi", "SUCCESS", LAST_EVENT_WEEK)
        for n in range(3)
    ]
    payments_df = silver_payments(inputs.read(spark, awkward_tables, "payment_topic"))
    payments_df = payments_df.unionByName(create_df(spark, SILVER_PAYMENT, tied_rows))
    is_holdout = col("msg_timestamp") >= start_of_day(LAST_EVENT_WEEK)
    masked_df = payments_df.withColumn(
        "payment_status", when(is_holdout, "FAILED").otherwise(col("payment_status"))
    )
    cutoff_ids_df = payments_df.where(
        col("msg_timestamp") == start_of_day(LAST_EVENT_WEEK)
    ).select("payment_id")
    scores, masked_scores = (
        dict(
            predict_failure_risk(df, LAST_EVENT_WEEK)
            .join(cutoff_ids_df, "payment_id")["payment_id", "probability"]
            .collect()
        )
        for df in (payments_df, masked_df)
    )
    assert len(scores) >= len(tied_rows) and masked_scores == pytest.approx(scores)


def test_forecast_outperforms_zero_and_seasonal_naive_baselines(spark, large_tables):
    sql = "SELECT product_id, event_date, count(*) FROM event_history WHERE event_type = 'purchase' GROUP BY ALL"
    daily_sales = Counter(
        {(product, day): count for product, day, count in sql_rows(sql, large_tables)}
    )
    products = {
        product
        for product, day in daily_sales
        if product is not None and day and day < LAST_EVENT_WEEK
    }
    rows = collect_rows(models.product_demand_forecast(spark, large_tables))
    assert len(rows) == 7 * len(products)
    assert all(
        actual == daily_sales[product, day] and forecast >= 0
        for product, day, actual, forecast in rows
    )

    squared_error = sum((actual - forecast) ** 2 for *_, actual, forecast in rows)
    assert squared_error < sum(actual**2 for *_, actual, _ in rows)
    assert squared_error < sum(
        (actual - daily_sales[product, day - timedelta(7)]) ** 2
        for product, day, actual, _ in rows
    )


def test_forecast_has_no_target_leakage(spark, small_tables):
    history_df = inputs.history(spark, small_tables)
    forecasts, train_only_forecasts = (
        [row[-1] for row in collect_rows(forecast_demand(df, LAST_EVENT_WEEK))]
        for df in (history_df, history_df.where(col("event_date") < LAST_EVENT_WEEK))
    )
    assert train_only_forecasts == pytest.approx(forecasts)


@pytest.mark.parametrize("tables", ["small_tables", "large_tables"])
def test_clustering_converges_with_low_inertia(spark, request, tables):
    users = models.user_segments(spark, request.getfixturevalue(tables)).toPandas()
    features = np.log1p(users[["total_events", "total_sessions", "purchases", "spend"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users["segment"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users["segment"]).mean() >= 0.97
    assert (
        squared_distances[users.index, users["segment"]].sum()
        <= 0.3 * (features**2).sum().sum()
    )


@pytest.mark.parametrize("users", [1, 2])
def test_models_handle_minimal_input(spark, users):
    rows = [
        silver_row("view", 0, user=1),
        silver_row("purchase", 0, user=2, product="P2", amount=float("nan")),
    ]
    events_df = create_df(spark, SILVER_EVENT, rows[:users])
    tomorrow = at(days=1).date()
    assert segment_users(events_df).dropna(subset="segment").count() == users
    assert recommend_products(events_df, tomorrow).count() == users * (users - 1)
    assert (
        predict_purchase_propensity(events_df, at().date()).first().probability == 0.5
    )


def test_clustering_handles_many_users_with_identical_features(spark):
    view_rows = [silver_row("view", 0, user=user) for user in range(200)]
    events_df = create_df(
        spark,
        SILVER_EVENT,
        [*view_rows, silver_row("purchase", 0, user=200, product="P2")],
    )
    assert sorted(
        Counter(row.segment for row in segment_users(events_df).collect()).values()
    ) == [1, 200]
    recommendations = recommend_products(events_df, at(days=1).date()).collect()
    assert Counter(row.product_id for row in recommendations) == {"P2": 200, "P1": 1}
