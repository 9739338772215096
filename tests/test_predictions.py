"""Tests that compare predictions with actual outcomes and brute-force results, and check for data leakage."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql.functions import col

from tests import brute_force as brute, shops
from tests.comparing import assert_same_rows, run_sql
from tillscope.ml import classifier, forecasts, neighbours, repeat_purchases
from tillscope.plans import inputs, predictions
from tillscope.plans.inputs_sql import CLEAN_LINES
from tillscope.support.frames import create_small_dataframe

CUTOFF = date(2011, 9, 11)
OUTCOMES_SQL = f"""
    WITH {CLEAN_LINES},
    aged AS (SELECT *, DATE '{CUTOFF}' - invoiced_at::DATE AS age FROM clean)
    SELECT customer_id, (min(age) FILTER (age > 0))::INT AS recency,
           count(*) FILTER (age BETWEEN -89 AND 0) = 0 AS churned,
           (sum(amount) FILTER (age > 0))::DOUBLE AS past_spend,
           coalesce(sum(amount) FILTER (age BETWEEN -89 AND 0), 0)::DOUBLE AS actual_spend
    FROM aged GROUP BY customer_id HAVING max(age) > 0"""
HISTORIES_SQL = f"""
    WITH {CLEAN_LINES}
    SELECT customer_id, count(DISTINCT day) - 1 AS repeat_days,
           (max(day) - min(day))::INT AS last_day,
           (DATE '2011-12-10' - min(day))::INT AS age_days
    FROM (SELECT *, invoiced_at::DATE AS day FROM clean) WHERE day < '2011-12-10' GROUP BY ALL"""


def roc_auc(score: pd.Series, outcome: pd.Series) -> float:
    return (score.rank()[outcome].mean() - (outcome.sum() + 1) / 2) / (~outcome).sum()


def test_forecasts_include_actual_outcomes(spark, shop):
    outcomes = run_sql(OUTCOMES_SQL, shop)
    for query in (predictions.churn_prediction, predictions.future_spend_prediction):
        result = query(spark, shop).toArrow()
        observed_columns = result.column_names[:3]
        assert_same_rows(
            result.select(observed_columns), outcomes.select(observed_columns)
        )
        assert all(0 <= value < math.inf for value in result[3].to_pylist())


def test_churn_forecast_outperforms_recency_and_base_rate(spark, medium_shop):
    result = predictions.churn_prediction(spark, medium_shop).toPandas()
    score = result.churn_probability
    churned = result.churned
    assert roc_auc(score, churned) > roc_auc(result.recency, churned)
    assert ((score - churned) ** 2).mean() < churned.var(ddof=0)


def test_spend_forecast_outperforms_past_spend_and_mean_baselines(spark, medium_shop):
    result = predictions.future_spend_prediction(spark, medium_shop).toPandas()
    predicted = result.predicted_spend
    actual = result.actual_spend
    assert 1 / 3 < predicted.sum() / actual.sum() < 3
    assert (predicted - actual).abs().mean() < (actual.mean() - actual).abs().mean()
    assert predicted.rank().corr(actual.rank()) >= result.past_spend.rank().corr(
        actual.rank()
    )


@pytest.mark.parametrize(
    "forecast", [forecasts.churn_forecast, forecasts.spend_forecast]
)
def test_future_data_does_not_leak_into_forecasts(spark, odd_shop, forecast):
    history = inputs.history(spark, odd_shop)
    expected = forecast(history.where(col("invoiced_at").cast("date") < CUTOFF), CUTOFF)
    columns = ["customer_id", expected.columns[-1]]
    assert_same_rows(
        forecast(history, CUTOFF).select(columns), expected.select(columns)
    )


def mean_log_likelihood(histories: pd.DataFrame, r, alpha, a, b) -> float:
    def log_beta(p, q):
        return math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)

    def log_likelihood(x, last_day, age):
        log_common = (
            math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) - log_beta(a, b)
        )
        log_alive = log_beta(a, b + x) - (r + x) * math.log(alpha + age)
        log_churned = (
            log_beta(a + 1, b + x - 1) - (r + x) * math.log(alpha + last_day)
            if x
            else -math.inf
        )
        return log_common + np.logaddexp(log_alive, log_churned)

    return np.mean(
        list(
            map(
                log_likelihood,
                histories.repeat_days,
                histories.last_day,
                histories.age_days,
            )
        )
    )


def test_repeat_purchase_parameters_locally_maximise_likelihood(spark, shop):
    model = predictions.repeat_purchase_model(spark, shop)
    assert_same_rows(model.select(model.columns[:4]), run_sql(HISTORIES_SQL, shop))
    result = model.toPandas()
    r, alpha, a, b = best_params = result.filter(like="model_").iloc[0].to_numpy()
    fitted_loglik = best_loglik = mean_log_likelihood(result, *best_params)
    rng = np.random.default_rng(0)
    for scale in [1.0, 0.3, 0.1, 0.03] * 60:
        trial_params = best_params * np.exp(rng.normal(0, scale, 4))
        if (trial_loglik := mean_log_likelihood(result, *trial_params)) > best_loglik:
            best_params = trial_params
            best_loglik = trial_loglik
    assert best_loglik - fitted_loglik < 1e-5

    x = result.repeat_days
    ratio = (alpha + result.age_days) / (alpha + result.last_day)
    assert_allclose(
        result.p_alive, 1 / (1 + (x > 0) * a / (b + x - 1) * ratio ** (r + x))
    )


def test_fit_recovers_parameters_from_simulated_customers(spark):
    true_params = (0.8, 40.0, 0.9, 3.0)
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(30_000):
        age = rng.integers(200, 700)
        rate = rng.gamma(true_params[0], 1 / true_params[1])
        purchases_before_churn = rng.geometric(rng.beta(*true_params[2:]))
        purchase_times = np.sort(rng.uniform(0, age, rng.poisson(rate * age)))[
            :purchases_before_churn
        ]
        rows.append((len(purchase_times), purchase_times.max(initial=0.0), age))
    histories = create_small_dataframe(
        spark, rows, "repeat_days bigint, last_day double, age_days int"
    )
    assert_allclose(repeat_purchases.fit_parameters(histories), true_params, rtol=0.1)


def test_classifier_outperforms_majority_class_baseline(spark, medium_shop):
    result = predictions.segment_classifier(spark, medium_shop).toPandas()
    labelled = result.dropna()
    assert (
        sorted(result.customer_id)
        == brute.customer_values(medium_shop).customer_id.tolist()
    )
    assert set(result.predicted_segment) <= set(labelled.stored_segment)
    error_count = (labelled.predicted_segment != labelled.stored_segment).sum()
    assert error_count <= 0.7 * (
        len(labelled) - labelled.stored_segment.value_counts().max()
    )


def test_customer_label_does_not_leak_into_own_prediction(spark, odd_shop):
    rfm = inputs.materialise_values(spark, odd_shop)
    unique_labels = rfm.selectExpr("customer_id", "customer_id AS segment_id")
    result = classifier.predict_segments(rfm, unique_labels).collect()
    assert all(
        row.predicted_segment not in (row.stored_segment, None) for row in result
    )


def test_lookalikes_match_brute_force_nearest_neighbours(spark, shop):
    rfm = brute.customer_values(shop)
    vip_ids = run_sql(
        "SELECT customer_id FROM customer_segments WHERE segment_id = 3", shop
    )[0]
    points = brute.log_transform(brute.to_feature_matrix(rfm))
    is_vip = rfm.customer_id.isin(vip_ids.to_pylist())
    distances = np.linalg.norm(points[is_vip][:, None] - points[~is_vip], axis=2)
    result = (
        predictions.vip_lookalikes(spark, shop)
        .orderBy("vip_id", "neighbour_rank")
        .toPandas()
    )
    assert_array_equal(result.vip_id, np.repeat(rfm.customer_id[is_vip], 5))
    assert_allclose(result.distance, np.sort(distances)[:, :5].ravel(), atol=1e-12)


def test_nearest_neighbours_are_exact_across_tiles_with_ties_and_outliers(spark):
    rng = np.random.default_rng(2)

    def generate_points(count):
        coordinates = [
            rng.poisson(0.3, count),
            rng.poisson(3, count),
            rng.random(count),
        ]
        points = np.column_stack(coordinates)
        points[::3] = (0, 2, 0.5)
        points[1] = (40, -40, 40)
        return points.round(2)

    def to_df(points):
        rows = [(customer_id, *point) for customer_id, point in enumerate(points)]
        return create_small_dataframe(
            spark, rows, "customer_id bigint, x double, y double, z double"
        )

    query_points = generate_points(900)
    candidates = generate_points(6_000)
    result = neighbours.nearest_neighbours(
        to_df(query_points), to_df(candidates), "xyz", 5, tile_size=64
    )
    result = result.orderBy("seeker_id", "neighbour_rank").toPandas()
    distances = np.linalg.norm(query_points[:, None] - candidates, axis=2)
    assert_array_equal(
        result.customer_id, np.argsort(distances, kind="stable")[:, :5].ravel()
    )


@pytest.mark.parametrize("customers", [0, 1, 3])
@pytest.mark.parametrize("bought_at", ["1/1/2011 9:00", "1/9/2011 9:00"])
def test_models_handle_insufficient_training_data(
    spark, tmp_path, customers, bought_at
):
    lines = [
        shops.make_invoice_line(customer_id, at=bought_at)
        for customer_id in range(customers)
    ]
    shop = shops.write_shop(tmp_path, retail_lines=lines, customer_segments=[(0, 3)])
    for query in (
        predictions.churn_prediction,
        predictions.future_spend_prediction,
        predictions.repeat_purchase_model,
        predictions.segment_classifier,
    ):
        predicted = [row[-1] for row in query(spark, shop).collect()]
        assert len(predicted) == customers and all(
            0 <= value <= 3 for value in predicted
        )
    assert predictions.vip_lookalikes(spark, shop).count() == max(customers - 1, 0)
