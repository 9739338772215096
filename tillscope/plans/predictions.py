"""Customer-level machine learning predictions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.defaults import AS_OF
from tillscope.ml import (
    classifier,
    forecasts,
    neighbours,
    recommendations,
    repeat_purchases,
)
from tillscope.plans import inputs

# The latest cutoff that leaves a full forecast horizon of history for backtesting.
BACKTEST_CUTOFF = AS_OF - timedelta(days=forecasts.HORIZON_DAYS)


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the 90 days from the cutoff.

    The model uses only invoice lines before the cutoff. `churned` is the observed outcome, so the
    result also serves as a backtest.
    """
    return forecasts.churn_forecast(inputs.history(spark, data_dir), cutoff)


def future_spend_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict each customer's spend in the 90 days from the cutoff.

    Unlike the historical monetary value, this is a forecast, based only on invoice lines before the
    cutoff. `past_spend` and `actual_spend` are included for backtesting.
    """
    return forecasts.spend_forecast(inputs.history(spark, data_dir), cutoff)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a BG/NBD model to distinguish churned customers from infrequent buyers.

    Returns one row per customer with their purchase history in days, the four parameters fitted
    across all customers, and `p_alive`, the probability that the customer is still active.
    """
    return repeat_purchases.repeat_purchase_model(inputs.history(spark, data_dir))


def segment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a segment for every buyer using a classifier trained on the current segments.

    This assigns segments to Unclassified customers without refitting the clusters. Predictions are
    out-of-sample: no customer is scored by a model trained on their own label.
    """
    segments = inputs.read_segments(spark, data_dir)
    return classifier.predict_segments(inputs.values(spark, data_dir), segments)


def vip_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar prospects for each high-value customer.

    Uses an exact nearest-neighbour search on log-transformed RFM values.
    """
    segments = inputs.read_segments(spark, data_dir)
    return neighbours.vip_lookalikes(inputs.values(spark, data_dir), segments)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Recommend ten products per customer, based on all purchases before the cutoff.

    Products the customer had already bought are excluded. `bought_later` flags those they bought in
    the following 90 days, so the result also serves as a backtest.
    """
    lines = inputs.history(spark, data_dir)
    day = col("invoiced_at").cast("date")
    end = cutoff + timedelta(days=forecasts.HORIZON_DAYS)
    recs = recommendations.recommend_products(lines.filter(day < cutoff))
    return recommendations.with_later_purchases(
        recs, lines.filter((day >= cutoff) & (day < end))
    )
