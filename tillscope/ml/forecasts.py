"""Per-customer churn and spend forecasts, returned with the actual outcomes for backtesting.

Models are trained on earlier cutoffs whose outcomes are known: one horizon back, to capture recent
behaviour, and one year back, because gift shop sales are highly seasonal. To prevent leakage, data
from the cutoff onwards is never used in features, training labels or model fitting.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    least,
    lit,
    log1p,
    when,
)

from tillscope.functions.money import from_ticks
from tillscope.operators.reports import purchase_days
from tillscope.support.workspace import cached, materialize

HORIZON_DAYS = 90

_YEAR_DAYS = 365
_PREDICTORS = ("recency", "tenure", "visits", "recent_visits")
# Just enough regularization to keep coefficients finite with a short history or perfect separation.
_RIDGE_PENALTY = 1e-3


def churn_forecast(
    clean: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict the probability of no purchase within the horizon, using logistic regression."""
    churned = col("future_visits") == 0
    forecast = _forecast(
        clean, cutoff, horizon_days, churned, "binomial", untrained=lit(0.5)
    )
    return forecast.select(
        "customer_id",
        "recency",
        churned.alias("churned"),
        col("prediction").alias("churn_probability"),
    )


def spend_forecast(
    clean: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict spend within the horizon as expected purchase days times mean spend per purchase day.

    Purchase days are predicted by Poisson regression. Monetary values are excluded from the model,
    so a wholesaler's large amounts cannot skew other customers' forecasts.
    """
    visits = col("visits")
    forecast = _forecast(
        clean, cutoff, horizon_days, col("future_visits"), "poisson", visits
    )
    expected_visits = least("prediction", lit(horizon_days))
    return forecast.select(
        "customer_id",
        "past_spend",
        "actual_spend",
        (col("past_spend") / visits * expected_visits).alias("predicted_spend"),
    )


def _forecast(
    clean: DataFrame,
    cutoff: date,
    horizon_days: int,
    label: Column,
    family: str,
    untrained: Column,
) -> DataFrame:
    """Return each customer's features and outcomes at the cutoff, with a `prediction` column.

    The prediction falls back to `untrained` if the history is too short to train a model.
    """
    lookback_days = sorted({0, horizon_days, max(horizon_days, _YEAR_DAYS)})
    cutoffs = [cutoff - timedelta(days=days) for days in lookback_days]
    features = {f"log_{name}": log1p(name) for name in _PREDICTORS}
    features["same_season"] = datediff(lit(cutoff), "cutoff") % _YEAR_DAYS == 0
    snapshots = materialize(
        _build_features_and_labels(clean, cutoffs, horizon_days)
    ).withColumns(features)
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(snapshots)
    is_current = col("cutoff") == cutoff
    historical = examples.filter(~is_current)
    current = examples.filter(is_current)
    with cached(
        historical.select("features", label.cast("double").alias("label"))
    ) as training:
        if training.isEmpty():
            return current.withColumn("prediction", untrained)
        model = GeneralizedLinearRegression(family=family, regParam=_RIDGE_PENALTY).fit(
            training
        )
    return model.transform(current)


def _build_features_and_labels(
    clean: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Aggregate pre-cutoff features and outcomes within the horizon, per customer and cutoff.

    Customers with no purchase before a cutoff are excluded for that cutoff.
    """
    age, spend = col("age"), col("ticks")
    is_past = age > 0
    is_future = age.between(1 - horizon_days, 0)
    return (
        purchase_days(clean)
        .withColumn("cutoff", explode(lit(cutoffs)))
        .withColumn("age", datediff("cutoff", "day"))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min(when(is_past, age)).alias("recency"),
            F.max(age).alias("tenure"),
            count_if(is_past).alias("visits"),
            count_if(age.between(1, 2 * horizon_days)).alias("recent_visits"),
            count_if(is_future).alias("future_visits"),
            from_ticks(F.sum(when(is_past, spend))).alias("past_spend"),
            from_ticks(F.sum(when(is_future, spend).otherwise(0.0))).alias(
                "actual_spend"
            ),
        )
        .filter(col("visits") > 0)
    )
