"""Soft segmentation using a diagonal-covariance Gaussian mixture on log-transformed features."""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillscope.ml.tasks import Passes, with_computed_columns
from tillscope.operators.centres import Centres
from tillscope.operators.scaling import LOG_FEATURES, with_log_features
from tillscope.support.workspace import cached


class MixtureParameters(NamedTuple):
    """Mixture `weights` indexed by component, and `means` and `variances` by component and feature."""

    weights: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def soft_segments(
    customer_values: DataFrame,
    initial_centres: Centres,
    iterations: int = 10,
    added_variance: float = 0.01,
) -> DataFrame:
    """Fit the mixture by EM and return each customer's most probable segment and its `probability`.

    `customer_values` should be materialized. `added_variance` is a regularisation term that keeps a
    component from collapsing onto a single value, such as a frequency of 1.
    """
    log_features = with_log_features(customer_values).select(
        "customer_id", *LOG_FEATURES
    )
    means = np.log1p(np.maximum(initial_centres.places, 0))
    mixture = MixtureParameters(
        np.full(len(means), 1 / len(means)), means, np.ones_like(means)
    )
    with cached(log_features.select(*LOG_FEATURES)) as points:
        aggregator = Passes(points)
        for _ in range(iterations):
            moments = aggregator.fold(partial(_moments, mixture=mixture))
            mixture = _maximisation_step(mixture, moments, added_variance)
    segment_ids = np.array(initial_centres.ids)

    def predict_segments(points: np.ndarray) -> list[np.ndarray]:
        responsibilities = _responsibilities(points, mixture)
        return [
            segment_ids[responsibilities.argmax(axis=0)],
            responsibilities.max(axis=0),
        ]

    output_schema = "segment_id bigint, probability double"
    return with_computed_columns(
        log_features, LOG_FEATURES, predict_segments, output_schema
    ).drop(*LOG_FEATURES)


def _responsibilities(points: np.ndarray, mixture: MixtureParameters) -> np.ndarray:
    """Return posterior probabilities, indexed by component and point."""
    variances = mixture.variances[..., None]
    squared_z_scores = (points - mixture.means[..., None]) ** 2 / variances
    with np.errstate(divide="ignore"):
        log_scores = (
            np.log(mixture.weights)[:, None]
            - (squared_z_scores + np.log(variances)).sum(axis=1) / 2
        )
    unnormalised_probs = np.exp(log_scores - log_scores.max(axis=0))
    return unnormalised_probs / unnormalised_probs.sum(axis=0)


def _moments(points: np.ndarray, mixture: MixtureParameters) -> np.ndarray:
    """Return weighted moment sums about the current means, by order (0-2), component and feature."""
    responsibilities = _responsibilities(points, mixture)[:, None]
    offsets = points - mixture.means[..., None]
    return np.array(
        [(responsibilities * offsets**power).sum(axis=2) for power in range(3)]
    )


def _maximisation_step(
    mixture: MixtureParameters, moments: np.ndarray, added_variance: float
) -> MixtureParameters:
    soft_counts = moments[0]
    if not soft_counts.any():
        return mixture
    _, shift, mean_square = moments / np.where(soft_counts > 0, soft_counts, 1)
    variances = np.where(
        soft_counts > 0, mean_square - shift**2 + added_variance, mixture.variances
    )
    return MixtureParameters(
        soft_counts[:, 0] / soft_counts[:, 0].sum(), mixture.means + shift, variances
    )
