"""The BG/NBD model of repeat buying (Fader, Hardie and Lee, Marketing Science 24(2), 2005).

A customer buys at a rate drawn from Gamma(r, alpha) and, after each repeat purchase, churns
permanently with a probability drawn from Beta(a, b).
"""

from datetime import date
from functools import partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from tillscope.defaults import AS_OF
from tillscope.ml.tasks import Passes
from tillscope.operators.reports import purchase_days
from tillscope.support.workspace import Scratch, cached, materialize

_HISTORY_COLUMNS = ("repeat_days", "last_day", "age_days")
_MAX_PASSES = 100
_CONVERGENCE_TOLERANCE = 1e-7
_MAX_STEP_SIZE = 1.5
_FINITE_DIFFERENCE_STEP = 1e-3


class Parameters(NamedTuple):
    r: float
    alpha: float
    a: float
    b: float


_INITIAL_PARAMETERS = Parameters(r=1.0, alpha=100.0, a=1.0, b=3.0)


def repeat_purchase_model(clean_lines: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return each customer's history before `as_of`, the fitted parameters and `p_alive`.

    `p_alive` is the probability that the customer is still active.
    """
    histories = materialize(
        purchase_days(clean_lines)
        .filter(col("day") < as_of)
        .groupBy("customer_id")
        .agg(
            (F.count("*") - 1).alias("repeat_days"),
            datediff(F.max("day"), F.min("day")).alias("last_day"),
            datediff(lit(as_of), F.min("day")).alias("age_days"),
        )
    )
    r, alpha, a, b = parameters = fit_parameters(histories)
    repeats, last_day, age = map(col, _HISTORY_COLUMNS)
    churn_odds = (
        a / (b + (repeats - 1)) * F.pow((alpha + age) / (alpha + last_day), r + repeats)
    )
    return histories.withColumns(
        {f"model_{name}": lit(value) for name, value in parameters._asdict().items()}
    ).withColumn("p_alive", when(repeats > 0, 1 / (1 + churn_odds)).otherwise(1.0))


def fit_parameters(histories: DataFrame) -> Parameters:
    """Fit by maximum likelihood, grouping identical histories and weighting them by their count."""
    with Scratch() as scratch, cached(
        scratch.keep(histories.groupBy(*_HISTORY_COLUMNS).count())
    ) as counts:
        return Parameters(
            *np.exp(
                _maximise_likelihood(Passes(counts), np.log(_INITIAL_PARAMETERS))
            ).tolist()
        )


def _maximise_likelihood(aggregator: Passes, log_params: np.ndarray) -> np.ndarray:
    """Optimise the log-parameters with Newton's method, using one pass over the data per step."""
    objective, gradient, hessian = _log_likelihood_with_derivatives(
        aggregator, log_params
    )
    trust_radius = _MAX_STEP_SIZE
    for _ in range(_MAX_PASSES):
        # Absolute eigenvalues give an ascent direction even where the objective is not concave.
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        eigenbasis_step = (
            eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-8)
        )
        step = eigenvectors @ np.clip(eigenbasis_step, -trust_radius, trust_radius)
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            break
        trial = _log_likelihood_with_derivatives(aggregator, log_params + step)
        if trial[0] > objective:
            log_params, (objective, gradient, hessian) = log_params + step, trial
            trust_radius = min(2 * trust_radius, _MAX_STEP_SIZE)
        else:
            trust_radius = np.linalg.norm(step) / 4
    return log_params


def _log_likelihood_with_derivatives(
    aggregator: Passes, log_params: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log-likelihood with its gradient and Hessian, using central differences.

    A single pass evaluates `log_params` and a forward and backward perturbation along the sum of
    each pair of axes. The second derivative along that sum equals the second derivatives along the
    two axes plus twice their mixed partial derivative.
    """
    axes = np.eye(len(log_params))
    rows, columns = np.array(
        list(combinations_with_replacement(range(len(log_params)), 2))
    ).T
    perturbations = _FINITE_DIFFERENCE_STEP * (axes[rows] + axes[columns])
    parameter_sets = np.exp(
        log_params
        + np.vstack([np.zeros_like(log_params), perturbations, -perturbations])
    )
    customer_count, *totals = aggregator.fold(
        partial(_sum_log_likelihoods, places=parameter_sets)
    )
    mean_log_likelihoods = np.array(totals) / max(customer_count, 1)
    forward, backward = np.split(mean_log_likelihoods[1:] - mean_log_likelihoods[0], 2)
    gradient = (forward - backward)[rows == columns] / (4 * _FINITE_DIFFERENCE_STEP)
    curvature = np.zeros_like(axes)
    curvature[rows, columns] = curvature[columns, rows] = (
        forward + backward
    ) / _FINITE_DIFFERENCE_STEP**2
    hessian_diagonal = np.diag(curvature) / 4
    return (
        mean_log_likelihoods[0],
        gradient,
        (curvature - hessian_diagonal - hessian_diagonal[:, None]) / 2,
    )


def _sum_log_likelihoods(cells: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return the customer count, then the total log-likelihood for each parameter set in `places`."""
    *history, customer_counts = cells
    totals = (
        (log_likelihood(*history, Parameters(*params)) * customer_counts).sum()
        for params in places
    )
    return np.array([customer_counts.sum(), *totals])


def log_likelihood(
    repeats: np.ndarray, last_day: np.ndarray, age: np.ndarray, parameters: Parameters
) -> np.ndarray:
    """Return each history's log-likelihood. Integer counts reduce the gamma functions to products."""
    r, alpha, a, b = parameters
    count = repeats.astype(int)
    prior_repeats = np.arange(count.max(initial=0))
    log_factors = np.log(
        (r + prior_repeats) / alpha * (b + prior_repeats) / (a + b + prior_repeats)
    )
    common_term = np.append(0, np.cumsum(log_factors))[count]
    log_churn_factor = np.append(-np.inf, np.log(a / (b + prior_repeats)))[count]
    active_term = -(r + repeats) * np.log1p(age / alpha)
    churned_term = log_churn_factor - (r + repeats) * np.log1p(last_day / alpha)
    return common_term + np.logaddexp(active_term, churned_term)
