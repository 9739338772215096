"""NumPy reference implementations of the iterative models, written for clarity and small inputs."""

import numpy as np
import pandas as pd

from tests.comparing import run_sql
from tillscope.plans.customers_sql import CUSTOMER_RFM

FEATURES = ["recency", "frequency", "monetary"]


def customer_values(data_dir: str) -> pd.DataFrame:
    return run_sql(f"{CUSTOMER_RFM} ORDER BY customer_id", data_dir).to_pandas()


def load_centroids(data_dir: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment ids, centroid coordinates and per-feature scales."""
    centroids_pdf = run_sql(
        "SELECT * FROM segment_centres ORDER BY segment_id", data_dir
    ).to_pandas()
    scales = centroids_pdf[[f"{feature}_unit" for feature in FEATURES]]
    return (
        centroids_pdf.segment_id.to_numpy(),
        centroids_pdf[FEATURES].to_numpy(),
        scales.to_numpy(),
    )


def to_feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[FEATURES].to_numpy(dtype=float)


def scale_features(points: np.ndarray) -> np.ndarray:
    stddevs = points.std(axis=0, ddof=1)
    return points / np.where(stddevs > 0, stddevs, np.inf)


def log_transform(points: np.ndarray) -> np.ndarray:
    return np.log1p(np.maximum(points, 0))


def nearest(points: np.ndarray, centres: np.ndarray, scales=1.0) -> np.ndarray:
    offsets = (points[:, None] - centres) / np.where(scales != 0, scales, np.inf)
    return (offsets**2).sum(axis=2).argmin(axis=1)


def update_centroids(points: np.ndarray, centres: np.ndarray, scales=1.0) -> np.ndarray:
    labels = nearest(points, centres, scales)
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else centre
            for i, centre in enumerate(centres)
        ]
    )


def evaluate_clustering(points: np.ndarray, segments) -> tuple[float, float]:
    """Return the fraction of points nearest their own centroid and the within-cluster SSE."""
    segment_ids, labels = np.unique(segments, return_inverse=True)
    means = np.array(
        [points[labels == i].mean(axis=0) for i in range(len(segment_ids))]
    )
    return (nearest(points, means) == labels).mean(), (
        (points - means[labels]) ** 2
    ).sum()


def total_sum_of_squares(points: np.ndarray) -> float:
    return ((points - points.mean(axis=0)) ** 2).sum()


def is_within_rank_tolerance(
    values, estimate: float, percentile: int, tolerance: float
) -> bool:
    """Check that `estimate` occurs within 1 + `tolerance` * n ranks of `percentile` in n values."""
    ranks = 1 + np.flatnonzero(np.isclose(np.sort(values), estimate, rtol=0, atol=1e-4))
    return bool(
        (
            abs(ranks - percentile / 100 * len(values)) <= 1 + tolerance * len(values)
        ).any()
    )
